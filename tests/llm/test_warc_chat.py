"""Round trips through web archives and chat templates."""

import hashlib
import json
import random

from skyledger.llm.chat import CONTROL, canonical_turns, escape, format_records, format_turns, gather_records, parse_formatted, read_back, unescape
from skyledger.llm.warc import read_pages, read_records, write_pages


def test_pages_survive(spark, scratch_dir):
    # Made up for the test: payloads that hold magic lines and whole records.
    record = "WARC/1.1\r\nWARC-Record-ID: <urn:page:7>\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    long = "<p>é</p>" * 40
    pages = [(1, "u", ""), (2, None, None), (3, "a\r\nb", "x" * 99), (4, "u", "x" * 99), (5, "u", long), (6, "u", long), (9, "u", long), (10, "u", record * 3), (11, "u", "WARC/1.1\r\n"), (12, "u", "\r\n\r\nWARC/1.1\r\nx" * 20), (13, "u", "WARC/1.1\r\n" + "z" * 100_000), (14, "u", "end")]
    table = spark.createDataFrame([(*p, "-") for p in pages], "page_id long, url string, html string, digest string")
    path = f"{scratch_dir}/archive"
    write_pages(table.repartition(2), path)
    for split in ("128m", "50k", "700"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            found = {r["page_id"]: r for r in read_pages(spark, path).collect()}
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert len(found) == len(pages)
        for page_id, _, html in pages:
            data = (html or "").encode()
            row = found[page_id]
            assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
            assert (row["record_type"], row["refers_to"]) == (("revisit", 5) if page_id in (6, 9) else ("response", None))


def test_no_pages(spark, scratch_dir):
    table = spark.createDataFrame([(None, "u", "x")], "page_id long, url string, html string")
    write_pages(table, f"{scratch_dir}/archive")
    assert read_records(spark, f"{scratch_dir}/archive").collect() == []


def test_layouts():
    """Chat turns made up for the test."""
    expected = [("user", "Hi"), ("assistant", "Yes")]
    for record in (
        {"messages": [{"role": "user", "content": "Hi"}, {"role": "assistant", "content": "Yes"}]},
        {"conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Yes"}]},
        {"prompt": "Hi", "completion": "Yes"},
        {"instruction": "Hi", "input": "", "output": "Yes"},
        {"response": "Yes", "prompt": "Hi"},
        {"id": 7, "conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Yes"}]},
        {"instruction": "Hi", "context": "", "response": "Yes", "category": "open_qa", "metadata": {"split": ["a", "b"]}},
    ):
        assert canonical_turns(json.dumps(record)) == expected
    assert [canonical_turns(r) for r in (None, "", "{", "3", '{"a": 1}')] == [None] * 5


def test_template_is_reversible():
    """Texts made up from control strings and backslashes."""
    random.seed(1)
    parts = [*CONTROL, "<\\|im_end|>", "\\", "\n", "<", "[", "a", "<|im_start|>user\n"]
    for _ in range(3000):
        turns = [("".join(random.choices(parts, k=random.randint(0, 3))), "".join(random.choices(parts, k=random.randint(0, 8)))) for _ in range(3)]
        turns.append(("assistant", turns[0][1]))
        text, mask = format_turns(turns)
        assert parse_formatted(text) == turns
        assert unescape(text[mask[-1]["first"] : mask[-1]["end"]]) == turns[0][1]
        assert not any(c in escape(turns[0][1]) for c in CONTROL)


def test_odd_turns(spark):
    rows = [(1, 1, "assistant", None), (1, 0, "user", "b"), (1, 0, "user", "b"), (1, None, None, "first"), (2, 0, "assistant", "x\ny"), (None, 0, "user", "z")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, turns int")
    formatted = format_records(gather_records(table))
    found = {r["conv_id"]: r for r in read_back(formatted).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1]["n_turns"] == 4 and found[1]["turns_sha256"] == digest("\nfirst\nuser\nb\nuser\nb\nassistant\n\n")
    assert (found[2]["loss_chars"], found[2]["loss_sha256"]) == (3, digest("x\ny"))
    assert (found[1]["loss_chars"], found[None]["n_turns"]) == (0, 1)
    assert gather_records(table.limit(0)).collect() == []


def test_unknown_layouts_keep_a_row(spark):
    records = spark.createDataFrame([(1, '{"speaker": "x"}'), (2, None), (3, '{"prompt": "a", "completion": "b"}')], "conv_id long, record string")
    found = {r["conv_id"]: tuple(r)[1:] for r in read_back(format_records(records)).collect()}
    assert found[1] == found[2] == (None,) * 5 and found[3][0] == 2
