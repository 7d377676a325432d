"""Benchmark leaks, licences and vector search."""

import random

import numpy as np
import pyarrow as pa

from skyledger.llm.contamination import BenchmarkIndex, closest_part, contaminated_spans, drop_contaminated, edits_allowed
from skyledger.llm.licences import find_licences
from skyledger.llm.topk import similar_embeddings
from skyledger.llm.words import plain_words


def words(count):
    return ["".join(random.choice("aeioubcdlmnrst") for _ in range(random.randint(2, 7))) for _ in range(count)]


def test_leaks_are_found_with_edits(spark, documents):
    random.seed(4)
    items = [(i, words(random.randint(12, 50))) for i in range(60)]
    docs, planted = [], set()
    for i, item in items:
        for changed in (0, len(item) // 10):
            text = list(item)
            for _ in range(changed):
                at = random.randrange(len(text))
                text[at : at + 1] = random.choice(([], ["zzz"], [text[at], "zzz"]))
            planted.add((len(docs), i))
            docs.append((len(docs), " ".join([*words(random.randint(0, 60)), *text, *words(random.randint(0, 60))])))
    docs += [(len(docs) + i, " ".join(words(200))) for i in range(60)]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items] + [(None, "a"), (99, None), (98, "to be")], "item_id long, text string")
    found = contaminated_spans(documents(*docs), benchmark).collect()
    pairs = {(r["doc_id"], r["item_id"]) for r in found}
    assert pairs <= planted
    assert {p for p in planted if p[0] % 2 == 0} <= pairs
    assert len(pairs) >= 0.95 * len(planted)
    exact = {r["doc_id"]: r for r in found if r["edits"] == 0}
    for doc_id, row in exact.items():
        part = docs[doc_id][1].split()[row["first_word"] : row["first_word"] + row["n_words"]]
        assert part == dict(items)[row["item_id"]]


def edited(item, edits, rng):
    item = list(item)
    for at in sorted(rng.sample(range(len(item)), edits), reverse=True):
        item[at : at + 1] = rng.choice(([], ["zzz"], [item[at], "zzz"]))
    return item


def test_items_of_any_length_are_found():
    """Against an edit search over every place of every text, with common words in all of them."""
    rng = random.Random(6)
    known = ["".join(rng.choices("aeioubcdlmnrst", k=rng.randint(2, 7))) for _ in range(3000)]
    prose = lambda count: rng.choices(known, [1 / (i + 3) for i in range(3000)], k=count)
    for length in (3, 5, 8, 10, 12, 15, 20, 35, 50):
        items = [prose(length) for _ in range(60)]
        index = BenchmarkIndex([(i, " ".join(item)) for i, item in enumerate(items)])
        for share in (0, 0.1, 0.2):
            texts = [[*prose(20), *edited(item, int(share * length + 1e-9), rng), *prose(20)] for item in items]
            hashes = plain_words(pa.array([" ".join(text) for text in texts]))
            found = {(row, item) for row, item, *_ in index.search(hashes)}
            own = [(i, i) for i in range(len(items)) if closest_part(index.items[i][1], hashes.hash[hashes.row == i])[0] <= edits_allowed(length)]
            assert len(found & set(own)) >= (1 if share == 0 else 0.93) * len(own)
            assert len(own) == 60 or length < 8
            assert all(closest_part(index.items[item][1], hashes.hash[hashes.row == row])[0] <= edits_allowed(length) for row, item in found)


def test_leaks_odd_rows(spark, documents):
    item = "one two three four five six seven eight nine ten"
    benchmark = spark.createDataFrame([(1, item), (1, item)], "item_id long, text string")
    rows = [(1, None), (2, ""), (3, "ONE two, three-four five six seven eight nine ten!"), (None, item), (3, "one two")]
    kept = drop_contaminated(documents(*rows), benchmark)
    assert kept.columns == ["doc_id", "text", "node", "n_removed"]
    assert [(r["doc_id"], r["text"]) for r in kept.collect()] == [(1, None), (2, ""), (3, "one two")]
    assert contaminated_spans(documents(), benchmark).collect() == []
    assert contaminated_spans(documents(*rows), benchmark.limit(0)).collect() == []


def test_licences(documents):
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\n"
        "in the Software without restriction, including all rights.\n\nThe above copyright notice and this permission notice shall be included in all\n"
        "copies or substantial portions of the Software.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR\nIMPLIED."
    )
    rows = [
        (1, None), (2, ""), (3, "Some words.\nReleased under the MIT License.\nMore."), (4, mit),
        (5, "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0. Licensed under CC BY-NC 4.0."),
        (6, "A licence to read."), (7, "See the GNU General Public License for more details."), (7, "x" * 200_000),
        (8, "no stop before\nThis work is licensed under the GNU General Public License, version 3."),
    ]
    found = [(r["doc_id"], r["licences"], r["n_statements"]) for r in find_licences(documents(*rows)).collect()]
    assert found == [
        (1, [], 0), (2, [], 0), (3, ["MIT"], 1), (4, ["MIT"], 1), (5, ["CC-BY-NC", "Apache-2.0"], 3),
        (6, [], 0), (7, ["unmatched"], 1), (7, [], 0), (8, ["GPL-3.0"], 1),
    ]


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("skyledger.llm.topk.BLOCK_VECTORS", 64)
    monkeypatch.setattr("skyledger.llm.topk.BLOCK_QUERIES", 3)
    random.seed(6)
    rows = [(i, [random.choice((-1.0, -0.3, 0.0, 0.5, 0.501)) for _ in range(6)]) for i in range(400)]
    odd = [(500, None), (550, []), (600, [1.0, None] + [0.0] * 4), (650, [float("nan")] * 6), (700, [float("inf")] * 6), (None, [9.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in similar_embeddings(table).collect()}
    values = np.floor(np.array([v for _, v in rows], dtype=np.float32).astype(float) * 256).astype(int)
    expected = {}
    for q in range(0, 400, 50):
        best = sorted((-int(values[q] @ values[i]), i) for i in range(400) if i != q)[:5]
        expected |= {(q, rank): (i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert found == expected
    assert similar_embeddings(table.limit(0)).collect() == []
