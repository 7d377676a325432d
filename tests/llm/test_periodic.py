"""Periodic runs against a search that tries every period."""

import hashlib
import random

import pyarrow as pa

from skyledger.llm.periodic import collapse_runs, find_runs, run_report
from skyledger.llm.words import SPACES, hash_words


def runs_by_search(words, min_length=24, min_periods=3):
    found = []
    for period in range(1, len(words) // min_periods + 1):
        first = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - first + period
                run = words[first : first + length]
                smaller = any(run[p:] == run[:-p] for p in range(1, period))
                if length >= max(min_length, min_periods * period) and not smaller:
                    found.append((first, length, period))
                first = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def random_words(rng):
    words = []
    for _ in range(rng.randint(0, 5)):
        words += rng.choices("abc", k=rng.randint(1, 9)) * rng.randint(1, 12) + rng.choices("abcd", k=rng.randint(0, 3))
    return words


def test_runs_equal_those_of_a_full_search():
    rng = random.Random(3)
    for _ in range(20):
        texts = [random_words(rng) for _ in range(4)]
        for limits in ((24, 3), (6, 2), (12, 4)):
            expected, start = [], 0
            for words in texts:
                expected += [[start + s, length, period] for s, length, period in runs_by_search(words, *limits)]
                start += len(words)
            block = hash_words(pa.array([" ".join(w) for w in texts] + [None, ""]), SPACES)
            assert find_runs(block, *limits).tolist() == expected


def test_collapse_keeps_one_period(spark, documents):
    prose = " ".join(f"word{i}" for i in range(50))
    rows = [(1, None), (2, ""), (3, prose), (4, "x " + "a b\n" * 12 + "a y"), (5, "z " * 100_000), (5, "z  z"), (6, "a b " * 11)]
    found = sorted(map(tuple, collapse_runs(documents(*rows)).collect()), key=lambda r: (r[0], r[1]))
    assert found == [
        (1, 0, [], ""), (2, 0, [], ""), (3, 50, [], prose), (4, 27, [(1, 25, 2)], "x a b y"), (5, 2, [], "z z"),
        (5, 100_000, [(0, 100_000, 1)], "z"), (6, 22, [], ("a b " * 11).strip()),
    ]
    assert collapse_runs(documents(*rows).limit(0)).isEmpty()


def test_report_names_the_most_periodic_run(spark, documents):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    abc, de, f = "a b c " * 10, "d e " * 12, "f g " * 12
    rows = {r["doc_id"]: r for r in run_report(documents((1, abc + de + f), (2, None))).collect()}
    assert tuple(rows[1])[1:6] == (3, 30, 24, 2, 12_000)
    assert rows[1]["runs_sha256"] == digest("0,30,3\n30,24,2\n54,24,2\n")
    assert rows[1]["collapsed_sha256"] == digest("a b c d e f g")
    assert tuple(rows[2])[1:] == (0, None, None, None, None, digest(""), digest(""))
