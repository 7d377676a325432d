"""Find stretches of a text that repeat themselves, and keep one period of each.

A run is a stretch of consecutive words in which words ``period`` apart are equal and
that can't be made longer on either side. Runs are found from the common beginnings of
a text's suffixes:

1. Suffixes are put in order by doubling, which also tells how many words neighbours in
   that order have in common.
2. Neighbours are united in classes, those with the longest common beginning first. A
   class keeps its positions in text order.
3. Two positions that a union makes adjacent in their class, and whose distance is small
   against the common beginning, lie one period apart: the text from the first on repeats
   itself as far as the common beginning reaches. Any smaller period would have put a
   position between the two, so the distance is the smallest period.

Only positions that share enough words with another take part in the last two steps;
ordinary prose has hardly any.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.words import SPACES, Words, hash_words, text_blocks

#: Words in a run, at least.
MIN_LENGTH = 24
#: Periods in a run, at least.
MIN_PERIODS = 3

_RESULT = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def sort_suffixes(words: Words) -> tuple[np.ndarray, list[np.ndarray]]:
    """All suffixes in order, and for 1, 2, 4, ... words the rank of each position by that many words.

    Positions have equal ranks if they lie in the same text and so many words from there
    on are equal. Each list of ranks has one more entry, for the place after the last word.
    """
    size = len(words.hash)
    order = np.lexsort((words.hash, words.row))
    new = np.ones(size, dtype=bool)
    new[1:] = (words.hash[order[1:]] != words.hash[order[:-1]]) | (words.row[order[1:]] != words.row[order[:-1]])
    ends = np.searchsorted(words.row, words.row, side="right")
    rank = np.full(size + 1, -1, dtype=np.int32)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(size), 0))
    ranks, step = [rank], 1
    while True:
        # Only suffixes that aren't yet told apart from a neighbour are sorted again.
        alone = new & np.append(new[1:], True)
        places = np.flatnonzero(~alone)
        if len(places) == 0:
            return order, ranks
        at = order[places]
        beyond = at + step
        following = np.where(beyond < ends[at], rank[np.minimum(beyond, size)], -1).astype(np.int64) + 1
        key = rank[at].astype(np.int64) << 32 | following
        sorting = np.argsort(key, kind="stable")
        key, at = key[sorting], at[sorting]
        order[places] = at
        new[places[1:]] = key[1:] != key[:-1]
        rank = rank.copy()
        rank[at] = np.maximum.accumulate(np.where(new[places], places, 0))
        ranks.append(rank)
        step *= 2


def common_beginnings(order: np.ndarray, ranks: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in suffix order with ``least`` or more common words: both positions and the number of common words."""
    coarse = ranks[min(least.bit_length() - 1, len(ranks) - 1)]
    pairs = np.flatnonzero(coarse[order[1:]] == coarse[order[:-1]])
    one, other = order[pairs], order[pairs + 1]
    common = np.zeros(len(pairs), dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        common += (ranks[level][one + common] == ranks[level][other + common]).astype(np.int64) << level
    enough = common >= least
    return one[enough], other[enough], common[enough]


def adjacent_positions(one: np.ndarray, other: np.ndarray, common: np.ndarray, periods: int) -> Iterator[tuple[int, int, int]]:
    """Unite neighbours by decreasing common beginning; yield (position, distance, common) of what becomes adjacent.

    Only pairs whose common beginning holds ``periods`` - 1 distances or more are given.
    """
    classes: dict[int, list[int]] = {}
    for i in np.argsort(-common, kind="stable").tolist():
        a, b, shared = int(one[i]), int(other[i]), int(common[i])
        large, small = classes.get(a) or [a], classes.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        reach = shared // (periods - 1)
        before = -1
        for position, after in zip(small, [*small[1:], None]):
            place = bisect_left(large, position)
            # Where another of the smaller class stands between the two, they aren't adjacent.
            if place and large[place - 1] > before and position - large[place - 1] <= reach:
                yield large[place - 1], position - large[place - 1], shared
            if place < len(large) and (after is None or large[place] < after) and large[place] - position <= reach:
                yield position, large[place] - position, shared
            before = position
        for position in small:
            insort(large, position)
            classes[position] = large
        classes[a] = classes[b] = large


def find_runs(words: Words, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """Runs of all texts of a block as rows of (first word within the block, length, period), by start, then period."""
    least = max(min_length - min_length // min_periods, 1)
    if len(words.hash) <= least:
        return np.empty((0, 3), dtype=np.int64)
    found = [
        (start, period + common, period)
        for start, period, common in adjacent_positions(*common_beginnings(*sort_suffixes(words), least), min_periods)
        if period + common >= min_length
        # A run starts where the word before breaks the period.
        and (words.place[start] == 0 or words.hash[start - 1] != words.hash[start + period - 1])
    ]
    return np.array(sorted(found, key=lambda r: (r[0], r[2])), dtype=np.int64).reshape(-1, 3)


def repeated_words(runs: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a run after its first period."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def _collapse_block(block: pa.RecordBatch, min_length: int, min_periods: int) -> pa.RecordBatch:
    words = hash_words(block.column("text"), SPACES)
    runs = find_runs(words, min_length, min_periods)
    repeated = repeated_words(runs, len(words.hash))
    first_word = np.searchsorted(words.row, np.arange(block.num_rows + 1))
    first_run = np.searchsorted(runs[:, 0], first_word)
    listed, texts = [], []
    for row, text in enumerate(block.column("text").cast(pa.large_binary()).to_pylist()):
        kept = (text or b"").split()
        own = runs[first_run[row] : first_run[row + 1]]
        if len(own):
            gone = repeated[first_word[row] : first_word[row + 1]].tolist()
            kept = [word for word, dropped in zip(kept, gone) if not dropped]
        start = int(first_word[row])
        listed.append([{"start": s - start, "length": n, "period": p} for s, n, p in own.tolist()])
        texts.append(b" ".join(kept).decode())
    return pa.RecordBatch.from_arrays(
        [block.column("doc_id").cast(pa.int64()), pa.array(np.diff(first_word)), pa.array(listed, _RUNS), pa.array(texts, pa.string())],
        names=["doc_id", "n_words", "runs", "text"],
    )


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Find the periodic runs of every text and drop the words that only repeat a run's first period.

    ``docs`` needs doc_id and text; other columns are ignored. Words are runs of characters
    other than ASCII white space, compared unchanged. A run has at least ``min_length``
    words and ``min_periods`` (2 or more) periods. Returns one row per input row: doc_id,
    n_words, runs (start, length and period in words, by start, then period) and text (the
    words kept, joined by one space). Runs may overlap; a word goes if it repeats in any.

    Texts are handled one by one, so repeated rows give equal rows. NULL and empty texts
    have no words, no runs and an empty text. A text is handled whole, in about 200 bytes of
    memory per word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in text_blocks(batch)):
            yield _collapse_block(block, min_length, min_periods)

    return docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(run, _RESULT)


#: The most periodic run comes first; equally periodic ones by start, then period.
_MOST_PERIODIC = """
    get(array_sort(runs, (a, b) -> CASE
        WHEN a.length * b.period <> b.length * a.period THEN IF(a.length * b.period > b.length * a.period, -1, 1)
        WHEN a.start <> b.start THEN IF(a.start < b.start, -1, 1)
        ELSE IF(a.period < b.period, -1, IF(a.period > b.period, 1, 0)) END), 0)"""


def run_report(docs: DataFrame) -> DataFrame:
    """How repetitive each text is: number of runs, the most periodic one, and digests of all runs and of the collapsed text.

    start, length, period and exponent_milli (1000 x length / period, rounded down) are NULL
    for a text without runs. runs_sha256 covers ``start,length,period`` and a line feed for
    each run, collapsed_sha256 the text that ``collapse_runs`` leaves.
    """
    return collapse_runs(docs).withColumn("top", F.expr(_MOST_PERIODIC)).selectExpr(
        "doc_id",
        "CAST(size(runs) AS LONG) AS n_runs",
        "top.start",
        "top.length",
        "top.period",
        "1000 * top.length DIV top.period AS exponent_milli",
        "sha2(array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), ''), 256) AS runs_sha256",
        "sha2(text, 256) AS collapsed_sha256",
    )
