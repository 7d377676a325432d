"""Find benchmark items inside documents, also if a few words were changed.

Items and document windows are embedded by random walks: at each step the walk
writes down the word it stands on and moves on or stays, as a random bit chosen by
step and word says. Two texts at a small edit distance fall back into step after an
edit, so their walks agree in most places: edit distance becomes Hamming distance.
Each repetition samples a few places of the walk; a window whose words there equal
an item's is a candidate. Candidates are verified by exact word edit distance.

An item is embedded from its start and from many places after it. Short items leave room
for few walks and an edit spoils much of them, so they are sought in more repetitions with
shorter walks. Unchanged copies need no luck: they are found by a hash of their first words,
whatever their length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.words import Words, mix, plain_words, text_blocks, window_hashes

#: Items with fewer words say too little to be searched for; those with fewer than EDITED_WORDS only count unchanged.
MIN_WORDS, EDITED_WORDS = 3, 8
#: Share of an item's words that may be inserted, deleted or replaced.
MAX_EDITS = 0.2
SAMPLED = 4
#: Repetitions for all items, and further ones for items of fewer than SHORT words.
REPETITIONS, SHORT_REPETITIONS, SHORT = 4, 10, 20
#: No walk takes more steps.
STEPS = 18
#: Characters of benchmark text searched for in one pass over the documents.
PASS_CHARACTERS = 20_000_000


def sampled_steps(repetition: int) -> list[int]:
    """Places of the walk that a repetition looks at: one of the first three, then every three to five steps.

    Repetitions for short items look at the first step and every one to three steps after it.
    """
    rng = np.random.default_rng(repetition)
    if repetition < REPETITIONS:
        return np.cumsum([repetition % 3, *rng.integers(3, 6, SAMPLED - 1)]).tolist()
    return np.cumsum([0, *rng.integers(1, 4, SAMPLED - 1)]).tolist()


def walk(words: np.ndarray, starts: np.ndarray, repetition: int, known: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Walk from each start; returns the starts and the words (uint64) sampled on the way, a column for each place.

    ``known``: for each sampled place a table of the words, by their low 16 bits, that
    any item shows there. Starts that meet another word are given up at once.
    """
    coins = words * (mix(np.array([repetition + 1], dtype=np.uint64))[0] | np.uint64(1))
    at, samples, sampled = starts, [], sampled_steps(repetition)
    for step in range(sampled[-1] + 1):
        if step in sampled:
            seen = words[at]
            if known is not None:
                stay = np.flatnonzero(known[len(samples)][(seen & np.uint64(0xFFFF)).astype(np.int64)])
                starts, at, seen, samples = starts[stay], at[stay], seen[stay], [s[stay] for s in samples]
            samples.append(seen)
        at = at + ((coins[at] >> np.uint64(63 - step)) & np.uint64(1)).astype(np.int64)
    return starts, np.column_stack(samples)


def walk_keys(samples: np.ndarray) -> np.ndarray:
    """One hash for the words sampled on a walk."""
    key = np.zeros(len(samples), np.uint64)
    for column in samples.T:
        key = mix(key ^ column)
    return key


def closest_part(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Smallest edit distance of an item to any part of ``words``, and that part's first word and the one after its last."""
    above = [(0, j) for j in range(len(words) + 1)]
    for i, word in enumerate(item.tolist(), 1):
        row = [(i, 0)]
        for j, other in enumerate(words.tolist(), 1):
            row.append(min((above[j - 1][0] + (word != other), above[j - 1][1]), (above[j][0] + 1, above[j][1]), (row[-1][0] + 1, row[-1][1])))
        above = row
    edits, last = min((edits, j) for j, (edits, _) in enumerate(above))
    return edits, above[last][1], last


def edits_allowed(words: int) -> int:
    """Edits that an item of so many words may have."""
    return int(MAX_EDITS * words) if words >= EDITED_WORDS else 0


class BenchmarkIndex:
    """Sampled walks of benchmark items by repetition, and hashes of their first words."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items: list[tuple[int, np.ndarray]] = []
        words = plain_words(pa.array([text for _, text in items], pa.string()))
        edges = np.searchsorted(words.row, np.arange(len(items) + 1))
        for (item_id, _), first, end in zip(items, edges, edges[1:]):
            if end - first >= MIN_WORDS:
                self.items.append((item_id, words.hash[first:end]))
        # The first 2, 4, 8, ... words of an item, as many as it has.
        self.beginnings: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for number, (_, own) in enumerate(self.items):
            size = 1 << (len(own).bit_length() - 1)
            self.beginnings[size][int(window_hashes(own[:size], size)[0])].append(number)
        self.beginnings = {size: dict(found) for size, found in self.beginnings.items()}
        self.walks = [
            walks for repetition in range(REPETITIONS + SHORT_REPETITIONS) if (walks := self._embed(repetition)) is not None
        ]

    def _embed(self, repetition: int) -> tuple[int, np.ndarray, dict[int, list[tuple[int, int]]], np.ndarray] | None:
        """Number, sorted keys, items and places of each key, and known words of a repetition; None if it has no walk."""
        places, known = defaultdict(list), np.zeros((SAMPLED, 1 << 16), dtype=bool)
        for number, (_, own) in enumerate(self.items):
            if len(own) < EDITED_WORDS or (repetition >= REPETITIONS and len(own) >= SHORT):
                continue
            starts = np.arange(0, len(own) - SAMPLED + 1, 3 if len(own) >= SHORT else 1)
            starts, samples = walk(np.append(own, np.zeros(STEPS, np.uint64)), starts, repetition)
            # A walk that stood still or ran past the end shows too little to tell texts apart.
            telling = [len({*row, 0}) == SAMPLED + 1 for row in samples.tolist()]
            starts, samples = starts[telling], samples[telling]
            for start, key in zip(starts.tolist(), walk_keys(samples).tolist()):
                places[key].append((number, start))
            for table, column in zip(known, samples.T):
                table[(column & np.uint64(0xFFFF)).astype(np.int64)] = True
        return (repetition, np.array(sorted(places), dtype=np.uint64), dict(places), known) if places else None

    def _copies(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Row, item and start of places that begin like an item."""
        for size, found in self.beginnings.items():
            own = window_hashes(words.hash, size)
            keys = np.array(sorted(found), dtype=np.uint64)
            for start in np.flatnonzero(keys[np.searchsorted(keys, own) % len(keys)] == own).tolist():
                for number in found[int(own[start])]:
                    yield int(words.row[start]), number, start

    def search(self, words: Words) -> Iterator[tuple[int, int, int, int, int]]:
        """Row, item, first word, number of words and edits of each item found in a block of texts."""
        if len(words.hash) == 0:
            return
        edges = np.searchsorted(words.row, np.arange(words.row[-1] + 2))
        padded, everywhere = np.append(words.hash, np.zeros(STEPS, np.uint64)), np.arange(len(words.hash))
        candidates = set(self._copies(words))
        for repetition, keys, places, known in self.walks:
            starts, samples = walk(padded, everywhere, repetition, known)
            own = walk_keys(samples)
            for i in np.flatnonzero(keys[np.searchsorted(keys, own) % len(keys)] == own):
                for number, offset in places[int(own[i])]:
                    candidates.add((int(words.row[starts[i]]), number, int(starts[i]) - offset))
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        done: dict[tuple[int, int], int] = {}
        for row, number, start in sorted(candidates):
            own = self.items[number][1]
            allowed = edits_allowed(len(own))
            if start - done.get((row, number), -len(own)) <= allowed // 2:
                continue  # the same place was verified just before
            first, last = max(edges[row], start - allowed), min(edges[row + 1], start + len(own) + allowed)
            if edges[row] <= start and np.array_equal(words.hash[start : start + len(own)], own) and start + len(own) <= edges[row + 1]:
                edits, first, last = 0, start, start + len(own)
            elif allowed == 0:
                continue
            else:
                edits, a, b = closest_part(own, words.hash[first:last])
                first, last = first + a, first + b
            if edits <= allowed:
                done[row, number] = start
                found[number, int(first)] = min(found.get((number, int(first)), (edits, row, last)), (edits, row, last))
        for (number, first), (edits, row, last) in found.items():
            yield row, self.items[number][0], int(first - edges[row]), int(last - first), edits


def _indexes(benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """The benchmark in parts of bounded size; each is sent to all tasks and searched for in one pass over the documents."""
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = int(total // PASS_CHARACTERS) + 1
    for part in range(passes):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part)
        yield BenchmarkIndex([(r["item_id"], r["text"]) for r in chosen.collect()])


def contaminated_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that occur in documents with at most a fifth of their words edited.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. Words are runs of letters and digits in any case. Returns doc_id, item_id, first_word,
    n_words and edits for each place found. Unchanged copies are always found; of items with a
    fifth of their words edited, at least 95 of 100 are. Items of fewer than EDITED_WORDS words count
    only unchanged. NULL texts and items that have no item_id or fewer than MIN_WORDS words
    match nothing; repeated items and documents are reported each.
    """
    return reduce(DataFrame.unionByName, (_search(docs, index) for index in _indexes(benchmark)))


def _search(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    shipped = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in text_blocks(batch)):
            hits = list(shipped.value.search(plain_words(block.column("text"))))
            if hits:
                out = pd.DataFrame(hits, columns=["row", "item_id", "first_word", "n_words", "edits"]).astype({"first_word": "int32", "n_words": "int32", "edits": "int32"})
                ids = block.column("doc_id").take(pa.array(out.pop("row")))
                out = pa.RecordBatch.from_pandas(out, preserve_index=False)
                yield pa.RecordBatch.from_arrays([ids, *out.columns], names=["doc_id", *out.schema.names])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, item_id long, first_word int, n_words int, edits int"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop every document that holds a benchmark item; all columns stay.

    Rows are judged one by one, so it doesn't matter whether doc_id is NULL or repeated.
    """
    for index in _indexes(benchmark):
        docs = _without_hits(docs, index)
    return docs


def _without_hits(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    shipped = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in text_blocks(batch)):
            clean = np.ones(len(block), dtype=bool)
            clean[[row for row, *_ in shipped.value.search(plain_words(block.column("text")))]] = False
            yield block.filter(pa.array(clean))

    return docs.mapInArrow(run, docs.schema)
