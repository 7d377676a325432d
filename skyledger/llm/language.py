"""Identify the language of texts by the rank order of their n-grams.

A language's profile lists its most frequent n-grams in order: sequences of one to
three bytes inside words, the words' edges included. A text's own list is compared
with each profile: every n-gram counts by how many places it is out of place, or by
the length of a profile if the profile lacks it. The profile with the smallest total
wins. N-grams that no profile has would add the same to each total and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.words import text_blocks, text_bytes

#: Length of a profile.
PROFILE_SIZE = 400
#: Labelled rows of each language that the profiles are learned from, about.
TRAINING_ROWS = 2_000
UNKNOWN = "und"
#: Bytes of text looked at in one go. N-grams take many times the memory of their text.
BLOCK_BYTES = 1_000_000
#: Counts held at a time while texts are compared with profiles.
TABLE_CELLS = 500_000

#: Where the numbers of n-grams of one, two and three bytes begin.
_SINGLES, _PAIRS, _TRIPLES = (1 << 24) + (1 << 16), 1 << 24, 0
_EDGE = ord("_")
_LETTER = np.array([chr(b).isalpha() or b > 127 for b in range(256)])


def letter_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of all texts and the text of each.

    An n-gram is the number its bytes make, plus a constant for its length. Everything
    between two words is one edge, and no n-gram reaches over an edge.
    """
    data, offsets = text_bytes(pc.binary_join_element_wise(pc.utf8_lower(texts), "", " "))
    letter = _LETTER[data]
    if not letter.any():
        return np.empty(0, np.int32), np.empty(0, np.int32)
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))[kept]
    last = np.where(letter, data, _EDGE)[kept].astype(np.int32)
    middle = np.append(np.int32(_EDGE), last[:-1])
    first = np.append(np.int32(_EDGE), middle[:-1])
    single, triple = last != _EDGE, middle != _EDGE
    pair = middle << 8 | last
    grams = [last[single] + _SINGLES, pair + _PAIRS, (first << 16 | pair)[triple] + _TRIPLES]
    return np.concatenate(grams), np.concatenate([row[single], row, row[triple]])


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (b for batch in batches for b in text_blocks(batch, size=BLOCK_BYTES)):
        grams, row = letter_ngrams(block.column("text"))
        names = block.column("lang").dictionary_encode()
        pairs, counts = np.unique(names.indices.to_numpy()[row].astype(np.int64) << 32 | grams, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [names.dictionary.take(pa.array(pairs >> 32)), pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), pa.array(counts)],
            names=["lang", "gram", "n"],
        )


def learn_profiles(labelled: DataFrame, rows: int = TRAINING_ROWS, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each value of lang, most frequent first.

    ``labelled`` needs doc_id, text and lang; rows where text or lang is NULL teach
    nothing. About ``rows`` rows of each language are read, chosen by a hash of
    doc_id; a language with fewer rows is read whole. Ties go to the smaller n-gram.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    totals = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not totals:
        return {}
    share = F.create_map(*chain.from_iterable((F.lit(k), F.lit(rows / n)) for k, n in sorted(totals.items())))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6 < share[F.col("lang")])
    counts = chosen.select("lang", "text").mapInArrow(_count_by_language, "lang string, gram int, n long")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("place", place).where(F.col("place") <= size)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r["lang"], r["place"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Profiles:
    """Language profiles as a table of places, one row per language."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.languages = sorted(profiles)
        self.grams = np.array(sorted(set(chain.from_iterable(profiles.values()))), dtype=np.int32)
        self.size = size
        self.table: np.ndarray | None = None
        self.places = np.full((len(self.languages), len(self.grams)), size, dtype=np.int32)
        for row, lang in enumerate(self.languages):
            self.places[row, np.searchsorted(self.grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def identify(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        """Language and score of each text; equally good languages go to the first by name."""
        if len(self.grams) == 0:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        if self.table is None:  # made where it is used, as it is too large to be sent to each task
            self.table = np.full(_SINGLES + 256, -1, dtype=np.int32 if len(self.grams) > 2**15 else np.int16)
            self.table[self.grams] = np.arange(len(self.grams))
        languages, scores = [], []
        step = max(1, TABLE_CELLS // len(self.grams))
        for start in range(0, len(texts), step):
            part = texts[start : start + step]
            grams, row = letter_ngrams(part)
            known = self.table[grams]
            cells = row[known >= 0] * np.int64(len(self.grams)) + known[known >= 0]
            best, score = self._compare(np.bincount(cells, minlength=len(part) * len(self.grams)).reshape(len(part), -1))
            languages += best
            scores += score
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_pylist()
        return [x if y else UNKNOWN for x, y in zip(languages, lettered)], [x if y else 0.0 for x, y in zip(scores, lettered)]

    def _compare(self, counts: np.ndarray) -> tuple[list[str], list[float]]:
        # N-grams that are equally frequent in a text share the first of their places.
        order = np.argsort(-counts.astype(np.int32), axis=1)
        ranked = np.take_along_axis(counts, order, axis=1)
        new = np.zeros(counts.shape, dtype=np.int32)
        new[:, 1:] = np.where(ranked[:, 1:] != ranked[:, :-1], np.arange(1, counts.shape[1], dtype=np.int32), 0)
        own = np.empty_like(new)
        np.put_along_axis(own, order, np.maximum.accumulate(new, axis=1), axis=1)
        listed = (counts > 0) & (own < self.size)
        totals = np.column_stack(
            [np.where(listed, np.where(places < self.size, np.abs(own - places), self.size), 0).sum(axis=1) for places in self.places]
        )
        score = 1 - totals.min(axis=1) / np.maximum(listed.sum(axis=1) * self.size, 1)
        return [self.languages[i] for i in totals.argmin(axis=1)], np.where(listed.any(axis=1), score, 0.0).tolist()


def identify_language(
    docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE, names: tuple[str, str] = ("lang_pred", "score")
) -> DataFrame:
    """Add the language and a score (0 to 1, higher is closer) to documents; only text is looked at.

    A text that is NULL or has no letter gets ``und`` and 0. So does every text if
    there are no profiles. Existing columns with the two ``names`` are replaced; rows
    are judged one by one, so repeated rows get equal results.
    """
    model = Profiles(profiles, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in text_blocks(batch, size=BLOCK_BYTES)):
            languages, scores = model.identify(block.column("text"))
            added = [pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays([*block.columns, *added], names=[*block.schema.names, *names])

    docs = docs.drop(*names)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields]
    return docs.mapInArrow(run, ", ".join([*fields, f"{names[0]} string", f"{names[1]} double"]))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents that no profile is learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def label_documents(docs: DataFrame) -> DataFrame:
    """Predict every document's language with profiles learned from those not held out."""
    profiles = learn_profiles(docs.where(~held_out()))
    labelled = identify_language(docs.select("doc_id", "text"), profiles)
    return labelled.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """Drop documents whose language can't be told, and fill in lang where it is NULL.

    Rejected are texts without any letter and, if no document has a lang to learn
    from, all others too. ``docs`` needs doc_id, text and lang; all columns stay.
    """
    judged = identify_language(docs, learn_profiles(docs), names=("_found", "_score")).where(F.col("_found") != UNKNOWN)
    return judged.withColumn("lang", F.coalesce("lang", "_found")).select(*docs.columns)
