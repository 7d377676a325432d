"""Score how toxic texts are, from the parts of their words.

Every sequence of three to five bytes inside a word, its edges included, has a vector. The
vectors of a text are averaged, and a linear softmax over the average says how likely the
text is toxic. Vectors and softmax are trained together. Words that were never seen, such
as misspellings and compounds, share most of their parts with known ones.

Vectors and softmax are linear, so after training one number per subword says all: what
it adds to a text's score. Only these numbers are sent to the tasks that score texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.words import NOT_ALPHANUMERIC, hash_words, mix, text_blocks, text_bytes

#: Labelled texts of each class that are learned from, at most, and the bytes that one of them may have.
TRAINING_ROWS, TRAINING_BYTES = 2_000, 50_000
#: Score from which a text is called toxic.
THRESHOLD = 0.7

#: Bytes in a subword, least and most.
SHORTEST, LONGEST = 3, 5
#: Subwords are told apart by a hash of so many bits.
BUCKET_BITS = 20
#: Labelled texts that a subword must stand in to be learned.
COMMON = 3
#: Neutral subwords that are added to every text, so that a few words alone don't say much.
PADDING = 200.0
#: A word that stands n times in a text weighs n ** REPETITION in all, so that repeating it changes little.
REPETITION = 0.25

DIMENSIONS = 8
#: Steps of training, texts in each, learning rate at the start, pull of vectors towards zero, and length of averages.
STEPS, BATCH, RATE, DECAY, SCALE = 800, 50, 0.02, 3e-4, 50.0

_EDGE = np.uint32(1)
_BASE, _SPREAD = np.uint32(0x01000193), np.uint32(0x9E3779B1)


def subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Subwords of all texts, one length after the other: number of each and of its word, counted over all texts."""
    data, _ = text_bytes(pc.binary_join_element_wise(pc.utf8_lower(texts), "", " "))
    inside = ~NOT_ALPHANUMERIC[data]
    # One edge stays between two words.
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    letters = np.append(_EDGE, np.where(inside, data, _EDGE)[kept]).astype(np.uint32)
    edge = letters == _EDGE
    word = np.cumsum(edge, dtype=np.int32) - np.int32(1)
    hashes, whole = letters, np.ones(len(letters), dtype=bool)
    for length in range(2, LONGEST + 1):
        hashes, whole = hashes[:-1] * _BASE + letters[length - 1 :], whole[:-1]
        if length > 2:
            whole = whole & ~edge[length - 2 : -1]
        if length >= SHORTEST:
            starts = np.flatnonzero(whole)
            yield (hashes[starts] * _SPREAD) >> np.uint32(32 - BUCKET_BITS), word[starts]


def probability(scores: np.ndarray) -> np.ndarray:
    """Softmax of two classes, from the difference of their scores."""
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def weigh_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and weight of every word. Words that stand n times in their text weigh n ** REPETITION in all."""
    words = hash_words(pc.utf8_lower(texts), NOT_ALPHANUMERIC)
    _, kind, counts = np.unique(mix(words.hash ^ words.row.astype(np.uint64)), return_inverse=True, return_counts=True)
    return words.row, (counts ** (REPETITION - 1))[kind]


def text_bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, subword and share of the text, for every different subword of each text, in order of text."""
    bags = []
    for first in range(0, len(texts), BATCH):  # a few texts at a time, as all subwords of all texts need much memory
        part = texts[first : first + BATCH]
        row, weight = weigh_words(part)
        pairs, weights = zip(*((row[word] << BUCKET_BITS | bucket, weight[word]) for bucket, word in subwords(part)))
        pairs, place = np.unique(np.concatenate(pairs), return_inverse=True)
        weights, row = np.bincount(place, np.concatenate(weights)), pairs >> BUCKET_BITS
        share = weights / (np.bincount(row, weights) + PADDING)[row]
        bags.append(((row + first).astype(np.int32), (pairs & ((1 << BUCKET_BITS) - 1)).astype(np.int32), share.astype(np.float32)))
    return tuple(np.concatenate(column) for column in zip(*bags)) if bags else (np.empty(0, np.int32),) * 3


def learn(texts: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Train on whole texts with labels 0 and 1; return what each subword adds to a text's score, and the score of none.

    Both classes weigh the same, however many texts they have. If one of them has no text
    with common subwords, nothing is learned and every text scores 0.5.
    """
    values = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
    row, bucket, share = text_bags(texts)
    known = np.bincount(bucket, minlength=len(values))[bucket] >= COMMON
    row, share = row[known], share[known]
    buckets = np.unique(bucket[known])
    part = np.searchsorted(buckets, bucket[known]).astype(np.int32)
    starts = np.searchsorted(row, np.arange(len(texts) + 1))
    present = np.flatnonzero(np.diff(starts))
    if len(np.unique(toxic[present])) < 2:
        return values, 0.0
    weight = np.where(toxic == 1, 0.5 / max(toxic[present].sum(), 1), 0.5 / max((1 - toxic[present]).sum(), 1)) * len(present)
    share *= np.float32(SCALE)

    rng = np.random.default_rng(1)
    weights = [rng.normal(0, 0.1, (len(buckets), DIMENSIONS)), rng.normal(0, 0.5, DIMENSIONS), np.zeros(1)]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    order = np.concatenate([rng.permutation(present) for _ in range(1 + STEPS * BATCH // max(len(present), 1))])
    for step in range(1, STEPS + 1):
        batch = order[(step - 1) * BATCH : step * BATCH]
        sizes = starts[batch + 1] - starts[batch]
        at = np.repeat(starts[batch] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        vectors, direction, level = weights
        ids, shares = part[at], share[at]
        found = np.add.reduceat(np.einsum("ij,j->i", vectors, direction)[ids] * shares, np.cumsum(sizes) - sizes) + level
        error = weight[batch] * (probability(found) - toxic[batch]) / len(batch)
        by_part = np.bincount(ids, np.repeat(error, sizes) * shares, len(buckets))
        slopes = [np.outer(by_part, direction) + DECAY * vectors, np.einsum("ij,i->j", vectors, by_part), np.array([error.sum()])]
        for value, slope, mean, square in zip(weights, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            value -= RATE * (1 - step / (STEPS + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    values[buckets] = np.einsum("ij,j->i", weights[0], weights[1]) * SCALE
    return values, float(weights[2][0])


def score_texts(texts: pa.Array, values: np.ndarray, level: float) -> np.ndarray:
    """Probability that each text is toxic; that of none for a text without words."""
    row, weight = weigh_words(texts)
    total, size = np.zeros(len(texts)), np.full(len(texts), PADDING)
    for bucket, word in subwords(texts):
        of, weights = row[word], weight[word]
        total += np.bincount(of, values[bucket] * weights, len(texts))
        size += np.bincount(of, weights, len(texts))
    return probability(total / size + level)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def learn_from_labels(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Train on ``docs`` (doc_id, text) whose ``labels`` (doc_id, toxic) are 0 or 1.

    Of each class up to ``rows`` labels are used, chosen by a hash of doc_id, and of these
    the texts of up to TRAINING_BYTES bytes. This sample is all that reaches the driver.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("_toxic"))
    of_class = lambda toxic: labels.where(F.col("_toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").where(F.octet_length("text") <= TRAINING_BYTES)
    sample = texts.join(F.broadcast(of_class(0).unionByName(of_class(1))), "doc_id").select("text", "_toxic").toArrow()
    return learn(sample["text"].combine_chunks(), sample["_toxic"].to_numpy())


def score_toxicity(docs: DataFrame, values: np.ndarray, level: float) -> DataFrame:
    """Add score (0 to 1, higher is likelier toxic) to documents; only text is looked at.

    A text that is NULL or has no word gets the score of a text that says nothing. Rows are
    judged one by one. An existing column of that name is replaced. The whole text counts,
    in about 80 times its size of memory.
    """
    known = np.flatnonzero(values).astype(np.int32)
    numbers = values[known]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
        table[known] = numbers
        for block in (b for batch in batches for b in text_blocks(batch)):
            scores = pa.array(score_texts(block.column("text"), table, level))
            yield pa.RecordBatch.from_arrays([*block.columns, scores], names=[*block.schema.names, "score"])

    docs = docs.drop("score")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields]
    return docs.mapInArrow(run, ", ".join([*fields, "score double"]))


def label_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with what the labels of those not held out teach; predicted is 1 from THRESHOLD on."""
    model = learn_from_labels(docs, labels.where(~held_out()))
    return score_toxicity(docs.select("doc_id", "text"), *model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
