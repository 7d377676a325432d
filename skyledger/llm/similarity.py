"""Join documents whose sets of five-word shingles are at least 80 % alike.

1. Documents with equal word sequences form one class of copies, so thousands of
   copies cost one comparison partner. Classes get a MinHash signature.
2. Classes that agree on any band of the signature may be similar. With 24 bands
   of 4 values, a pair at the threshold is missed with probability 3e-6.
3. The signatures of such pairs are compared 16 values at a time. A pair is dropped
   as soon as the posterior probability that it reaches the threshold, given the
   agreement seen so far and a uniform prior, falls below ``TOLERANCE``. Classes
   linked by the pairs that are left fall into candidate groups. Texts that share a
   band by chance don't link groups, so groups stay small however large the corpus is.
4. Inside a group, pairs that pass the same test are verified exactly on their shingles.

Bands and groups are cut into blocks of bounded size, and each pair of blocks is a
work unit of its own, so no task holds a whole large group. Pairs are counted inside
the units and never become rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.words import mix, plain_words, text_blocks, window_hashes
from skyledger.session import new_work_dir

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_VALUES = 24, 4
STEP = 16
TOLERANCE = 1e-4
#: Shingles in one block of a candidate group.
BLOCK_SHINGLES = 250_000
#: Classes in one block of those that agree on a band.
BLOCK_SIGNATURES = 4096

_SEEDS = mix(np.arange(1, BANDS * BAND_VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def least_agreement(threshold: float, tolerance: float) -> dict[int, int]:
    """Signature values that must agree after each step for a pair to stay.

    With a uniform prior, the similarity given m agreements among n values has a
    Beta(m + 1, n - m + 1) distribution; its upper tail is a binomial sum.
    """

    def reaches(m: int, n: int) -> float:
        return sum(comb(n + 1, i) * threshold**i * (1 - threshold) ** (n + 1 - i) for i in range(m + 1))

    steps = range(STEP, BANDS * BAND_VALUES + 1, STEP)
    return {n: next(m for m in range(n + 1) if reaches(m, n) >= tolerance) for n in steps}


def _rows_with_shingles(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the block that have words, their copy key, and their distinct shingles with where each row's begin."""
    words = plain_words(block.column("text"))
    if len(words.hash) == 0:
        empty = np.empty(0, np.int64)
        return empty, np.empty((0, 2), np.int64), np.empty(0, np.uint64), empty
    rows, firsts, counts = np.unique(words.row, return_index=True, return_counts=True)
    turns = words.place.astype(np.uint64)
    keys = np.column_stack(
        [np.add.reduceat(mix(words.hash + turns * _SEEDS[k]), firsts).view(np.int64) for k in range(2)]
    )
    size = SHINGLE_WORDS
    full = np.flatnonzero(words.row[: 1 - size] == words.row[size - 1 :]) if len(words.hash) >= size else np.empty(0, np.int64)
    short = np.flatnonzero(counts < size)
    shingles = np.concatenate([window_hashes(words.hash, size)[full], keys[short, 0].view(np.uint64)])
    owner = np.concatenate([np.searchsorted(rows, words.row[full]), short])
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    shingles, owner = shingles[new], owner[new]
    return rows, keys, shingles, np.searchsorted(owner, np.arange(len(rows)))


def _signatures(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """MinHash signature of each row, 32 bits a value."""
    columns = [np.minimum.reduceat(shingles * seed, begins) >> np.uint64(32) for seed in _SEEDS]
    return np.column_stack(columns).astype(np.uint32)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document; those without words have neither key nor signature."""
    names = ["doc_id", "digest", "key", "key2", "signature", "brief"]
    for block in (b for batch in batches for b in text_blocks(batch)):
        rows, keys, shingles, begins = _rows_with_shingles(block)
        known = block.select(names[:2])
        wordless = np.setdiff1d(np.arange(len(block)), rows)
        nothing = [pa.nulls(len(wordless), kind) for kind in (pa.int64(), pa.int64(), pa.binary(), pa.binary())]
        yield pa.RecordBatch.from_arrays([*known.take(pa.array(wordless)).columns, *nothing], names=names)
        if len(rows) == 0:
            continue
        signatures = _signatures(shingles, begins)
        yield pa.RecordBatch.from_arrays(
            [
                *known.take(pa.array(rows)).columns,
                pa.array(keys[:, 0]),
                pa.array(keys[:, 1]),
                pa.array([s.tobytes() for s in signatures], pa.binary()),
                pa.array([s.tobytes() for s in signatures.astype(np.uint8)], pa.binary()),
            ],
            names=names,
        )


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (b for batch in batches for b in text_blocks(batch)):
        rows, _, shingles, begins = _rows_with_shingles(block)
        if len(rows) == 0:
            continue
        signatures, edges = _signatures(shingles, begins), np.append(begins, len(shingles))
        kept = block.select(["node", "copies", "candidates"]).take(pa.array(rows))
        yield pa.RecordBatch.from_arrays(
            [
                *kept.columns,
                pa.array(np.diff(edges)),
                pa.array([shingles[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
                pa.array([s.tobytes() for s in signatures], pa.binary()),
            ],
            names=["node", "copies", "candidates", "n_shingles", "shingles", "signature"],
        )


def _promising(signatures: np.ndarray, i: int, others: np.ndarray, need: dict[int, int]) -> np.ndarray:
    """Those of ``others`` that agree well enough with row i after every step."""
    agreed = np.zeros(len(others), np.int64)
    for n, least in need.items():
        agreed += (signatures[others, n - STEP : n] == signatures[i, n - STEP : n]).sum(axis=1)
        others, agreed = others[agreed >= least], agreed[agreed >= least]
    return others


def _join_labels(label: np.ndarray, members: np.ndarray) -> None:
    """Give everything that carries a label of the members the smallest of these labels."""
    met = np.unique(label[members])
    if len(met) > 1:
        label[np.isin(label, met)] = met[0]


def _link_alike(signatures: np.ndarray, need: dict[int, int]) -> np.ndarray:
    """First row that each row is linked to over promising pairs; rows linked already aren't compared."""
    places = np.arange(len(signatures))
    label = places.copy()
    for i in range(len(signatures) - 1):
        others = places[i + 1 :][label[i + 1 :] != label[i]]
        others = _promising(signatures, i, others, need) if len(others) else others
        if len(others):
            _join_labels(label, np.append(others, i))
    return label


def _link_bands(threshold: float, tolerance: float):
    need = least_agreement(threshold, tolerance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Link the classes of each unit; rows come in order of unit, and one may go on in the next batch."""
        held = None
        for batch in chain(batches, [None]):
            parts = [b for b in (held, batch) if b is not None and len(b)]
            if not parts:
                continue
            rows = pa.Table.from_batches(parts).combine_chunks()
            unit, node = rows["unit"].to_numpy(), rows["node"].to_numpy()
            edges = np.flatnonzero(np.diff(unit, prepend=unit[0] - 1, append=unit[-1] + 1))
            if batch is not None:
                held, edges = rows.slice(edges[-2]).to_batches()[0], edges[:-1]
            # One byte of each value does: chance agreement only adds candidates.
            signatures = np.frombuffer(b"".join(rows["brief"].to_pylist()), np.uint8).reshape(len(rows), -1)
            label = np.arange(len(rows))
            for first, end in zip(edges, edges[1:]):
                label[first:end] = first + _link_alike(signatures[first:end], need)
            linked = np.flatnonzero(label != np.arange(len(rows)))
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[label[linked]])], names=["node", "lead"])

    return run


def _units(members: DataFrame) -> DataFrame:
    """Deal the members of each group into its number of ``blocks``; a unit is one block (first = second) or two."""
    return (
        members.withColumn("part", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("first", F.least("part", "other"))
        .withColumn("second", F.greatest("part", "other"))
    )


def _compare(threshold: float, tolerance: float):
    need = least_agreement(threshold, tolerance)

    def run(unit: pd.DataFrame) -> pd.DataFrame:
        """Links between the members of a unit: within its block if it has one, else between its two."""
        unit = unit.sort_values("node", ignore_index=True)
        node, copies = unit["node"].to_numpy(), unit["copies"].to_numpy()
        part = unit["part"].to_numpy()
        across = bool((unit["first"] != unit["second"]).iloc[0])
        signatures = np.frombuffer(b"".join(unit["signature"]), np.uint32).reshape(len(unit), -1)
        sizes = unit["n_shingles"].to_numpy()
        begins = np.cumsum(sizes) - sizes
        _, flat = np.unique(np.frombuffer(b"".join(unit["shingles"]), np.uint64), return_inverse=True)
        held = np.zeros(int(flat.max()) + 1, dtype=bool)
        links, label = np.zeros(len(unit), np.int64), np.arange(len(unit))
        for i in range(len(unit) - 1):
            others = np.arange(i + 1, len(unit))
            if across:
                others = others[part[others] != part[i]]
            others = _promising(signatures, i, others, need)
            if len(others) == 0:
                continue
            mine = flat[begins[i] : begins[i] + sizes[i]]
            held[mine] = True
            n = sizes[others]
            steps = np.cumsum(n) - n
            shared = np.add.reduceat(held[flat[np.repeat(begins[others] - steps, n) + np.arange(n.sum())]].astype(np.int64), steps)
            held[mine] = False
            others = others[shared >= threshold * (sizes[i] + n - shared) - 1e-9]
            links[i] += copies[others].sum()
            links[others] += copies[i]
            _join_labels(label, np.append(others, i))
        return pd.DataFrame({"node": node, "links": links, "root": node[label]})[links > 0]

    return run


def _classify(docs: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Result of similar_documents with two columns more: digest (hash of the text) and stays (first document of its class)."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("digest"))
    path = new_work_dir(spark, "sketches")
    named = docs.withColumn("text", F.when(F.col("doc_id").isNotNull(), F.col("text")))
    sketched = named.mapInArrow(_sketch, "doc_id long, digest long, key long, key2 long, signature binary, brief binary")
    sketched.write.parquet(path)
    sketches = spark.read.parquet(path)
    # Classes are numbered, as different texts may share a doc_id; the checkpoint keeps the numbers.
    classes = (
        sketches.where("key IS NOT NULL")
        .groupBy("key", "key2")
        .agg(
            F.min(F.struct("doc_id", "digest")).alias("first"), F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("signature", "brief"))
        )
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )

    width = 4 * BAND_VALUES
    keys = [F.xxhash64(F.lit(band), F.substring("signature", band * width + 1, width)) for band in range(BANDS)]
    bands = classes.select("node", F.explode(F.array(*keys)).alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = shared.select("band", F.ceil(F.col("n") / BLOCK_SIGNATURES).alias("blocks"))
    agreeing = bands.join(shared, "band").join(classes.select("node", "brief"), "node")
    units = _units(agreeing).select(F.xxhash64("band", "first", "second").alias("unit"), "node", "brief")
    likely = units.repartition("unit").sortWithinPartitions("unit").mapInArrow(_link_bands(threshold, tolerance), "node long, lead long")
    groups = connected_components(likely.distinct().checkpoint(), "node", "lead")

    members = (
        docs.join(groups.join(classes, "node").select("first.*", "node", "copies", F.col("component").alias("candidates")), ["doc_id", "digest"])
        .dropDuplicates(["doc_id", "digest"])
        .mapInArrow(
            _members,
            "node long, copies long, candidates long, n_shingles long, shingles binary, signature binary",
        )
        .checkpoint()
    )
    blocks = members.groupBy("candidates").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    found = (
        _units(members.join(blocks, "candidates"))
        .groupBy("candidates", "first", "second")
        .applyInPandas(_compare(threshold, tolerance), "node long, links long, root long")
        .checkpoint()
    )
    near = connected_components(found, "node", "root").join(classes.select("node", "first"), "node")
    leads = near.groupBy("component").agg(F.min("first").alias("lead"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (
        classes.drop("signature", "brief")
        .join(near.join(leads, "component").select("node", "lead"), "node", "left")
        .join(links, "node", "left")
        .select(
            "key",
            "key2",
            F.coalesce("lead", "first").alias("lead"),
            F.col("first.doc_id").alias("copy_of"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    own = F.col("doc_id")
    linked = sketches.select("doc_id", "digest", "key", "key2").join(classes, ["key", "key2"])
    linked = linked.withColumns({"class_id": F.col("lead.doc_id"), "stays": F.col("lead") == F.struct("doc_id", "digest")})
    rest = sketches.where("key IS NULL").withColumns(
        {"class_id": own, "copy_of": own, "n_links": F.lit(0).cast("long"), "stays": F.lit(True)}
    )
    columns = ["doc_id", "digest", "class_id", "copy_of", "n_links", "stays"]
    return linked.select(*columns).unionByName(rest.select(*columns))


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """Near-duplicate class and number of similar documents of each document.

    ``docs`` needs doc_id and text; other columns are ignored. Words are runs of
    letters and digits in any case; two documents are linked if the Jaccard similarity of
    their sets of five-word shingles is at least ``threshold``. A text of one to
    four words is one shingle by itself.

    Returns one row per input row: doc_id, class_id (smallest doc_id reachable over
    links), copy_of (smallest doc_id with the same words) and n_links (other
    documents linked to it, copies included). NULL texts, texts without words and
    rows without doc_id have no links and form their own class. Rows that share a
    doc_id are counted and compared like any others.
    """
    return _classify(docs, threshold, tolerance).select("doc_id", "class_id", "copy_of", "n_links")


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """Keep only the document with the smallest doc_id of each near-duplicate class; all columns stay.

    Of different texts under that doc_id one is kept. Rows equal in doc_id and text are
    one document: they stay or go together.
    """
    gone = _classify(docs, THRESHOLD, TOLERANCE).where("NOT stays")
    gone = gone.select(F.col("doc_id").alias("_similar"), F.col("digest").alias("_digest")).distinct()
    return docs.join(gone, (docs["doc_id"] == gone["_similar"]) & (F.xxhash64(docs["text"]) == gone["_digest"]), "left_anti")
