"""Remove passages that already occurred earlier in a corpus.

Every window of ``window`` consecutive words gets a Rabin-Karp hash. Windows
meet their copies in a bucket, where the earliest one (smallest doc_id, then
smallest start) stays and all others are marked; marked windows that overlap
merge into maximal removal spans.

Two steps keep the shuffle small and even:

* A task first settles the copies among its own rows and sends on only the
  earliest of them, so a passage found in a third of all documents costs a
  bucket one window per block of rows, not one per document.
* Windows travel in runs: neighbours that share the smallest hash of their
  ``ANCHOR`` -word pieces go to the same bucket, so document and position are
  sent once per run. Equal windows have equal pieces and always meet.

Two different windows are taken for copies if their 64-bit hashes agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.words import SPACES, hash_words, sliding_minimum, text_blocks, window_hashes

WINDOW = 20
ANCHOR = 8
#: Bytes of text whose windows one bucket gets, about. A bucket is compared by one task, in about ten times the memory.
BUCKET_BYTES = 64 * 2**20


def earliest_copies(hashes: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For windows in order of (doc, start): which are the first of their hash, and which repeat an earlier one."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = ranked[1:] != ranked[:-1]
    leader = order[new][np.cumsum(new) - 1]
    first = np.zeros(len(order), dtype=bool)
    first[order[new]] = True
    repeats = np.zeros(len(order), dtype=bool)
    repeats[order] = (doc[order] != doc[leader]) | (start[order] != start[leader])
    return first, repeats


def covered_spans(doc: np.ndarray, start: np.ndarray, window: int) -> np.ndarray:
    """Merge marked windows, in order of (doc, start), into rows of (doc, first word, word after the last)."""
    if len(doc) == 0:
        return np.empty((0, 3), dtype=np.int64)
    breaks = np.flatnonzero((doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + window)) + 1
    firsts, lasts = np.append(0, breaks), np.append(breaks, len(doc)) - 1
    return np.column_stack([doc[firsts], start[firsts], start[lasts] + window]).astype(np.int64)


def _bucket_windows(window: int, buckets: int):
    anchor = min(ANCHOR, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in text_blocks(batch)):
            block = block.sort_by("doc_id")
            ids = block.column("doc_id").to_numpy(zero_copy_only=False)
            words = hash_words(block.column("text"), SPACES)
            if len(words.hash) < window:
                continue
            within = np.flatnonzero(words.row[: 1 - window or None] == words.row[window - 1 :])
            hashes = window_hashes(words.hash, window)[within]
            doc, start = ids[words.row[within]], words.place[within]
            first, repeats = earliest_copies(hashes, doc, start)
            spans = covered_spans(doc[repeats], start[repeats], window)

            pieces = sliding_minimum(window_hashes(words.hash, anchor), window - anchor + 1)[within][first]
            target = (pieces % np.uint64(buckets)).astype(np.int64)
            hashes, doc, start = hashes[first], doc[first], start[first]
            order = np.argsort(target, kind="stable")
            target, hashes, doc, start = target[order], hashes[order], doc[order], start[order]
            new = np.ones(len(target), dtype=bool)
            new[1:] = (target[1:] != target[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
            runs = np.flatnonzero(new)
            sizes = np.diff(runs, append=len(target)).astype(np.int32)
            doc, start = doc[runs], start[runs].astype(np.int32)

            names, edges = np.unique(target, return_index=True)
            edges = np.append(edges, len(target))
            run_edges = np.searchsorted(runs, edges)
            rows = [
                (int(b), hashes[w0:w1].tobytes(), doc[r0:r1].tobytes(), start[r0:r1].tobytes(), sizes[r0:r1].tobytes(), None)
                for b, w0, w1, r0, r1 in zip(names, edges, edges[1:], run_edges, run_edges[1:])
            ]
            if len(spans):
                rows.append((int(spans[0, 0] % buckets), b"", b"", b"", b"", spans.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 5])],
                names=["bucket", "hashes", "doc", "start", "size", "spans"],
            )

    return run


def _compare_bucket(window: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        joined = {c: b"".join(rows[c]) for c in ("hashes", "doc", "start", "size")}
        hashes = np.frombuffer(joined["hashes"], np.uint64)
        doc = np.frombuffer(joined["doc"], np.int64)
        start = np.frombuffer(joined["start"], np.int32).astype(np.int64)
        size = np.frombuffer(joined["size"], np.int32).astype(np.int64)
        at = np.cumsum(size) - size
        order = np.lexsort((start, doc))
        doc, start, size, at = doc[order], start[order], size[order], at[order]
        within = np.arange(len(hashes)) - np.repeat(np.cumsum(size) - size, size)
        doc, start, hashes = np.repeat(doc, size), np.repeat(start, size) + within, hashes[np.repeat(at, size) + within]
        _, repeats = earliest_copies(hashes, doc, start)
        spans = [covered_spans(doc[repeats], start[repeats], window)]
        spans += [np.frombuffer(s, np.int64).reshape(-1, 3) for s in rows["spans"] if s is not None]
        found = np.concatenate(spans)
        return pd.DataFrame({"doc_id": found[:, 0], "span": found[:, 1] << 32 | found[:, 2]})

    return run


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"], batch["spans"]):
            words = text.encode().split() if text is not None else []
            removed = []
            for span in sorted(spans if spans is not None else []):
                first, last = int(span) >> 32, int(span) & 0xFFFFFFFF
                if removed and first <= removed[-1][1]:
                    removed[-1][1] = max(removed[-1][1], last)
                else:
                    removed.append([first, last])
            kept, at = [], 0
            for first, last in removed:
                kept += words[at:first]
                at = last
            kept += words[at:]
            rows.append((len(words), len(words) - len(kept), [{"first": a, "last": b - 1} for a, b in removed], b" ".join(kept).decode()))
        out = pd.DataFrame(rows, columns=["n_words", "n_removed", "removed", "text"])
        out.insert(0, "doc_id", batch["doc_id"].to_numpy())
        yield out


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word spans whose windows occur earlier: doc_id and span (first word << 32 | word after the last)."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    windows = (
        docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
        .select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(
            _bucket_windows(window, buckets),
            "bucket int, hashes binary, doc binary, start binary, size binary, spans binary",
        )
    )
    return windows.groupBy("bucket").applyInPandas(_compare_bucket(window), "doc_id long, span long")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Delete each word covered by a ``window``-word sequence that also starts earlier in the corpus.

    ``docs`` needs doc_id and text; other columns are ignored. Words are runs of
    characters other than ASCII white space, compared unchanged. "Earlier" means
    a smaller doc_id, or a smaller start in the same document, judged on the
    input. Returns one row per input row: doc_id, n_words, n_removed, removed
    (array of first and last word) and text (the words kept, joined by one space).

    NULL or empty text gives no words and empty text. Texts shorter than the
    window stay whole. Rows that share a doc_id count as one document, so they
    don't remove each other. Rows without doc_id are returned unchanged apart
    from white space and remove nothing elsewhere.
    """
    spans = repeated_spans(docs, window).groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .join(spans, "doc_id", "left")
        .mapInPandas(
            _cut,
            "doc_id long, n_words long, n_removed long, removed array<struct<first: int, last: int>>, text string",
        )
    )
