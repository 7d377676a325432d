"""Remove runs of lines that already occurred earlier in a corpus.

Every ``run_lines`` consecutive lines are a window. The smallest line hash of a
window is its fingerprint, and equal windows always choose the same one. So only
windows around a fingerprint that occurs at two places or more can repeat, and the
rest leaves the job early. At each shared fingerprint the match is extended line
by line to both sides for as long as the windows around it equal earlier ones; what
they cover is deleted. Everything is made of built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_LINES = 2


def _windows(lines: Column, run_lines: int) -> Column:
    """Windows of an array of (line, place): start, hash, places of the lines, and the fingerprint."""
    starts = F.when(F.size(lines) >= run_lines, F.sequence(F.lit(0), F.size(lines) - run_lines))
    return F.transform(
        starts,
        lambda i: F.transform(
            F.array(F.slice(lines, i + 1, run_lines)),
            lambda part: F.struct(
                i.alias("start"),
                F.xxhash64(part["line"]).alias("window"),
                part["place"].alias("places"),
                F.array_min(part).alias("mark"),
            ),
        )[0],
    )


def line_windows(docs: DataFrame, run_lines: int = RUN_LINES) -> DataFrame:
    """One row per window of lines: doc_id, digest of the text, start, window, places, and line and place of its fingerprint."""
    hashes = F.transform(
        F.split("text", "\n"), lambda line, place: F.struct(F.xxhash64(F.trim(line)).alias("line"), place.alias("place"))
    )
    filled = F.filter(hashes, lambda x: x["line"] != F.xxhash64(F.lit("")))
    # The array of one element makes Spark compute the lines once per text, not once per window.
    windows = F.transform(F.array(filled), lambda lines: _windows(lines, run_lines))[0]
    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("digest"), F.explode(windows).alias("w"))
    return rows.select(
        "doc_id", "digest", "w.start", "w.window", "w.places", F.col("w.mark.line").alias("mark"), F.col("w.mark.place").alias("mark_place")
    )


def repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES) -> DataFrame:
    """Places of the lines covered by a window that occurs earlier, as one array per document (doc_id and digest of the text)."""
    windows = line_windows(docs, run_lines)
    place = F.xxhash64("doc_id", "digest", "mark_place")
    shared = windows.groupBy("mark").agg(F.min(place).alias("one"), F.max(place).alias("other")).where("one < other").select("mark")
    matches = windows.join(shared, "mark").select("window", "doc_id", "digest", "start", "places")
    first = matches.groupBy("window").agg(F.min(F.struct("doc_id", "digest", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = matches.join(first.select("window", "first"), "window").where("first < struct(doc_id, digest, start)")
    return later.groupBy("doc_id", "digest").agg(F.flatten(F.collect_set("places")).alias("repeated"))


def remove_repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES) -> DataFrame:
    """Delete each line that is part of ``run_lines`` or more lines which occur in the same order earlier.

    ``docs`` needs doc_id and text; all columns are returned, text without the
    deleted lines, with n_lines and n_removed added (or replaced). "Earlier" means a
    smaller doc_id, or further up in the same document, judged on the input.
    Lines are compared without spaces at their ends; blank lines are passed over
    when lines are compared and never deleted.

    A NULL text stays NULL with 0 lines. Rows equal in doc_id and text count as one
    document; different texts under one doc_id are told apart, and which of them is
    the earlier depends on a hash. Rows without doc_id are returned unchanged.
    """
    repeated = repeated_lines(docs, run_lines).toDF("_doc", "_digest", "_repeated")
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    lined = docs.select(*columns, F.split("text", "\n").alias("_lines"), F.xxhash64("text").alias("_text")).drop("text")
    joined = lined.join(repeated, (lined["doc_id"] == repeated["_doc"]) & (lined["_text"] == repeated["_digest"]), "left")
    places = F.sequence(F.lit(0), F.size("_lines") - 1)
    kept = F.transform(F.array_except(places, F.col("_repeated")), lambda i: F.get(F.col("_lines"), i))
    text = F.array_join(F.when(F.col("_repeated").isNull(), F.col("_lines")).otherwise(kept), "\n")
    return joined.select(
        *(text.alias("text") if c == "text" else c for c in columns),
        F.coalesce(F.size("_lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size(F.array_distinct("_repeated")), F.lit(0)).cast("long").alias("n_removed"),
    )
