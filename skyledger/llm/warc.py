"""Write web pages to WARC archives and read archives back, in parallel.

Archives are plain (uncompressed) WARC 1.1 files, so a large one can be read by many
tasks. A task finds record starts by their magic line, but a payload may hold that
line, too. So each candidate record also says where its successor must begin, by its
declared length. Only records reachable from the start of the file over this chain
are real. The chain is followed by pointer jumping: every round doubles the distance
covered. Stretches in which each record points to the next candidate count as one
step, so usually few rounds are needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.session import checkpoint_root, fits_broadcast, new_work_dir

MAGIC = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
#: Smaller payloads are stored again instead of being referred to.
REVISIT_BYTES = 100
#: Keeps archive files at about a gigabyte for usual pages.
RECORDS_PER_FILE = 50_000


def record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_pages(pages: DataFrame, path: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write one record per page (page_id, url, html) to a new folder of archives.

    Of pages with equal html of at least ``revisit_bytes`` bytes, the one with the
    smallest page_id becomes a response record; the others become revisit records
    that refer to it and have no payload. NULL html is an empty payload, a NULL url
    leaves the record without target. Pages without page_id can't be named and are
    left out. Other columns are ignored.
    """
    pages = pages.where("page_id IS NOT NULL").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.select("page_id", F.sha2("html", 256).alias("digest"), F.octet_length("html").alias("size"))
    digests = digests.where(F.col("size") >= revisit_bytes)
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last")
    table = new_work_dir(pages.sparkSession, "revisits")
    digests.join(first, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct().write.parquet(table)
    revisits = pages.sparkSession.read.parquet(table)
    # If only some pages are revisits, the payloads needn't be shuffled to find them.
    pages = pages.join(F.broadcast(revisits) if fits_broadcast(revisits) else revisits, "page_id", "left")

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisit = F.col("refers_to").isNotNull()
    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit(MAGIC),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", record_id(F.col("page_id"))),
        header("WARC-Date", F.lit(now)),
        F.coalesce(header("WARC-Target-URI", url), F.lit("")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.sha2("html", 256))),
        F.when(
            revisit,
            F.concat(
                header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                header("WARC-Refers-To", record_id(F.col("refers_to"))),
            ),
        ).otherwise(""),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    writer = pages.select(record.alias("value")).write.option("lineSep", RECORD_END)
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut at each magic line: file, split (where the task's part begins), number in it, and the bytes."""
    # The text reader splits files between tasks and hands the bytes on unchanged.
    pieces = spark.read.option("lineSep", MAGIC).text(path)
    return pieces.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.col("value").cast("binary").alias("data")
    )


_NUMBERED = "file string, split long, number long"


def _numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    at: dict[tuple[str, int], int] = {}
    for batch in batches:
        numbers = []
        for place in zip(batch["file"], batch["split"]):
            numbers.append(at.get(place, 0))
            at[place] = numbers[-1] + 1
        yield batch.assign(number=numbers)[["file", "split", "number", "data"]]


def parse_record(data: bytes) -> dict | None:
    """Headers and payload of a record without its magic line; None if it doesn't begin with record headers."""
    head, found, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n") if b": " in line)
    length = fields.get(b"Content-Length", b"")
    if not found or not length.isdigit() or b"WARC-Record-ID" not in fields:
        return None
    block = rest[: int(length)]
    payload = block.partition(b"\r\n\r\n")[2] if fields.get(b"Content-Type", b"").startswith(b"application/http") else block
    texts = {n: fields[n.encode()].decode("utf-8", "replace") if n.encode() in fields else None for n in ("WARC-Type", "WARC-Record-ID", "WARC-Refers-To", "WARC-Target-URI")}
    return {
        "record_type": texts["WARC-Type"],
        "record_id": texts["WARC-Record-ID"],
        "refers_to": texts["WARC-Refers-To"],
        "url": texts["WARC-Target-URI"],
        "length": len(MAGIC) + len(head) + 4 + int(length) + len(RECORD_END),
        "whole": len(block) == int(length),
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
    }


_RECORD = "record_type string, record_id string, refers_to string, url string, length long, whole boolean, payload_bytes long, payload_digest string"
_RECORD_COLUMNS = [field.split()[0] for field in _RECORD.split(", ")]


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in _numbered(batches):
        records = pd.DataFrame([parse_record(data) or {} for data in batch["data"]], columns=_RECORD_COLUMNS, dtype=object)
        sizes = batch.pop("data").map(len)
        yield pd.concat([batch.reset_index(drop=True).assign(size=sizes.to_numpy()), records], axis=1)


def reachable(candidates: DataFrame) -> DataFrame:
    """Those of the candidate records (file, offset, next) that a chain from the file's start leads to."""
    checkpoint_root(candidates.sparkSession)
    in_file = Window.partitionBy("file").orderBy("offset")
    links = candidates.select("file", "offset", "next", F.lead("offset").over(in_file).alias("following"))
    # A stretch ends where a record doesn't point to the next candidate, and where such a pointer comes in.
    entries = links.where("next <> following").select("file", F.col("next").alias("offset"), F.lit(True).alias("entered")).distinct()
    links = links.join(entries, ["file", "offset"], "left")
    begins = F.lag(F.col("next") != F.col("following"), 1, True).over(in_file) | F.coalesce("entered", F.lit(False))
    links = links.withColumn("stretch", F.sum(begins.cast("int")).over(in_file)).select("file", "offset", "next", "stretch").checkpoint()
    jumps = links.groupBy("file", "stretch").agg(F.min("offset").alias("at"), F.max_by("next", "offset").alias("to")).checkpoint()
    reached = jumps.where("at = 0").select("file", "at", "stretch").checkpoint()
    hops = jumps.select("file", "at", "to")
    while True:
        onward = reached.join(hops, ["file", "at"]).select("file", F.col("to").alias("at"))
        met = onward.join(jumps.select("file", "at", "stretch"), ["file", "at"]).join(reached, ["file", "at"], "left_anti").distinct().checkpoint()
        if met.isEmpty():
            return links.join(reached.select("file", "stretch"), ["file", "stretch"], "left_semi").select("file", "offset")
        reached = reached.unionByName(met).checkpoint()
        further = hops.select("file", F.col("at").alias("to"), F.col("to").alias("beyond"))
        hops = hops.join(further, ["file", "to"]).select("file", "at", F.col("beyond").alias("to")).checkpoint()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in ``path``: headers, payload size and SHA-256 of the payload as stored.

    Columns: file, offset, record_type, record_id, refers_to, url, payload_bytes,
    payload_digest. Magic lines and whole records inside payloads aren't taken for records.
    """
    parsed = _pieces(spark, path).mapInPandas(_candidates, f"{_NUMBERED}, size long, {_RECORD}")
    before = Window.partitionBy("file").orderBy("split", "number").rowsBetween(Window.unboundedPreceding, -1)
    table = new_work_dir(spark, "warc-index")
    # The first piece is what stands before the first magic line: nothing. Each later one follows a magic line.
    offset = F.coalesce(F.sum(F.col("size") + len(MAGIC)).over(before), F.lit(0)) - len(MAGIC)
    parsed.withColumn("offset", offset).write.parquet(table)
    pieces = spark.read.parquet(table)
    candidates = pieces.where("record_id IS NOT NULL").withColumn("next", F.col("offset") + F.col("length"))
    real = reachable(candidates.select("file", "offset", "next")).checkpoint()
    records = candidates.join(real, ["file", "offset"])
    columns = ["file", "offset", *(c for c in _RECORD_COLUMNS if c not in ("length", "whole"))]
    cut = records.where("NOT whole")
    if cut.isEmpty():
        return records.select(*columns)

    # Payloads that hold magic lines were cut there: put the pieces together again.
    owner = F.last(F.when(F.col("real"), F.col("offset")), ignorenulls=True).over(Window.partitionBy("file").orderBy("offset"))
    owned = pieces.join(real.withColumn("real", F.lit(True)), ["file", "offset"], "left").withColumn("owner", owner)
    parts = owned.join(cut.select("file", F.col("offset").alias("owner")), ["file", "owner"]).select("file", "split", "number", "owner")
    data = _pieces(spark, path).mapInPandas(_numbered, f"{_NUMBERED}, data binary").join(parts, ["file", "split", "number"])

    def join_pieces(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["split", "number"])
        record = parse_record(MAGIC.encode().join(rows["data"]))
        return pd.DataFrame([{"file": rows["file"].iloc[0], "offset": rows["owner"].iloc[0], **record}])[columns]

    types = dict(field.split() for field in f"file string, offset long, {_RECORD}".split(", "))
    mended = data.groupBy("file", "owner").applyInPandas(join_pieces, ", ".join(f"{c} {types[c]}" for c in columns))
    return records.where("whole").select(*columns).unionByName(mended)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Pages of archives made by write_pages: page_id, payload_bytes, payload_digest, record_type and refers_to.

    Size and digest of a revisit are those of the payload it refers to.
    """
    records = read_records(spark, path)
    number = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    pages = records.select(number("record_id").alias("page_id"), "record_type", number("refers_to").alias("refers_to"), "payload_bytes", "payload_digest")
    return resolve_revisits(pages)


def resolve_revisits(pages: DataFrame) -> DataFrame:
    revisits = pages.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest")
    stored = pages.where("record_type = 'response'")
    payloads = stored.groupBy(F.col("page_id").alias("refers_to")).agg(F.first("payload_bytes").alias("payload_bytes"), F.first("payload_digest").alias("payload_digest"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return stored.select(*columns).unionByName(revisits.join(payloads, "refers_to", "left").select(*columns))


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Archive pages in a new folder under the shared work folder and read them back."""
    path = new_work_dir(pages.sparkSession, "warc")
    write_pages(pages, path)
    return read_pages(pages.sparkSession, path)
