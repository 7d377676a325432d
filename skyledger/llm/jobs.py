"""Corpus jobs over a folder of Parquet tables; each takes (spark, data_dir).

The folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, toxic), ``benchmark.parquet`` (item_id, text),
``pages.parquet`` (page_id, url, html) and ``embeddings.parquet`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import bpe, contamination, language, licences, lines, similarity, substrings, topk, toxicity, warc
from skyledger.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, predicted from its text."""
    return language.label_documents(read_table(spark, data_dir, "documents"))


def dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the runs of lines that occur earlier."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.remove_repeated_lines(documents).select("doc_id", "n_lines", "n_removed", "text")


def dedupe_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that occur earlier."""
    kept = substrings.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def match_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of similar documents of every document."""
    return similarity.similar_documents(read_table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places where documents hold a benchmark item."""
    return contamination.contaminated_spans(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and read them back."""
    return warc.archive_and_read(read_table(spark, data_dir, "pages"))


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; the tokenizer folder defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return bpe.round_trip(read_table(spark, data_dir, "documents"), path)


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors, by inner product, of every fiftieth vector."""
    return topk.similar_embeddings(read_table(spark, data_dir, "embeddings"))


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in every document."""
    return licences.find_licences(read_table(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity.label_toxic(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
