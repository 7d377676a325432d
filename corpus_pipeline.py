"""Clean a text corpus and tokenize it, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. All but the last keep the
columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import bpe, contamination, language, lines, similarity
from skyledger.llm.jobs import TOKENIZER_FILE
from skyledger.session import new_work_dir
from skyledger.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told; write the language found where none was given."""
    return language.keep_identified(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete runs of lines that occur earlier."""
    return lines.remove_repeated_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return similarity.keep_one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return contamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document."""
    definition = bpe.read_definition(spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return bpe.encode_texts(docs.select("doc_id", "text"), definition).drop("text")


STAGES = [
    ("identify language", identify_language),
    ("remove repeated lines", remove_repeated_lines),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send documents through all stages and return what the last one gives."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
