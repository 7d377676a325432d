"""Exact top-k search by inner product with the threshold algorithm.

Vectors are dealt into blocks. In a block, every dimension has its list of vectors
sorted by that component. A query reads all lists in step, from the end that suits
the sign of its own component, and scores each vector when it first turns up. What
stands at the reading position bounds the score of every vector not yet seen; once
that bound can't beat the k-th best score, the rest of the block is skipped.
Queries and vectors meet block by block, and the best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 2048
BLOCK_QUERIES = 512
#: List entries read before the bound is looked at for the first time; doubles each time.
FIRST_DEPTH = 64


def threshold_search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k best vectors of one block for each query, ties to smaller ids; a query's own id is left out."""
    by_id = np.argsort(ids, kind="stable")
    vectors, ids = vectors[by_id], ids[by_id]
    count = len(ids)
    lists = np.argsort(vectors, axis=0, kind="stable")
    sorted_values = np.take_along_axis(vectors, lists, axis=0)
    out = []
    for query, query_id in zip(queries, query_ids):
        rising = query >= 0
        seen = np.zeros(count, dtype=bool)
        rows, scores = np.empty(0, np.int64), np.empty(0)
        depth = before = 0
        while depth < count:
            before, depth = depth, min(count, max(FIRST_DEPTH, depth * 2))
            turned_up = np.zeros(count, dtype=bool)
            turned_up[lists[count - depth : count - before, rising]] = True
            turned_up[lists[before:depth, ~rising]] = True
            new = np.flatnonzero(turned_up & ~seen)
            seen |= turned_up
            new_scores = vectors[new] @ query
            other = ids[new] != query_id
            rows, scores = np.append(rows, new[other]), np.append(scores, new_scores[other])
            best = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[best], scores[best]
            bound = query @ np.where(rising, sorted_values[count - depth], sorted_values[depth - 1])
            if seen.all() or (len(scores) == k and bound < scores[-1]):
                break
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows], "score": scores.astype(np.int64)}))
    return pd.concat(out, ignore_index=True)


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    values = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    packed = {"ids": rows["vec_id"].to_numpy(np.int64).tobytes(), "data": values.tobytes()}
    return pd.DataFrame([{"width": rows["width"].iloc[0], "block": rows["block"].iloc[0], **packed}])


def _blocks(vectors: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Vectors packed into blocks of about ``size``, and the number of blocks."""
    count = max(1, -(-vectors.count() // size))
    dealt = vectors.withColumn("width", F.size("vector")).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"))
    return dealt.groupBy("width", "block").applyInPandas(_pack, "width int, block int, ids binary, data binary"), count


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k vectors with the highest inner product for each query, as query_id, rank, vec_id and score.

    Both inputs need vec_id and vector (array of whole numbers held as double); other
    columns are ignored. Vectors that are NULL or empty or hold a NULL, infinite or NaN
    component take no part, nor do rows without vec_id. Vectors are compared with
    queries of the same length. A vector with the query's own vec_id isn't a result; of
    queries with the same vec_id one is used. Ties go to the smaller vec_id. Scores are
    exact up to 2 ** 53.
    """

    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite).select(F.col("vec_id").cast("long"), "vector")

    vectors, vector_blocks = _blocks(usable(vectors), BLOCK_VECTORS)
    queries, query_blocks = _blocks(usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector")), BLOCK_QUERIES)
    # Each pair of blocks is a group of its own, so the work spreads over all tasks.
    left = vectors.withColumnRenamed("block", "vector_block").withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    right = queries.withColumnRenamed("block", "query_block").withColumn("vector_block", F.explode(F.sequence(F.lit(0), F.lit(vector_blocks - 1))))

    def run(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if held.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        (held_ids, held_data), (asked_ids, asked_data) = (
            (np.frombuffer(side["ids"].iloc[0], np.int64), np.frombuffer(side["data"].iloc[0])) for side in (held, asked)
        )
        return threshold_search(
            asked_data.reshape(len(asked_ids), -1), asked_ids, held_data.reshape(len(held_ids), -1), held_ids, k
        )

    pair = ["width", "query_block", "vector_block"]
    found = left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInPandas(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(embeddings: DataFrame, k: int = 5, scale: int = 256, every: int = 50) -> DataFrame:
    """Search with every ``every``-th vector among all others, after turning components x into floor(scale * x)."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = embeddings.where(finite).select("vec_id", whole.alias("vector"))
    return top_k(vectors, vectors.where(F.col("vec_id") % every == 0), k)
