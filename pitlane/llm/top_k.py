"""Exact top-k search by inner product with Fagin's threshold algorithm.

A block of vectors has a sorted list for each dimension. Queries read the lists from both ends,
step by step: they score every vector met so far, and stop when the best score that an unmet
vector could have, made of the values at the lists' present depth, is below their k-th result.
All queries of a block share the reads, so a step is one matrix product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.llm.texts import read
from pitlane.runtime import ship_library

VECTORS = 16_384
QUERIES = 4_096
AT_ONCE = 256


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row, ties to the smaller id; missing ones are minus infinity."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k, None]
        row, col = np.nonzero((scores >= least) & (scores > -np.inf))
    else:
        row, col = np.nonzero(scores > -np.inf)
    score, own = scores[row, col], ids[row, col]
    order = np.lexsort((own, -score, row))
    row, score, own = row[order], score[order], own[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    kept = place < k
    top, names = np.full((len(scores), k), -np.inf), np.full((len(scores), k), -1, np.int64)
    top[row[kept], place[kept]], names[row[kept], place[kept]] = score[kept], own[kept]
    return top, names


def threshold_search(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                     k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's ``k`` best vectors, without the one that has its ``own`` id."""
    n = len(vectors)
    lists = np.argsort(vectors, axis=0, kind="stable")
    values = np.take_along_axis(vectors, lists, 0)
    depth_of = np.full(n, n)
    step = np.minimum(np.arange(n), np.arange(n)[::-1])
    for column in lists.T:
        depth_of[column] = np.minimum(depth_of[column], step)
    met = np.argsort(depth_of, kind="stable")
    reached = depth_of[met]
    top, names = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1, np.int64)
    active, begin, depth = np.arange(len(queries)), 0, max(k // 4, 1)
    while len(active) and begin < n:
        end = np.searchsorted(reached, depth)
        new = met[begin:end]
        for part in np.array_split(active, -(-len(active) // AT_ONCE)):
            scores = queries[part] @ vectors[new].T
            scores[own[part, None] == ids[new]] = -np.inf
            both = np.concatenate([names[part], np.broadcast_to(ids[new], scores.shape)], axis=1)
            top[part], names[part] = best(np.concatenate([top[part], scores], axis=1), both, k)
        if end < n:
            high, low = values[n - 1 - depth], values[depth]
            bound = np.maximum(queries[active] * high, queries[active] * low).sum(1)
            active = active[bound >= top[active, -1]]
        begin, depth = end, depth * 4
    return top, names


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id, rank, vec_id, score``, ties to the smaller id.

    Both tables have ``vec_id`` and ``vector``, an array of doubles. A query never finds its own id.
    Vectors that are null, empty or hold a null or a non-finite number take no part, and only
    vectors of equal length meet. Rows with the same id count once, with the smallest of their vectors. Scores are exact for whole numbers below 2**53. Blocks of
    queries meet blocks of vectors, each pair in a task's memory, and a second pass merges them.
    """
    ship_library(vectors.sparkSession)
    sound = F.expr("vector IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND abs(x) < 'Infinity'::double)")
    queries, vectors = (t.where(sound).groupBy("vec_id").agg(F.min("vector").alias("vector")) for t in (queries, vectors))
    rows, columns = (max(1, -(-t.count() // size)) for t, size in ((queries, QUERIES), (vectors, VECTORS)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.select("*", F.size("vector").alias("length"), block(rows).alias("q"), every(columns).alias("v"))
    held = vectors.select("*", F.size("vector").alias("length"), every(rows).alias("q"), block(columns).alias("v"))

    def search(some: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if not len(some) or not len(items):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        own = some["vec_id"].to_numpy()
        top, names = threshold_search(np.stack(some["vector"]), own, np.stack(items["vector"]), items["vec_id"].to_numpy(), k)
        row, place = np.nonzero(top > -np.inf)
        return pd.DataFrame({"query_id": own[row], "vec_id": names[row, place], "score": top[row, place]})

    keys = ["length", "q", "v"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others, over components in steps of 1/64."""
    steps = F.expr("transform(embedding, x -> CASE WHEN abs(x) < 'Infinity'::double THEN double(floor(64 * double(x))) END)")
    vectors = read(spark, root, "embeddings").select("vec_id", steps.alias("vector"))
    return nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors).withColumn("score", F.col("score").cast("long"))
