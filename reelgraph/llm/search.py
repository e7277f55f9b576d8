"""Exact top-k search by inner product, pruned with segment statistics.

A vector's segments are summed up by their means and deviations. For two vectors
these give an upper bound of the inner product, which is a lower bound of their
distance. Bounds are taken from coarse to fine segments, each step drops the
candidates that can't reach the best k any more, and only survivors are compared
in full. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = (4, 16)
QUERY_BLOCK = 2_048
VECTOR_BLOCK = 32_768
# Queries compared at a time, which bounds the memory of a task.
STEP = 128


def statistics(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Scaled means and deviations of each vector's segments, and what both bound of a product.

    For a segment of n components, sum(x*y) <= n*mean(x)*mean(y) + n*dev(x)*dev(y).
    """
    parts = np.array_split(vectors, min(segments, max(1, vectors.shape[1])), axis=1)
    root = [np.sqrt(max(1, part.shape[1])) for part in parts]
    if not vectors.shape[1]:
        return np.zeros((len(vectors), 1)), np.zeros((len(vectors), 1))
    means = np.stack([part.mean(axis=1) * r for part, r in zip(parts, root, strict=True)], axis=1)
    deviations = np.stack([part.std(axis=1) * r for part, r in zip(parts, root, strict=True)], axis=1)
    return means, deviations


def best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    """The k highest inner products of each query with the vectors of other ids, ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    levels = [np.hstack(statistics(vectors, n)) for n in SEGMENTS]
    for start in range(0, len(queries), STEP):
        some, some_ids = queries[start : start + STEP], query_ids[start : start + STEP]
        own = some_ids[:, None] == ids[None, :]
        bounds = np.where(own, -np.inf, np.hstack(statistics(some, SEGMENTS[0])) @ levels[0].T)
        first = np.argpartition(-bounds, min(k, len(ids)) - 1, axis=1)[:, :k]
        for i, query in enumerate(some):
            # A k-th best score that is surely reached; rounding gets a margin.
            sure = np.sort(np.where(own[i, first[i]], -np.inf, vectors[first[i]] @ query))
            least = sure[0] - 1e-6 * abs(sure[0]) - 0.5 if len(sure) == k and np.isfinite(sure[0]) else -np.inf
            left = np.flatnonzero((bounds[i] >= least) & ~own[i])
            for level, segments in zip(levels[1:], SEGMENTS[1:], strict=True):
                fine = np.hstack(statistics(query[None, :], segments))[0]
                left = left[level[left] @ fine >= least]
            scores = vectors[left] @ query
            top = np.argsort(-scores, kind="stable")[:k]
            yield pd.DataFrame({"query_id": some_ids[i], "vec_id": ids[left[top]], "score": scores[top].astype("i8")})


def top_products(vectors: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """query_id, rank, vec_id and score of the k vectors with the highest inner product for each query.

    Queries are the rows whose vec_id is divisible by every. Components count as
    floor(scale * x), so scores are whole numbers; they are exact while products
    stay below 2**53. Vectors that are null or hold a null or non-finite component
    take no part, and vectors of different length aren't compared. Rows without a
    vec_id aren't compared. Rows that share a vec_id are candidates for other
    queries each, and their results as queries are ranked together.

    Queries and vectors meet block by block. Every pair of blocks is a task of a
    fixed size, whatever the number of rows.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rounded = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    valid = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(fine, F.lit(False))).select(
        "vec_id", rounded.alias("vector"), F.size("embedding").alias("width")
    )
    asked = valid.where(F.col("vec_id") % every == 0)
    n_blocks = -(-valid.count() // VECTOR_BLOCK) or 1
    n_query_blocks = -(-asked.count() // QUERY_BLOCK) or 1

    def block(count: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def numbers(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    queries = asked.select("*", block(n_query_blocks).alias("query_block"), numbers(n_blocks).alias("vector_block"))
    others = valid.select("*", block(n_blocks).alias("vector_block"), numbers(n_query_blocks).alias("query_block"))
    keys = ["width", "query_block", "vector_block"]

    def compare(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        if asked.empty or found.empty:
            return empty
        sides = (x for part in (asked, found) for x in (part["vec_id"].to_numpy(), np.stack(part["vector"].to_list())))
        return pd.concat([empty, *best(*sides, k)], ignore_index=True)

    met = queries.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
