"""Nearest neighbours by inner product with collision-counting hashing.

Vectors are projected on single directions, and each projection is kept as a
sorted array. A query opens a window around its own value in every array and
widens all windows step by step. Vectors that fall into enough windows are
verified with exact inner products. Queries and vectors meet in blocks of
bounded size, and each block returns its nearest few.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries in a block.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 4096
#: Single projections, each a sorted array: one for each dimension, but at least so many.
PROJECTIONS = 64
#: A vector is verified once this share of the projections has it in the window, ...
COLLISION_SHARE = 0.9
#: ... and windows widen until this share of a block is, and this many times the neighbours asked for.
VERIFIED_SHARE, VERIFIED_TIMES = 0.04, 15
#: First half-width of a window in standard deviations of a projection, and its growth with each step.
FIRST_WIDTH, WIDEN = 2.1, 1.1


def _directions(size: int) -> np.ndarray:
    """Random unit vectors as columns, at right angles as far as the space has room."""
    draw = np.random.default_rng(size)
    return np.concatenate([np.linalg.qr(draw.standard_normal((size, size)))[0] for _ in range(-(-PROJECTIONS // size))], axis=1)


def nearest_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The k nearest found for each query: largest inner product first, ties to the smaller id, never the query itself.

    Collisions are counted from the other side: a wide window leaves out few
    vectors, at both ends of its array.
    """
    norms = np.linalg.norm(vectors, axis=1)
    longest, (n, size) = norms.max(), vectors.shape
    # A further coordinate makes all vectors equally long: then the nearest point has the largest inner product.
    padded = np.column_stack([vectors, np.sqrt(np.maximum(longest**2 - norms**2, 0))])
    directions = _directions(size + 1)
    values = padded @ directions
    order = np.argsort(values, axis=0, kind="stable").T.copy()
    arrays = np.take_along_axis(values.T, order, axis=1)
    scaled = queries * (longest / np.linalg.norm(queries, axis=1))[:, None] @ directions[:-1]
    may_miss, enough = (1 - COLLISION_SHARE) * len(arrays), min(n, max(VERIFIED_TIMES * k, int(VERIFIED_SHARE * n)))
    widths = FIRST_WIDTH * longest / np.sqrt(size + 1) * WIDEN ** np.arange(24)
    waiting, found = np.arange(len(queries)), []
    for width in [*widths, np.inf]:
        left = np.stack([np.searchsorted(a, v - width) for a, v in zip(arrays, scaled[waiting].T)], axis=1)
        right = np.stack([np.searchsorted(a, v + width, "right") for a, v in zip(arrays, scaled[waiting].T)], axis=1)
        few = []
        for at, low, high in zip(waiting.tolist(), left.tolist(), right.tolist()):
            outside = np.concatenate([side for o, a, b in zip(order, low, high) for side in (o[:a], o[b:])])
            near = np.flatnonzero(np.bincount(outside, minlength=n) <= may_miss)
            if len(near) < enough:
                few.append(at)
                continue
            near = near[ids[near] != query_ids[at]]
            rough = vectors[near] @ queries[at]
            if len(near) > k:
                near = near[rough >= np.partition(rough, -k)[-k] - 1e-9 * longest * np.abs(queries[at]).sum()]
            exact = (vectors[near] * queries[at]).sum(axis=1)  # the same sum for equal vectors, wherever they stand
            best = np.lexsort((ids[near], -exact))[:k]
            found.append((np.full(len(best), query_ids[at]), ids[near[best]], exact[best]))
        waiting = np.array(few, dtype=np.int64)
        if not few:
            break
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, *, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` marks, its k nearest other rows: query_id, rank from 1, vec_id and score.

    The score is the inner product in double precision. Null and zero vectors
    and those with null or non-finite components take no part; vectors meet
    only those of their own length. Rows that repeat an id are one vector each
    but never neighbours of a query with that id.
    """
    usable = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("v"),
                            F.coalesce(is_query, F.lit(False)).alias("asks")).where(F.col("vec_id").isNotNull() & _usable(F.col("v")))
    rows, queries = usable.agg(F.count("*"), F.count_if("asks")).first()
    parts, turns = -(-rows // BLOCK_VECTORS) or 1, -(-queries // BLOCK_QUERIES) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = usable.select("vec_id", "v", F.lit(False).alias("asks"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"), every(turns).alias("turn"))
    asked = usable.where("asks").select("vec_id", "v", "asks", every(parts).alias("part"), F.pmod(F.xxhash64("vec_id"), F.lit(turns)).cast("int").alias("turn"))

    def of_block(block: pd.DataFrame) -> pd.DataFrame:
        asks = block["asks"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, values = block["vec_id"].to_numpy(), np.stack(block["v"].to_numpy())
        return nearest_in_block(ids[~asks], values[~asks], ids[asks], values[asks], k)

    found = held.unionByName(asked).groupBy(F.size("v").alias("size"), "part", "turn").applyInPandas(of_block, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
