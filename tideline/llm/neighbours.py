"""Approximate nearest neighbours by few projections and a kd-tree.

Vectors are projected onto a handful of random directions whose entries are
normal, so the squared projected distance of two points, over their squared
true distance, follows a chi-square law. A kd-tree over the projections gives
the nearest leaves first, and the points met are checked at full length. The
search of a query stops once the law says that a point as near as the k-th
found would, with the wanted confidence, have shown up by now.

Vectors are dealt into shards of bounded size, each with its own tree, and
queries into blocks; each pair of shard and block is one piece of work, and
the best of all shards are merged. Nearness is the inner product: one more
coordinate makes all vectors of a shard equally long, and then the nearest
point is the one with the largest product.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Random directions (an even number), points in a leaf, and the confidence of the stopping test.
DIRECTIONS, LEAF, CONFIDENCE = 10, 64, 0.97
#: Vectors in a shard, and queries in a block.
SHARD_ROWS, BLOCK_QUERIES = 8192, 8192


def chi_square_below(x: np.ndarray, freedom: int) -> np.ndarray:
    """The chi-square distribution function, for an even number of degrees of freedom."""
    half = np.minimum(x, 1e4) / 2
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(freedom // 2))


def leaves(points: np.ndarray, most: int = LEAF) -> list[np.ndarray]:
    """The leaves of a kd-tree: rows of ``points``, halved along the widest side until few enough."""
    todo, done = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= most:
            done.append(rows)
            continue
        own = points[rows]
        side = np.argmax(own.max(axis=0) - own.min(axis=0))
        order = np.argpartition(own[:, side], len(rows) // 2)
        todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return done


def search(queries: np.ndarray, vectors: np.ndarray, k: int, confidence: float = CONFIDENCE,
           directions: int = DIRECTIONS) -> tuple[np.ndarray, np.ndarray]:
    """For each query, rows of the ``k`` vectors with the largest inner products, and the products.

    Ties go to the smaller row. With fewer than ``k`` vectors found, rows are -1 and products minus infinity.
    """
    longest = np.sqrt((vectors**2).sum(axis=1).max())
    extra = np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(axis=1)))
    scale = longest / np.sqrt((queries**2).sum(axis=1))
    ways = np.random.default_rng(11).normal(size=(vectors.shape[1] + 1, directions))
    points = vectors @ ways[:-1] + extra[:, None] * ways[-1]
    wanted = (queries * scale[:, None]) @ ways[:-1]
    groups = leaves(points)
    bound = np.zeros((len(queries), len(groups)))
    for j in range(directions):
        low = np.array([points[g, j].min() for g in groups])
        high = np.array([points[g, j].max() for g in groups])
        bound += np.maximum(0, np.maximum(low - wanted[:, j:j + 1], wanted[:, j:j + 1] - high)) ** 2
    order = np.argsort(bound, axis=1)
    rows = np.full((len(queries), k), -1)
    best = np.full((len(queries), k), -np.inf)
    active = np.arange(len(queries))
    for turn in range(len(groups)):
        leaf = order[active, turn]
        # Squared true distance of the k-th found, in the space where all vectors are equally long.
        far = 2 * longest**2 - 2 * best[active].min(axis=1) * scale[active]
        near = bound[active, leaf]
        going = ~(chi_square_below(near / np.maximum(far, 1e-12), directions) >= confidence)
        active, leaf = active[going], leaf[going]
        if not len(active):
            break
        by_leaf = np.argsort(leaf, kind="stable")
        for part in np.split(by_leaf, np.flatnonzero(np.diff(leaf[by_leaf])) + 1):
            some, group = active[part], groups[leaf[part[0]]]
            products = np.concatenate([best[some], queries[some] @ vectors[group].T], axis=1)
            found = np.concatenate([rows[some], np.broadcast_to(group, (len(some), len(group)))], axis=1)
            top = np.lexsort((found, -products), axis=1)[:, :k]
            best[some] = np.take_along_axis(products, top, axis=1)
            rows[some] = np.take_along_axis(found, top, axis=1)
    return rows, best


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite, and not all zero."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0),
                      F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, confidence: float = CONFIDENCE) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding; a query never finds its own id.
    Ties go to the smaller vec_id. Rows whose id is null, or whose vector is
    null, empty, zero or not finite take no part; of rows with the same id,
    the smallest vector counts. Vectors are compared with those of the same
    length. Other columns are not read.
    """
    def clean(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        return df.select(F.col("vec_id").cast("long"), vector.alias("embedding")).where(
            F.col("vec_id").isNotNull() & usable(F.col("embedding"))).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    vectors, queries = clean(vectors), clean(queries)
    shards = math.ceil(max(1, vectors.count()) / SHARD_ROWS)
    blocks = math.ceil(max(1, queries.count()) / BLOCK_QUERIES)
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("*", deal(blocks).alias("block")).select("*", every(shards).alias("shard"))
    right = vectors.select("*", deal(shards).alias("shard")).select("*", every(blocks).alias("block"))
    keys = ["shard", "block", F.size("embedding").alias("dimensions")]

    def found(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(stored):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        stored = stored.sort_values("vec_id")
        ids, points = stored["vec_id"].to_numpy(), np.stack(stored["embedding"].to_numpy())
        query_ids, wanted = asked["vec_id"].to_numpy(), np.stack(asked["embedding"].to_numpy())
        # Equal vectors are searched as one; the smallest k + 1 of their ids suffice.
        _, first, which = np.unique(np.ascontiguousarray(points).view(f"V{points.shape[1] * 8}").ravel(),
                                    return_index=True, return_inverse=True)
        by_id = np.argsort(first)  # ties between vectors go to the one with the smallest id
        first, which = first[by_id], np.argsort(by_id)[which]
        order = np.argsort(which, kind="stable")
        begin = np.searchsorted(which[order], np.arange(len(first)))
        count = np.minimum(np.diff(np.append(begin, len(ids))), k + 1)
        points = points[first]
        out = []
        rows, _ = search(wanted, points, k + 1, confidence)
        for part in np.array_split(np.arange(len(query_ids)), len(query_ids) // 1024 + 1):
            query, row = np.repeat(part, k + 1), rows[part].ravel()
            query, row = query[row >= 0], row[row >= 0]
            score = (wanted[query] * points[row]).sum(axis=1)
            copies = count[row]
            step = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            vec = ids[order[np.repeat(begin[row], copies) + step]]
            query, score = np.repeat(query, copies), np.repeat(score, copies)
            other = vec != query_ids[query]
            query, vec, score = query[other], vec[other], score[other]
            best = np.lexsort((vec, -score, query))
            query, vec, score = query[best], vec[best], score[best]
            keep = np.arange(len(query)) - np.searchsorted(query, query) < k
            out.append(pd.DataFrame({"query_id": query_ids[query[keep]], "vec_id": vec[keep], "score": score[keep]}))
        return pd.concat(out)

    merged = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        found, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_of_every(vectors: DataFrame, step: int = 20, k: int = 20) -> DataFrame:
    """Search with each vector whose id is divisible by ``step`` among all the others."""
    return nearest(vectors, vectors.where(F.col("vec_id") % step == 0), k)
