"""Top-n per key: a final ranking, and a running top-n in arrival order."""

from __future__ import annotations

import bisect
from typing import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans import ordered
from ..plans.ordered import CHUNK


def top_n_ranked(df: DataFrame, keys: Sequence[str], value: str, n: int,
                 rank_name: str = "rank") -> DataFrame:
    """The ``n`` highest non-null values per key with ranks 1..n; equal values take separate ranks.

    ``row_number() <= n`` plans a window group limit, which Spark also applies
    inside each task before the shuffle, so a hot key ships at most ``n`` rows
    per task.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    return (df.where(F.col(value).isNotNull())
            .withColumn(rank_name, F.row_number().over(w))
            .where(F.col(rank_name) <= n)
            .select(*keys, F.col(rank_name).cast("int").alias(rank_name), value))


def _push(top: list, v, n: int) -> None:
    """Insert v into ``top`` (kept ascending) and keep only the n largest."""
    bisect.insort(top, v)
    if len(top) > n:
        del top[0]


def running_top_n(df: DataFrame, keys: Sequence[str], order: str, value: str, n: int,
                  chunking: ordered.Chunking, out: str = "top") -> DataFrame:
    """After each row, the ``n`` largest non-null values of its key so far, descending.

    A sorted scan: rows are clustered by ``(key, chunk)`` and sorted by order
    inside each task; an Arrow-batched pandas function walks them keeping at
    most ``n`` values of state. Each chunk starts from the top ``n`` of its
    key's earlier chunks, found by the same scan over a per-chunk summary of
    ``n`` values, so a hot key is scanned by many tasks at once.
    """
    keys = list(keys)
    vtype = df.schema[value].dataType
    base = df if CHUNK in df.columns else ordered.clustered(df, keys, chunking)
    group = [*keys, CHUNK]

    if chunking.single:
        seeded = base.withColumn("_seed", F.array().cast(T.ArrayType(vtype)))
    else:
        w = Window.partitionBy(*group).orderBy(F.col(value).desc_nulls_last())
        chunk_top = (base.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
                     .groupBy(*group).agg(F.collect_list(value).alias("_vals")))
        seed_schema = T.StructType([*[base.schema[k] for k in keys],
                                    T.StructField(CHUNK, T.LongType()),
                                    T.StructField("_seed", T.ArrayType(vtype))])

        def carry(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            last_key, top = None, []
            for pdf in batches:
                seeds = []
                key_cols = [pdf[k].tolist() for k in keys]
                for i, vals in enumerate(pdf["_vals"].tolist()):
                    key = tuple(c[i] for c in key_cols)
                    if key != last_key:
                        last_key, top = key, []
                    seeds.append(list(reversed(top)))
                    for v in vals:
                        _push(top, v, n)
                pdf = pdf.drop(columns=["_vals"])
                pdf["_seed"] = seeds
                yield pdf

        seeds = (chunk_top.repartition(*keys).sortWithinPartitions(*keys, CHUNK)
                 .mapInPandas(carry, seed_schema))
        seeded = ordered.join_back(base, seeds, keys, chunking)

    in_schema = seeded.schema
    out_schema = T.StructType([f for f in in_schema.fields if f.name not in ("_seed", CHUNK)]
                              + [T.StructField(out, T.ArrayType(vtype))])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_group, top = None, []
        for pdf in batches:
            results = []
            group_cols = [pdf[g].tolist() for g in group]
            seeds = pdf["_seed"].tolist()
            for i, v in enumerate(pdf[value].tolist()):
                g = tuple(c[i] for c in group_cols)
                if g != last_group:
                    seed = seeds[i]
                    last_group, top = g, sorted(seed) if seed is not None else []
                if v is not None and not (isinstance(v, float) and v != v):
                    _push(top, int(v), n)
                results.append(list(reversed(top)))
            pdf = pdf.drop(columns=["_seed", CHUNK])
            pdf[out] = results
            yield pdf

    return seeded.sortWithinPartitions(*group, order).mapInPandas(scan, out_schema)
