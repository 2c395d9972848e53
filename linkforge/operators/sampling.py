"""Uniform random samples of distinct unordered node pairs.

Nodes get dense indexes 0..n-1 in unique_id order (a range-partitioned sort
plus per-partition offsets, no single-partition window).  Every pair (i, j),
i < j, is then kept independently with probability p = min(1, target / T),
T = n(n-1)/2: for each i the number of kept partners is drawn from
Binomial(n-1-i, p) and that many distinct j > i are drawn without replacement.
The result is an exact Bernoulli sample of all pairs, of size within a few
sqrt(target) of the target, generated in parallel by ``mapInPandas`` over
index ranges; no pair is enumerated unless it is kept.  Indexes are joined
back to unique_ids, so unique_id_l < unique_id_r as text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAIR_INDEX_SCHEMA = T.StructType([T.StructField("i", T.LongType()), T.StructField("j", T.LongType())])


def indexed_ids(ids: DataFrame, column: str = "unique_id") -> DataFrame:
    """(idx, unique_id) with idx dense in 0..n-1 following the text order of the ids."""
    ordered = ids.select(F.col(column).alias("unique_id")).orderBy("unique_id")
    with_pid = ordered.select("unique_id", F.spark_partition_id().alias("pid"), F.monotonically_increasing_id().alias("mid"))
    with_pid = with_pid.checkpoint(eager=True)
    # One row per partition: partition sizes are small and collected to compute offsets.
    sizes = sorted((r["pid"], r["n"], r["base"]) for r in with_pid.groupBy("pid").agg(F.count(F.lit(1)).alias("n"), F.min("mid").alias("base")).collect())
    offsets = []
    acc = 0
    for pid, n, base in sizes:
        offsets.append((pid, acc, base))
        acc += n
    spark = ids.sparkSession
    off = spark.createDataFrame(offsets, "pid int, offset long, base long")
    j = with_pid.join(F.broadcast(off), "pid")
    return j.select((F.col("offset") + F.col("mid") - F.col("base")).alias("idx"), "unique_id")


def _pairs_for_rows(n: int, p: float, seed: int):
    def gen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out_i = []
            out_j = []
            size = 0
            for i in b["id"].to_numpy():
                m = n - 1 - int(i)
                if m <= 0:
                    continue
                if p >= 1.0:
                    js = np.arange(i + 1, n, dtype=np.int64)
                else:
                    rng = np.random.default_rng([seed, int(i)])
                    k = int(rng.binomial(m, p))
                    if k == 0:
                        continue
                    js = i + 1 + rng.choice(m, size=k, replace=False).astype(np.int64)
                out_i.append(np.full(len(js), i, dtype=np.int64))
                out_j.append(js)
                size += len(js)
                if size >= 1_000_000:
                    yield pd.DataFrame({"i": np.concatenate(out_i), "j": np.concatenate(out_j)})
                    out_i, out_j, size = [], [], 0
            if out_i:
                yield pd.DataFrame({"i": np.concatenate(out_i), "j": np.concatenate(out_j)})

    return gen


def random_index_pairs(ids: DataFrame, target_rows: float = 1e8, seed: int = 42, column: str = "unique_id",
                       slices: int | None = None) -> tuple[DataFrame, DataFrame, int]:
    """(pairs of indexes i < j, the (idx, unique_id) table, n) of a Bernoulli sample of all pairs."""
    idx = indexed_ids(ids, column).checkpoint(eager=True)
    n = idx.count()
    spark = ids.sparkSession
    total = n * (n - 1) // 2
    if total == 0:
        return spark.createDataFrame([], PAIR_INDEX_SCHEMA), idx, n
    p = min(1.0, float(target_rows) / float(total))
    parts = slices or max(spark.sparkContext.defaultParallelism * 4, 1)
    # Row i has n-1-i partners; interleaving indexes across slices evens out the work.
    rows = spark.range(0, n, 1, numPartitions=parts).repartition(parts, (F.col("id") % parts))
    return rows.mapInPandas(_pairs_for_rows(n, p, seed), PAIR_INDEX_SCHEMA), idx, n


def attach_by_index(pairs: DataFrame, indexed: DataFrame, columns: list[str]) -> DataFrame:
    """Widen index pairs with ``<c>_l``/``<c>_r`` of the indexed node table.

    Spark can't tell how many pairs a node gives and would take them for the smaller
    table and broadcast them, so the joins name the nodes as the side to look up.
    """
    left = indexed.select(F.col("idx").alias("i"), *[F.col(c).alias(f"{c}_l") for c in columns])
    right = indexed.select(F.col("idx").alias("j"), *[F.col(c).alias(f"{c}_r") for c in columns])
    return pairs.join(left.hint("shuffle_hash"), "i").join(right.hint("shuffle_hash"), "j").drop("i", "j")


def random_pairs(ids: DataFrame, target_rows: float = 1e8, seed: int = 42, column: str = "unique_id",
                 slices: int | None = None) -> DataFrame:
    """Bernoulli sample of all unordered pairs of distinct ids, expected size min(target, T)."""
    pairs, idx, n = random_index_pairs(ids, target_rows, seed, column, slices)
    w = attach_by_index(pairs, idx, ["unique_id"])
    return w.select("unique_id_l", "unique_id_r")
