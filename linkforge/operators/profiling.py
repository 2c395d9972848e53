"""Column profiles: value frequencies, block sizes, distinct counts and heavy hitters.

Profiles are grouped counts over a long (column_name, value) form of the node
table, partially aggregated map-side.  Most and least frequent values are
picked in two steps so no column's whole value list lands in one task: each
value goes to one of ``RANK_BUCKETS`` hash buckets, the best k of every
bucket are kept, and the final ranking runs over those few candidates.  The
global top k of a column is always among the bucket top k's, so the result is
exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkforge.operators.pairs import possible_pairs

# Hash buckets per column for the two-step top/bottom ranking.
RANK_BUCKETS = 64


def long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) of every non-null cell of the columns, values cast to text."""
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.explode(arr).alias("x")).select("x.column_name", "x.value").where(F.col("value").isNotNull())


def _ranked(counts: DataFrame, group: str, size: str, k: int, order: list[Column], name: str) -> DataFrame:
    bucket = F.pmod(F.xxhash64("value"), F.lit(RANK_BUCKETS))
    local = Window.partitionBy(group, "__bucket").orderBy(*order)
    cand = counts.withColumn("__bucket", bucket).withColumn("__r", F.row_number().over(local)).where(F.col("__r") <= k)
    final = Window.partitionBy(group).orderBy(*order)
    return cand.withColumn(name, F.row_number().over(final)).where(F.col(name) <= k).select(group, "value", name)


def top_and_bottom(counts: DataFrame, group: str, size: str, top: int = 50, bottom: int = 20) -> DataFrame:
    """Rows of ``counts`` ranked in the top ``top`` or bottom ``bottom`` by ``size`` within ``group``.

    Ties are broken by value ascending in both directions.  The rank outside
    its limit is null.
    """
    t = _ranked(counts, group, size, top, [F.col(size).desc(), F.col("value").asc()], "rank_top")
    b = _ranked(counts, group, size, bottom, [F.col(size).asc(), F.col("value").asc()], "rank_bottom")
    keys = t.join(b, [group, "value"], "full_outer")
    return counts.join(keys, [group, "value"], "inner")


def value_profile(df: DataFrame, columns: list[str], top: int = 50, bottom: int = 20) -> DataFrame:
    """(column_name, value, value_count, share, rank_top, rank_bottom) of the most and least frequent values."""
    counts = long_values(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("value_count"))
    totals = counts.groupBy("column_name").agg(F.sum("value_count").alias("__non_null"))
    kept = top_and_bottom(counts, "column_name", "value_count", top, bottom).join(F.broadcast(totals), "column_name")
    return kept.select(
        "column_name", "value", F.col("value_count").cast("long"),
        (F.col("value_count") / F.col("__non_null")).alias("share"),
        F.col("rank_top").cast("int"), F.col("rank_bottom").cast("int"),
    )


def block_profile(df: DataFrame, keys: list[tuple[str, ...]], top: int = 50, bottom: int = 20) -> DataFrame:
    """(key_name, value, block_size, block_pairs, rank_top, rank_bottom, total_pairs) of candidate blocking keys.

    A node joins the block of a key only when every key column is non-null;
    the block value is the key values joined by ' | '.
    """
    parts = []
    for cols in keys:
        nn = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        parts.append(df.where(nn).select(
            F.lit(", ".join(cols)).alias("key_name"),
            F.concat_ws(" | ", *[F.col(c).cast("string") for c in cols]).alias("value"),
        ))
    long = reduce(lambda a, b: a.unionByName(b), parts)
    sizes = long.groupBy("key_name", "value").agg(F.count(F.lit(1)).alias("block_size"))
    sizes = sizes.withColumn("block_pairs", possible_pairs(F.col("block_size")))
    totals = sizes.groupBy("key_name").agg(F.sum("block_pairs").cast("long").alias("total_pairs"))
    kept = top_and_bottom(sizes, "key_name", "block_size", top, bottom).join(F.broadcast(totals), "key_name")
    return kept.select(
        "key_name", "value", F.col("block_size").cast("long"), "block_pairs",
        F.col("rank_top").cast("int"), F.col("rank_bottom").cast("int"), "total_pairs",
    )


def distinct_counts(df: DataFrame, columns: list[str], lg_k: int = 14) -> DataFrame:
    """(column_name, approx_distinct, non_null): HyperLogLog estimates and exact counts.

    One aggregation builds a DataSketches HLL sketch per column (relative
    standard error about 1.04 / 2^(lg_k / 2), 0.8 % at lg_k 14; each sketch is
    one mergeable binary value, so partial sketches combine map-side) and
    counts non-null values.
    """
    aggs = []
    for c in columns:
        aggs += [
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c).cast("string"), lg_k)).alias(f"d__{c}"),
            F.count(F.col(c)).alias(f"n__{c}"),
        ]
    row = df.agg(*aggs).first()
    rows = [(c, int(row[f"d__{c}"]), int(row[f"n__{c}"])) for c in columns]
    return df.sparkSession.createDataFrame(rows, "column_name string, approx_distinct bigint, non_null bigint")


def frequent_values(df: DataFrame, columns: list[str], min_share: float = 0.01) -> DataFrame:
    """(column_name, value, approx_count) of values held by at least ``min_share`` of the rows.

    Counts are exact grouped counts (partially aggregated map-side); only
    values over the share are kept, so the output is at most 1/min_share rows
    per column.
    """
    n = df.count()
    counts = long_values(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.where(F.col("approx_count") >= F.lit(min_share * n)).select(
        "column_name", "value", F.col("approx_count").cast("long")
    )


# Quantiles of the score distribution reported for choosing thresholds.
SCORE_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def quantiles(df: DataFrame, column: str, qs: list[float] = SCORE_QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """(q, value, n_scores): approximate quantiles with rank error at most n/accuracy."""
    row = df.agg(
        F.percentile_approx(column, qs, accuracy).alias("v"), F.count(F.col(column)).alias("n")
    ).first()
    values = row["v"] or [None] * len(qs)
    rows = [(float(q), None if v is None else float(v), int(row["n"])) for q, v in zip(qs, values)]
    return df.sparkSession.createDataFrame(rows, "q double, value double, n_scores bigint")
