"""Pair tables: normalising scored edges and widening pairs with node columns.

Scored edges arrive in either orientation, repeated, with self pairs and ids
that are not nodes.  ``distinct_scored_pairs`` turns them into one row per
unordered node pair (unique_id_l < unique_id_r as text) keeping the
highest-scored occurrence; the reduction is a hash aggregate with map-side
partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def edge_score(df: DataFrame | None = None) -> Column:
    """Score of an edge: tf_adjusted_match_prob, else match_probability."""
    return F.coalesce(F.col("tf_adjusted_match_prob"), F.col("match_probability"))


def oriented(df: DataFrame, left: str = "unique_id_l", right: str = "unique_id_r") -> DataFrame:
    """Swap ids so that left < right as text; self pairs and null ids are dropped."""
    return (
        df.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
        .withColumn("__a", F.least(F.col(left), F.col(right)))
        .withColumn("__b", F.greatest(F.col(left), F.col(right)))
        .drop(left, right)
        .withColumnRenamed("__a", left)
        .withColumnRenamed("__b", right)
    )


def restrict_to_nodes(pairs: DataFrame, nodes: DataFrame, left: str = "unique_id_l", right: str = "unique_id_r") -> DataFrame:
    """Keep pairs whose both ids are node ids (two left-semi joins)."""
    ids = nodes.select(F.col("unique_id").alias("__id"))
    out = pairs.join(ids, F.col(left) == F.col("__id"), "left_semi")
    return out.join(ids, F.col(right) == F.col("__id"), "left_semi")


def distinct_scored_pairs(scores: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """One row per unordered node pair of a scored edge table.

    Keeps the occurrence with the highest score (ties: lowest match_key) and
    returns unique_id_l, unique_id_r, match_key, match_probability,
    tf_adjusted_match_prob, match_weight, tf_adjusted_match_weight, score.
    """
    o = oriented(scores)
    if nodes is not None:
        o = restrict_to_nodes(o, nodes)
    best = F.max_by(
        F.struct("match_key", "match_probability", "tf_adjusted_match_prob", "match_weight", "tf_adjusted_match_weight"),
        F.struct(edge_score().alias("s"), (-F.col("match_key")).alias("k")),
    )
    agg = o.groupBy("unique_id_l", "unique_id_r").agg(best.alias("b"), F.max(edge_score()).alias("score"))
    return agg.select(
        "unique_id_l", "unique_id_r",
        F.col("b.match_key").alias("match_key"),
        F.col("b.match_probability").alias("match_probability"),
        F.col("b.tf_adjusted_match_prob").alias("tf_adjusted_match_prob"),
        F.col("b.match_weight").alias("match_weight"),
        F.col("b.tf_adjusted_match_weight").alias("tf_adjusted_match_weight"),
        "score",
    )


def with_node_columns(pairs: DataFrame, nodes: DataFrame, columns: list[str],
                      left: str = "unique_id_l", right: str = "unique_id_r") -> DataFrame:
    """Attach ``<c>_l`` and ``<c>_r`` for each node column (two equi-joins on unique_id)."""
    lcols = [F.col("unique_id").alias("__idl")] + [F.col(c).alias(f"{c}_l") for c in columns]
    rcols = [F.col("unique_id").alias("__idr")] + [F.col(c).alias(f"{c}_r") for c in columns]
    out = pairs.join(nodes.select(*lcols), F.col(left) == F.col("__idl"), "inner").drop("__idl")
    return out.join(nodes.select(*rcols), F.col(right) == F.col("__idr"), "inner").drop("__idr")


def unordered_pairs(df: DataFrame) -> DataFrame:
    """Distinct (unique_id_l, unique_id_r) with l < r from any pair table."""
    return oriented(df.select("unique_id_l", "unique_id_r")).distinct()


def possible_pairs(n: Column) -> Column:
    """Unordered pairs among n things, in whole numbers so that large counts stay exact."""
    return F.shiftright(n, 1) * (n - 1 + n % 2)
