"""Jobs on the node table: standardisation, phonetic codes, q-grams, term frequencies, truth sizes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.operators.pairs import possible_pairs
from linkforge.functions.phonetic import phonetic_lookup
from linkforge.functions.similarity import qgrams
from linkforge.operators.standardise import node_table, standardise_nodes as build_nodes
from linkforge.plans.common import nodes
from linkforge.session import work_dir
from linkforge.sources import layout, tables


def standardise_nodes(spark: SparkSession, data_dir: str, output_root: str | None = None,
                      version: str = "v01", run_date: str = "2024-12-31") -> DataFrame:
    """Raw person records -> node table, written to its version/snapshot leaf and read back."""
    layout.check_version(version)
    layout.check_run_date(run_date)
    root = output_root or work_dir(spark, "nodes")
    df = node_table(build_nodes(tables.person_records(spark, data_dir), with_alternate_codes=False))
    path = layout.write_leaf(df, root, version, run_date)
    return spark.read.parquet(path)


def name_phonetic_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary and alternate Double Metaphone codes of surname and the first two forenames."""
    n = nodes(spark, data_dir)
    return n.select(
        "unique_id", "surname_dm", "surname_dm_alt", "forename1_dm", "forename1_dm_alt", "forename2_dm", "forename2_dm_alt",
    )


def name_qgrams(spark: SparkSession, data_dir: str, q: int = 2) -> DataFrame:
    """Space-joined overlapping q-grams of each node's surname and first forename."""
    n = nodes(spark, data_dir, with_alternate_codes=False)
    return n.select(
        "unique_id",
        qgrams(F.col("surname_std"), q).alias("surname_qgrams"),
        qgrams(F.col("forename1_std"), q).alias("forename1_qgrams"),
    )


def term_frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of nodes holding each surname, first and second forename value."""
    n = nodes(spark, data_dir, with_alternate_codes=False).select("surname_std", "forename1_std", "forename2_std")
    total = n.select(F.count(F.lit(1)).alias("__n"))
    long = n.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in ("surname_std", "forename1_std", "forename2_std")])
        ).alias("x")
    ).select("x.column_name", "x.value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("value_count"))
    return counts.crossJoin(F.broadcast(total)).select(
        "column_name", "value", "value_count", (F.col("value_count") / F.col("__n")).alias("tf")
    )


# Nodes as plain SQL: the newest version of each record id.
NODES_SQL = """
SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY unique_id
        ORDER BY snapshot_date DESC NULLS LAST, recorded_at DESC NULLS LAST, postcode ASC NULLS LAST,
                 occupation ASC NULLS LAST
    ) AS rn
    FROM person_records
) WHERE rn = 1
"""

# Size and possible within-person pairs of each true person, as plain SQL.
TRUTH_CLUSTER_SIZES_SQL = f"""
WITH nodes AS ({NODES_SQL})
SELECT cluster, count(*) AS gt_cluster_size, CAST(count(*) * (count(*) - 1) / 2 AS BIGINT) AS gt_possible_edges
FROM nodes GROUP BY cluster
"""

# Share of true pairs among all node pairs, as plain SQL.
ESTIMATE_LAMBDA_FROM_TRUTH_SQL = f"""
WITH sizes AS ({TRUTH_CLUSTER_SIZES_SQL}),
t AS (SELECT CAST(sum(gt_cluster_size) AS BIGINT) AS node_count, CAST(sum(gt_possible_edges) AS BIGINT) AS true_pairs FROM sizes)
SELECT node_count, true_pairs, CAST(node_count * (node_count - 1) / 2 AS BIGINT) AS total_pairs,
    true_pairs / (node_count * (node_count - 1) / 2.0) AS proportion_of_matches
FROM t
"""


def truth_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and possible within-person pairs of every true person cluster."""
    n = nodes(spark, data_dir, with_alternate_codes=False)
    return n.groupBy("cluster").agg(F.count(F.lit(1)).alias("gt_cluster_size")).select(
        "cluster", "gt_cluster_size", possible_pairs(F.col("gt_cluster_size")).alias("gt_possible_edges")
    )


def estimate_lambda_from_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior proportion of matches among all node pairs, from the true person ids."""
    sizes = truth_cluster_sizes(spark, data_dir)
    agg = sizes.agg(F.sum("gt_cluster_size").cast("long").alias("node_count"), F.sum("gt_possible_edges").cast("long").alias("true_pairs"))
    return agg.select(
        "node_count", "true_pairs",
        possible_pairs(F.col("node_count")).alias("total_pairs"),
    ).select(
        "node_count", "true_pairs", "total_pairs",
        F.try_divide(F.col("true_pairs").cast("double"), F.col("total_pairs").cast("double")).alias("proportion_of_matches"),
    )


def distinct_name_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phonetic codes of every distinct standardised name, the lookup the node table joins."""
    n = nodes(spark, data_dir, with_alternate_codes=False)
    vals = reduce(lambda a, b: a.unionByName(b), [n.select(F.col(c).alias("value")) for c in ("surname_std", "forename1_std", "forename2_std")])
    return phonetic_lookup(vals)
