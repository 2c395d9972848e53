"""Jobs that cluster scored edges and describe the clusters."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.operators import accuracy as acc
from linkforge.operators import clusters as cl
from linkforge.operators.components import connected_components
from linkforge.plans.common import nodes, scored_pairs
from linkforge.session import work_dir
from linkforge.sources import layout, tables

log = logging.getLogger(__name__)

_CLUSTER_TABLES: dict[tuple, str] = {}


def edges_for_clustering(spark: SparkSession, data_dir: str, node_df: DataFrame | None = None) -> DataFrame:
    """(unique_id_l, unique_id_r, score) of the distinct scored node pairs."""
    n = node_df if node_df is not None else nodes(spark, data_dir)
    return scored_pairs(spark, data_dir, n).select("unique_id_l", "unique_id_r", "score")


def cluster_nodes(spark: SparkSession, data_dir: str, output_dir: str | None = None, rerun: bool = False) -> DataFrame:
    """Cluster table of the folder's nodes and scored edges, written as Parquet.

    A session uses a stored table again until its inputs change or ``rerun`` asks for a new one.
    """
    key = tables.version(spark, data_dir, "person_records", "pair_scores")
    path = _CLUSTER_TABLES.get(key) if output_dir is None and not rerun else None
    if path is None:
        n = nodes(spark, data_dir)
        table = cl.cluster_table(n, edges_for_clustering(spark, data_dir, n))
        path = f"{output_dir or work_dir(spark, 'clusters')}/clusters"
        # A rerun after a stop rewrites the whole table.
        table.write.mode("overwrite").parquet(path)
        if output_dir is None:
            _CLUSTER_TABLES[key] = path
        top = cl.top_clusters(spark.read.parquet(path))
        for r in top.orderBy("threshold_name", "rank").collect():
            log.info("largest clusters %s #%d %s size %d", r["threshold_name"], r["rank"], r["cluster_name"], r["cluster_size"])
    return spark.read.parquet(path)


def cluster_at_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per node with its component id at each of the seven thresholds."""
    return cluster_nodes(spark, data_dir, rerun=True)


def connected_components_single_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Component (smallest member id) and component size of every node at one threshold."""
    n = nodes(spark, data_dir)
    e = edges_for_clustering(spark, data_dir, n).where(F.col("score") > threshold)
    cc = connected_components(e.select(F.col("unique_id_l").alias("src"), F.col("unique_id_r").alias("dst")))
    base = n.select("unique_id").join(cc.select(F.col("node").alias("unique_id"), "component"), "unique_id", "left")
    base = base.select("unique_id", F.coalesce("component", "unique_id").alias("component_id"))
    sizes = base.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return base.join(sizes, "component_id").select("unique_id", "component_id", F.col("component_size").cast("long"))


def top_clusters_per_threshold(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five largest clusters at each threshold."""
    return cl.top_clusters(cluster_nodes(spark, data_dir), k)


def cluster_size_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct combination of cluster memberships with the cluster size at every threshold."""
    return cl.size_counts(cluster_nodes(spark, data_dir))


def cluster_stability_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sizes, spread and standard deviation of each combination's seven cluster sizes."""
    return cl.stability_raw(cl.size_counts(cluster_nodes(spark, data_dir)))


def cluster_stability_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average stability figures per cluster at each of the five highest thresholds."""
    raw = cl.stability_raw(cl.size_counts(cluster_nodes(spark, data_dir)))
    parts = [cl.stability_at(raw, name).select(F.lit(name).alias("threshold_name"), "*") for name in cl.TOP_FIVE]
    return cl.union_all(parts)


def cluster_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of clusters of each size per threshold, and of true persons under 'truth'."""
    return cl.size_distribution(cluster_nodes(spark, data_dir))


def cluster_pairwise_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise precision, recall and F1 of the clusters against true persons at every threshold."""
    return cl.pairwise_precision_recall(cluster_nodes(spark, data_dir))


def cluster_members_lookup(spark: SparkSession, data_dir: str, unique_ids: list[str] | DataFrame | None = None,
                           column: str = "cluster_medium") -> DataFrame:
    """All nodes of the clusters holding any of the listed record ids, for clerical inspection.

    ``unique_ids`` is a list of ids or a DataFrame with a unique_id column; a
    DataFrame joins without passing through the driver.  Without ids the
    records of the largest cluster at the threshold are used.
    """
    c = cluster_nodes(spark, data_dir)
    if unique_ids is None:
        top = cl.top_clusters(c, 1, [column]).select(F.col("cluster_name").alias("unique_id"))
        ids = top
    elif isinstance(unique_ids, DataFrame):
        ids = unique_ids.select("unique_id")
    else:
        ids = spark.createDataFrame([(u,) for u in unique_ids], "unique_id string")
    m = cl.members_of(c.select("unique_id", column), ids, column)
    n = nodes(spark, data_dir).select("unique_id", "full_name", "dob", "postcode", "source_dataset", "cluster")
    return m.join(n, "unique_id").select(
        "unique_id", F.col(column).alias("cluster_name"), "queried", "full_name", "dob", "postcode", "source_dataset", "cluster"
    )


def truth_vs_estimated_node_counts(spark: SparkSession, data_dir: str, column: str = "cluster_medium") -> DataFrame:
    """Nodes per (estimated cluster, true person) at one threshold, with each person's size."""
    return acc.truth_vs_estimated(cluster_nodes(spark, data_dir), column)


def truth_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct / false-positive / missing-node flags of every estimated cluster at the five highest thresholds."""
    c = cluster_nodes(spark, data_dir)
    parts = [acc.cluster_truth_flags(acc.truth_vs_estimated(c, name)).select(F.lit(name).alias("threshold_name"), "*") for name in cl.TOP_FIVE]
    return cl.union_all(parts)


def threshold_edges(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Distinct node pairs scored above the threshold of a cluster column."""
    t = cl.THRESHOLD_VALUES[name]
    return edges_for_clustering(spark, data_dir).where(F.col("score") > t)


def false_positive_edges_per_cluster(spark: SparkSession, data_dir: str, column: str = "cluster_medium") -> DataFrame:
    """Edges and edges joining different true persons inside each estimated cluster at one threshold."""
    c = cluster_nodes(spark, data_dir).select("unique_id", "cluster", F.col(column).alias("est_cluster"))
    e = threshold_edges(spark, data_dir, column)
    e = e.join(c.select(F.col("unique_id").alias("unique_id_l"), F.col("cluster").alias("cl"), "est_cluster"), "unique_id_l")
    e = e.join(c.select(F.col("unique_id").alias("unique_id_r"), F.col("cluster").alias("cr")), "unique_id_r")
    return e.groupBy("est_cluster").agg(
        F.count(F.lit(1)).cast("long").alias("num_edges_in_est_cluster"),
        F.count_if(F.col("cl") != F.col("cr")).cast("long").alias("num_false_positive_edges_in_est_cluster"),
    )


def register_overlap(spark: SparkSession, data_dir: str, column: str = "cluster_medium") -> DataFrame:
    """Estimated persons holding records of each pair of registers, and their nodes of those registers."""
    c = cluster_nodes(spark, data_dir)
    per = c.groupBy(F.col(column).alias("est"), "source_dataset").agg(F.count(F.lit(1)).alias("n"))
    # At most a handful of registers per cluster, so this self-join stays small per cluster.
    a = per.select("est", F.col("source_dataset").alias("register_a"), F.col("n").alias("na"))
    b = per.select("est", F.col("source_dataset").alias("register_b"), F.col("n").alias("nb"))
    j = a.join(b, "est").where(F.col("register_a") <= F.col("register_b"))
    nodes_expr = F.when(F.col("register_a") == F.col("register_b"), F.col("na")).otherwise(F.col("na") + F.col("nb"))
    return j.groupBy("register_a", "register_b").agg(
        F.count(F.lit(1)).cast("long").alias("est_persons"), F.sum(nodes_expr).cast("long").alias("nodes")
    )


def write_cluster_table(spark: SparkSession, data_dir: str, root: str, version: str, run_date: str) -> str:
    """Write the cluster table to its version/snapshot leaf."""
    return layout.write_leaf(cluster_nodes(spark, data_dir), root, version, run_date)
