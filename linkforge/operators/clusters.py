"""Clusters at several thresholds and the tables that describe them.

The cluster table has one row per node and one column per threshold holding
the node's component id (the smallest member unique_id).  Sizes are computed
by grouped counts joined back on the cluster key, never by windows over a
cluster, so one huge cluster does not land in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkforge.operators.pairs import possible_pairs
from linkforge.operators.components import nested_component_table

# Clustering thresholds on edge probability, from lowest to highest, and their column names.
THRESHOLDS: list[tuple[str, float]] = [
    ("cluster_very_very_low", 0.01),
    ("cluster_very_low", 0.1),
    ("cluster_quite_low", 0.25),
    ("cluster_low", 0.5),
    ("cluster_medium", 0.8),
    ("cluster_high", 0.99),
    ("cluster_very_high", 0.999),
]
THRESHOLD_NAMES = [n for n, _ in THRESHOLDS]
THRESHOLD_VALUES = dict(THRESHOLDS)
# The five highest thresholds, whose clusters get graph metrics.
TOP_FIVE = THRESHOLD_NAMES[2:]


def cluster_table(nodes: DataFrame, edges: DataFrame, thresholds: list[tuple[str, float]] = THRESHOLDS,
                  keep: tuple[str, ...] = ("cluster", "source_dataset"), score: str = "score") -> DataFrame:
    """Nodes with one component column per threshold (edges: unique_id_l, unique_id_r, score)."""
    wide = nested_component_table(edges, thresholds, score=score)
    base = nodes.select("unique_id", *keep)
    out = base.join(wide, base["unique_id"] == wide["node"], "left")
    return out.select(
        "unique_id", *keep, *[F.coalesce(F.col(name), F.col("unique_id")).alias(name) for name, _ in thresholds]
    )


def long_clusters(clusters: DataFrame, names: list[str] = THRESHOLD_NAMES) -> DataFrame:
    """(unique_id, threshold_name, cluster_name) for each threshold column."""
    arr = F.array(*[F.struct(F.lit(n).alias("threshold_name"), F.col(n).alias("cluster_name")) for n in names])
    return clusters.select("unique_id", F.explode(arr).alias("x")).select("unique_id", "x.threshold_name", "x.cluster_name")


def cluster_sizes(clusters: DataFrame, names: list[str] = THRESHOLD_NAMES) -> DataFrame:
    """(threshold_name, cluster_name, cluster_size)."""
    return long_clusters(clusters, names).groupBy("threshold_name", "cluster_name").agg(F.count(F.lit(1)).alias("cluster_size"))


def top_clusters(clusters: DataFrame, k: int = 5, names: list[str] = THRESHOLD_NAMES) -> DataFrame:
    """The k largest clusters per threshold, ties by cluster name.

    Each threshold's few largest are kept while its clusters are counted, so the table of all sizes is never sorted.
    """
    size = F.count(F.lit(1)).alias("cluster_size")
    order = [F.col("cluster_size").desc(), F.col("cluster_name").asc()]
    largest = union_all([
        clusters.groupBy(F.col(n).alias("cluster_name")).agg(size).orderBy(*order).limit(k).withColumn("threshold_name", F.lit(n)) for n in names
    ])
    return largest.withColumn("rank", F.row_number().over(Window.partitionBy("threshold_name").orderBy(*order))).select(
        "threshold_name", F.col("rank").cast("int"), "cluster_name", F.col("cluster_size").cast("long")
    )


def size_counts(clusters: DataFrame, names: list[str] = THRESHOLD_NAMES) -> DataFrame:
    """For each distinct combination of cluster names, the size of each of those clusters."""
    sizes = cluster_sizes(clusters, names)
    combos = clusters.select(*names).distinct()
    out = combos
    for n in names:
        s = sizes.where(F.col("threshold_name") == n).select(F.col("cluster_name").alias(f"__k_{n}"), F.col("cluster_size").alias(f"{n}_count"))
        out = out.join(s, out[n] == s[f"__k_{n}"], "left").drop(f"__k_{n}")
    return out.select(*names, *[F.col(f"{n}_count").cast("long") for n in names])


def stability_raw(counts: DataFrame, names: list[str] = THRESHOLD_NAMES) -> DataFrame:
    """Spread of the sizes S of a combination: distinct sizes, max - min, max / min, population stdev."""
    s = F.array(*[F.col(f"{n}_count").cast("double") for n in names])
    k = float(len(names))
    mean = F.aggregate(s, F.lit(0.0), lambda acc, x: acc + x) / k
    var = F.aggregate(s, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)) / k
    return counts.select(
        *names,
        F.size(F.array_distinct(s)).cast("int").alias("num_different_cluster_sizes"),
        (F.array_max(s) - F.array_min(s)).cast("long").alias("min_max_different_abs"),
        (F.array_max(s) / F.array_min(s)).alias("min_max_different_rel"),
        F.sqrt(var).alias("cluster_stdev"),
    )


STABILITY_COLUMNS = ["num_different_cluster_sizes", "min_max_different_abs", "min_max_different_rel", "cluster_stdev"]


def stability_at(raw: DataFrame, name: str) -> DataFrame:
    """Averages of the stability figures over the combinations inside each cluster of one threshold."""
    return raw.groupBy(F.col(name).alias("cluster_name")).agg(*[F.avg(c).alias(f"avg_{c}") for c in STABILITY_COLUMNS])


def size_distribution(clusters: DataFrame, names: list[str] = THRESHOLD_NAMES, truth_column: str = "cluster") -> DataFrame:
    """Clusters of each size per threshold, plus the true clusters under 'truth'."""
    sizes = cluster_sizes(clusters, names)
    truth = clusters.groupBy(F.col(truth_column).alias("cluster_name")).agg(F.count(F.lit(1)).alias("cluster_size")).select(
        F.lit("truth").alias("threshold_name"), "cluster_name", "cluster_size"
    )
    allsizes = sizes.unionByName(truth)
    return allsizes.groupBy("threshold_name", "cluster_size").agg(F.count(F.lit(1)).alias("num_clusters")).select(
        "threshold_name", F.col("cluster_size").cast("long"), F.col("num_clusters").cast("long"),
        (F.col("num_clusters") * F.col("cluster_size")).cast("long").alias("num_nodes"),
    )


def pairwise_precision_recall(clusters: DataFrame, names: list[str] = THRESHOLD_NAMES, truth_column: str = "cluster") -> DataFrame:
    """Pairwise precision, recall and F1 per threshold, from group counts (no pair enumeration)."""
    def pairs(c):
        return F.sum(possible_pairs(F.col(c)))

    true_pairs = clusters.groupBy(truth_column).agg(F.count(F.lit(1)).alias("n")).agg(pairs("n").alias("true_pairs"))
    long = long_clusters(clusters, names).join(clusters.select("unique_id", F.col(truth_column).alias("__t")), "unique_id")
    predicted = long.groupBy("threshold_name", "cluster_name").agg(F.count(F.lit(1)).alias("n")).groupBy("threshold_name").agg(
        pairs("n").alias("predicted_pairs")
    )
    correct = long.groupBy("threshold_name", "cluster_name", "__t").agg(F.count(F.lit(1)).alias("n")).groupBy("threshold_name").agg(
        pairs("n").alias("correct_pairs")
    )
    out = predicted.join(correct, "threshold_name").crossJoin(F.broadcast(true_pairs))
    precision = F.when(F.col("predicted_pairs") > 0, F.col("correct_pairs") / F.col("predicted_pairs"))
    recall = F.when(F.col("true_pairs") > 0, F.col("correct_pairs") / F.col("true_pairs"))
    out = out.select("threshold_name", "predicted_pairs", "true_pairs", "correct_pairs", precision.alias("precision"), recall.alias("recall"))
    return out.withColumn(
        "f1",
        F.when((F.col("precision") + F.col("recall")) > 0, 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))),
    )


def members_of(clusters: DataFrame, ids: DataFrame, column: str = "cluster_medium") -> DataFrame:
    """Nodes of the clusters (at one threshold column) that hold any of the given ids (column unique_id)."""
    wanted = ids.select(F.col("unique_id").alias("__q")).where(F.col("__q").isNotNull()).distinct()
    hit = clusters.join(wanted, clusters["unique_id"] == wanted["__q"], "inner").select(F.col(column).alias("__c")).distinct()
    out = clusters.join(hit, clusters[column] == hit["__c"], "left_semi")
    return out.join(wanted, out["unique_id"] == wanted["__q"], "left").withColumn("queried", F.col("__q").isNotNull()).drop("__q")


def union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)
