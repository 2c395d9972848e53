"""Accuracy of edges and clusters against known truth.

Label pairs are all true same-person pairs plus the scored pairs of different
persons.  Scores are thinned onto a log-odds grid, which bounds the number of
distinct thresholds (about 500), so the truth-space table's running sums run
over a small grouped table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkforge.operators.pairs import edge_score, oriented


def true_pairs(nodes: DataFrame, columns: list[str] = ()) -> DataFrame:
    """Every unordered pair of distinct nodes with equal cluster (self-join on the cluster key)."""
    cols = list(columns)
    left = nodes.select(F.col("unique_id").alias("unique_id_l"), F.col("cluster").alias("__cl"), *[F.col(c).alias(f"{c}_l") for c in cols])
    right = nodes.select(F.col("unique_id").alias("unique_id_r"), F.col("cluster").alias("__cr"), *[F.col(c).alias(f"{c}_r") for c in cols])
    j = left.join(right, (F.col("__cl") == F.col("__cr")) & (F.col("unique_id_l") < F.col("unique_id_r")), "inner")
    return j.withColumnRenamed("__cl", "cluster").drop("__cr")


def positive_labels(nodes: DataFrame) -> DataFrame:
    """All true pairs with clerical_match_score 1.0."""
    return true_pairs(nodes, ["source_dataset"]).select(
        "unique_id_l", "source_dataset_l", "unique_id_r", "source_dataset_r", F.lit(1.0).alias("clerical_match_score")
    )


def negative_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct edges (unique_id_l < unique_id_r) joining different persons, clerical_match_score 0.0."""
    nd = nodes.select("unique_id", "cluster", "source_dataset")
    e = edges.select("unique_id_l", "unique_id_r")
    e = e.join(nd.select(F.col("unique_id").alias("unique_id_l"), F.col("cluster").alias("cl"), F.col("source_dataset").alias("source_dataset_l")), "unique_id_l")
    e = e.join(nd.select(F.col("unique_id").alias("unique_id_r"), F.col("cluster").alias("cr"), F.col("source_dataset").alias("source_dataset_r")), "unique_id_r")
    return e.where(F.col("cl") != F.col("cr")).select(
        "unique_id_l", "source_dataset_l", "unique_id_r", "source_dataset_r", F.lit(0.0).alias("clerical_match_score")
    )


def label_table(nodes: DataFrame, edges: DataFrame, positives: DataFrame | None = None) -> DataFrame:
    """Positives: all true pairs (score 1.0); negatives: distinct edges joining different persons (0.0).

    ``edges`` holds distinct unordered node pairs (unique_id_l < unique_id_r).
    ``positives`` may pass stored positive labels shared by several edge sets.
    """
    pos = positives if positives is not None else positive_labels(nodes)
    return pos.unionByName(negative_labels(nodes, edges))


def scores_with_labels(labels: DataFrame, edge_scores: DataFrame) -> DataFrame:
    """Attach each label pair's edge score (column ``score`` of distinct pairs), 0.0 when there is no edge."""
    s = edge_scores.select("unique_id_l", "unique_id_r", F.col("score").alias("__s"))
    j = labels.join(s, ["unique_id_l", "unique_id_r"], "left")
    return j.select(
        "unique_id_l", "unique_id_r", "clerical_match_score",
        F.coalesce(F.col("__s"), F.lit(0.0)).alias("tf_adjusted_match_prob"),
        F.col("__s").isNotNull().alias("has_edge"),
    )


def best_pair_scores(scores: DataFrame) -> DataFrame:
    """Highest edge score per unordered pair of any pair table, in either orientation."""
    o = oriented(scores.select("unique_id_l", "unique_id_r", edge_score().alias("__score")))
    return o.groupBy("unique_id_l", "unique_id_r").agg(F.max("__score").alias("score"))


def log_odds(p: Column, zero: float, one: float) -> Column:
    """log2(p / (1 - p)) with fixed values for p = 0 and p = 1."""
    return F.when(p <= 0, F.lit(zero)).when(p >= 1, F.lit(one)).otherwise(F.log2(p / (F.lit(1.0) - p)))


def thin(df: DataFrame, prob: str = "tf_adjusted_match_prob") -> DataFrame:
    """Round p's log-odds: whole numbers beyond ±20, one decimal inside; p=0 -> -100, p=1 -> 100."""
    p = F.col(prob)
    w = log_odds(p, -100.0, 100.0)
    rounded = F.when((p <= 0) | (p >= 1), w).when((w < -20) | (w > 20), F.round(w, 0)).otherwise(F.round(w, 1))
    out = df.withColumn("bf", rounded)
    return out.withColumn(prob, F.pow(F.lit(2.0), F.col("bf")) / (F.lit(1.0) + F.pow(F.lit(2.0), F.col("bf"))))


TRUTH_SPACE_COLUMNS = [
    "truth_threshold", "P", "N", "TP", "TN", "FP", "FN", "P_rate", "N_rate", "TP_rate", "TN_rate", "FP_rate", "FN_rate", "precision", "recall",
]


def _rate(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def truth_space(df: DataFrame, score: str = "tf_adjusted_match_prob", label: str = "clerical_match_score",
                group: list[str] | None = None) -> DataFrame:
    """Confusion counts and rates at every distinct score t (predicted positive ⇔ score ≥ t).

    Rows are first grouped by score, so the running sums work on one row per
    distinct score of each group.
    """
    group = group or []
    lab = df.where(F.col(label).isin(0.0, 1.0))
    per = lab.groupBy(*group, F.col(score).alias("truth_threshold")).agg(
        F.count_if(F.col(label) == 1.0).alias("pos"), F.count_if(F.col(label) == 0.0).alias("neg")
    )
    run = Window.partitionBy(*group).orderBy(F.col("truth_threshold").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tot = Window.partitionBy(*group)
    out = per.select(
        *group, "truth_threshold",
        F.sum("pos").over(tot).alias("P"), F.sum("neg").over(tot).alias("N"),
        F.sum("pos").over(run).alias("TP"), F.sum("neg").over(run).alias("FP"),
    )
    out = out.select(
        *group, "truth_threshold",
        F.col("P").cast("long"), F.col("N").cast("long"), F.col("TP").cast("long"),
        (F.col("N") - F.col("FP")).cast("long").alias("TN"), F.col("FP").cast("long"),
        (F.col("P") - F.col("TP")).cast("long").alias("FN"),
    )
    total = F.col("P") + F.col("N")
    return out.select(
        *group, "truth_threshold", "P", "N", "TP", "TN", "FP", "FN",
        _rate(F.col("P"), total).alias("P_rate"), _rate(F.col("N"), total).alias("N_rate"),
        _rate(F.col("TP"), F.col("P")).alias("TP_rate"), _rate(F.col("TN"), F.col("N")).alias("TN_rate"),
        _rate(F.col("FP"), F.col("N")).alias("FP_rate"), _rate(F.col("FN"), F.col("P")).alias("FN_rate"),
        _rate(F.col("TP"), F.col("TP") + F.col("FP")).alias("precision"), _rate(F.col("TP"), F.col("P")).alias("recall"),
    )


def truth_vs_estimated(clusters: DataFrame, column: str) -> DataFrame:
    """(est_cluster, cluster, nodes_in_both, gt_cluster_size) at one threshold column."""
    both = clusters.groupBy(F.col(column).alias("est_cluster"), "cluster").agg(F.count(F.lit(1)).alias("nodes_in_both"))
    gt = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("gt_cluster_size"))
    return both.join(gt, "cluster").select("est_cluster", "cluster", F.col("nodes_in_both").cast("long"), F.col("gt_cluster_size").cast("long"))


def cluster_truth_flags(counts: DataFrame) -> DataFrame:
    """Per estimated cluster: size, true clusters in it, correct / false-positive / false-negative flags."""
    agg = counts.groupBy("est_cluster").agg(
        F.sum("nodes_in_both").alias("n"),
        F.count(F.lit(1)).alias("k"),
        F.sum(F.col("nodes_in_both") * F.col("nodes_in_both")).alias("sq"),
        F.max("gt_cluster_size").alias("gt_max"),
        F.max(F.col("gt_cluster_size") - F.col("nodes_in_both")).alias("missing_max"),
        F.collect_list(F.when(F.col("nodes_in_both") > 1, F.col("nodes_in_both"))).alias("parts"),
    )
    one = F.col("k") == 1
    return agg.select(
        "est_cluster",
        F.col("n").cast("long").alias("num_nodes_in_est_cluster"),
        F.col("k").cast("long").alias("num_gt_clusters_in_est_cluster"),
        (one & (F.col("n") == F.col("gt_max"))).alias("is_correct"),
        (F.col("k") > 1).alias("contains_false_positives"),
        (one & (F.col("n") < F.col("gt_max"))).alias("contains_false_negatives"),
        (F.col("missing_max") > 0).alias("has_missing_nodes"),
        ((F.col("n") * F.col("n") - F.col("sq")) / 2).cast("long").alias("num_false_positive_edges"),
        # Exact; null where the product does not fit a bigint.
        F.aggregate("parts", F.lit(1).cast("long"), lambda p, n: F.try_multiply(p, n)).alias("num_false_positive_edges_product"),
    )


def normalise_labeller(c: Column) -> Column:
    """Trim, lower-case and turn inner white space into '_'."""
    return F.regexp_replace(F.lower(F.trim(c)), r"\s+", "_")


def clean_labels(labels: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): one oriented row per pair; set-aside labels with their reason."""
    ids = nodes.select(F.col("unique_id").alias("__id"), F.lit(True).alias("__known"))
    lab = labels.join(ids.select(F.col("__id").alias("__il"), F.col("__known").alias("__kl")), F.col("unique_id_l") == F.col("__il"), "left")
    lab = lab.join(ids.select(F.col("__id").alias("__ir"), F.col("__known").alias("__kr")), F.col("unique_id_r") == F.col("__ir"), "left")
    reason = (
        F.when(F.col("unique_id_l").isNull() | F.col("unique_id_r").isNull(), F.lit("missing id"))
        .when(F.col("unique_id_l") == F.col("unique_id_r"), F.lit("same id twice"))
        .when(F.col("__kl").isNull() | F.col("__kr").isNull(), F.lit("id not a node"))
    )
    lab = lab.withColumn("reason", reason).drop("__il", "__ir", "__kl", "__kr")
    quarantine = lab.where(F.col("reason").isNotNull())
    ok = lab.where(F.col("reason").isNull()).drop("reason")
    swap = F.col("unique_id_l") > F.col("unique_id_r")
    ok = ok.select(
        "label_id",
        F.when(swap, F.col("unique_id_r")).otherwise(F.col("unique_id_l")).alias("unique_id_l"),
        F.when(swap, F.col("source_dataset_r")).otherwise(F.col("source_dataset_l")).alias("source_dataset_l"),
        F.when(swap, F.col("unique_id_l")).otherwise(F.col("unique_id_r")).alias("unique_id_r"),
        F.when(swap, F.col("source_dataset_l")).otherwise(F.col("source_dataset_r")).alias("source_dataset_r"),
        "clerical_match_score", normalise_labeller(F.col("labeller")).alias("labeller"), "labelled_at",
    )
    pick = F.max_by(
        F.struct("source_dataset_l", "source_dataset_r", "clerical_match_score", "labeller", "labelled_at"),
        F.struct(F.col("clerical_match_score").isNotNull().alias("s"), F.col("labelled_at").alias("t"), F.col("label_id").alias("i")),
    )
    clean = ok.groupBy("unique_id_l", "unique_id_r").agg(
        pick.alias("b"), F.count(F.lit(1)).alias("review_count"), F.countDistinct("clerical_match_score").alias("__d")
    )
    clean = clean.select(
        "unique_id_l", F.col("b.source_dataset_l").alias("source_dataset_l"), "unique_id_r", F.col("b.source_dataset_r").alias("source_dataset_r"),
        F.col("b.clerical_match_score").alias("clerical_match_score"), F.col("b.labeller").alias("labeller"),
        F.col("b.labelled_at").alias("labelled_at"), F.col("review_count").cast("int"), (F.col("__d") > 1).alias("conflicting"),
    )
    return clean, quarantine
