"""Jobs that measure edge accuracy against truth and describe score distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.operators import accuracy as acc
from linkforge.plans.common import nodes, scored_pairs
from linkforge.plans.nodes import NODES_SQL
from linkforge.session import work_dir
from linkforge.sources import layout, tables


# Distinct unordered node pairs of pair_scores with their highest score, as plain SQL.
SCORED_PAIRS_SQL = f"""
WITH nodes AS ({NODES_SQL}),
o AS (
    SELECT least(unique_id_l, unique_id_r) AS unique_id_l, greatest(unique_id_l, unique_id_r) AS unique_id_r,
        coalesce(tf_adjusted_match_prob, match_probability) AS score
    FROM pair_scores
    WHERE unique_id_l IS NOT NULL AND unique_id_r IS NOT NULL AND unique_id_l <> unique_id_r
)
SELECT unique_id_l, unique_id_r, max(score) AS score FROM o
WHERE unique_id_l IN (SELECT unique_id FROM nodes) AND unique_id_r IN (SELECT unique_id FROM nodes)
GROUP BY unique_id_l, unique_id_r
"""

# Scored pairs per 1/100-wide score bin, as plain SQL.
SCORE_HISTOGRAM_SQL = f"""
WITH p AS ({SCORED_PAIRS_SQL}),
b AS (
    SELECT CAST(least(floor(score * 100), 99) AS INTEGER) AS bin, count(*) AS c
    FROM p WHERE score IS NOT NULL GROUP BY 1
),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(100))
SELECT bins.bin, bins.bin / 100.0 AS bin_low, (bins.bin + 1) / 100.0 AS bin_high, CAST(coalesce(b.c, 0) AS BIGINT) AS pair_count
FROM bins LEFT JOIN b ON bins.bin = b.bin
"""

# True pairs (1.0) and scored pairs joining different persons (0.0), as plain SQL.
LABEL_TABLE_SQL = f"""
WITH nodes AS ({NODES_SQL}),
p AS ({SCORED_PAIRS_SQL})
SELECT l.unique_id AS unique_id_l, l.source_dataset AS source_dataset_l, r.unique_id AS unique_id_r,
    r.source_dataset AS source_dataset_r, 1.0 AS clerical_match_score
FROM nodes l JOIN nodes r ON l.cluster = r.cluster AND l.unique_id < r.unique_id
UNION ALL
SELECT p.unique_id_l, l.source_dataset, p.unique_id_r, r.source_dataset, 0.0
FROM p JOIN nodes l ON p.unique_id_l = l.unique_id JOIN nodes r ON p.unique_id_r = r.unique_id
WHERE l.cluster <> r.cluster
"""


def histogram_of_scores(scores: DataFrame, bins: int = 100) -> DataFrame:
    """Pairs per equal-width score bin; a score of exactly 1 falls in the last bin; empty bins show 0."""
    b = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    counts = scores.where(F.col("score").isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("pair_count"))
    allbins = scores.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return allbins.join(F.broadcast(counts), "bin", "left").select(
        "bin", (F.col("bin") / bins).alias("bin_low"), ((F.col("bin") + 1) / bins).alias("bin_high"),
        F.coalesce("pair_count", F.lit(0)).cast("long").alias("pair_count"),
    )


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Distinct scored pairs per 1/100-wide score bin."""
    return histogram_of_scores(scored_pairs(spark, data_dir).select("score"), bins)


def edge_weights(pairs: DataFrame) -> DataFrame:
    """Normalised distance weight 1.01 - (w - wmin)/(wmax - wmin) of each pair's log-odds w (clamped to ±40)."""
    p = F.col("score")
    w = F.greatest(F.lit(-40.0), F.least(F.lit(40.0), acc.log_odds(p, -40.0, 40.0)))
    withw = pairs.select("unique_id_l", "unique_id_r", p.alias("match_probability"), w.alias("match_weight"))
    bounds = withw.agg(F.min("match_weight").alias("wmin"), F.max("match_weight").alias("wmax"))
    j = withw.crossJoin(F.broadcast(bounds))
    span = F.col("wmax") - F.col("wmin")
    weight = F.when(span > 0, F.lit(1.01) - (F.col("match_weight") - F.col("wmin")) / span).otherwise(F.lit(1.01))
    return j.select("unique_id_l", "unique_id_r", "match_probability", "match_weight", weight.alias("weight"))


def normalised_edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct scored pair's probability turned into a distance in [0.01, 1.01], strongest shortest."""
    return edge_weights(scored_pairs(spark, data_dir))


def label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every true pair (1.0) plus every distinct scored pair joining different persons (0.0)."""
    n = nodes(spark, data_dir)
    return acc.label_table(n, scored_pairs(spark, data_dir, n))


def labels_with_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    n = nodes(spark, data_dir)
    sp = scored_pairs(spark, data_dir, n)
    return acc.scores_with_labels(acc.label_table(n, sp), sp)


def scores_with_labels(spark: SparkSession, data_dir: str, output_dir: str | None = None, run_id: str = "run") -> DataFrame:
    """Label pairs with their edge score (0.0 when blocking never produced the pair); written stamped."""
    out = output_dir or work_dir(spark, "labels_with_scores")
    written = layout.write_table(layout.stamp(labels_with_scores(spark, data_dir), run_id), f"{out}/labels_with_scores")
    return written.drop("run_id")


def thinned_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label pairs with scores rounded onto the log-odds grid."""
    return acc.thin(labels_with_scores(spark, data_dir)).select(
        "unique_id_l", "unique_id_r", "clerical_match_score", "tf_adjusted_match_prob", "bf"
    )


def truth_space_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and rates at every distinct thinned score."""
    return acc.truth_space(thinned_scores(spark, data_dir))


def compute_accuracy(spark: SparkSession, data_dir: str, output_dir: str | None = None, run_id: str = "run") -> DataFrame:
    """Label, score, thin and build the truth-space table; writes labelled scores and ROC points."""
    out = output_dir or work_dir(spark, "accuracy")
    labelled = layout.write_table(layout.stamp(labels_with_scores(spark, data_dir), run_id), f"{out}/labels_with_scores")
    ts = acc.truth_space(acc.thin(labelled.drop("run_id")))
    ts = layout.write_table(ts, f"{out}/truth_space")
    ts.select(F.lit("basic").alias("roc_label"), "truth_threshold", "FP_rate", "TP_rate").write.mode("overwrite").parquet(f"{out}/roc_points")
    return ts


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct thinned threshold of the main scoring."""
    return truth_space_table(spark, data_dir).select("truth_threshold", "precision", "recall")


def clean_clerical_labels(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One oriented, de-duplicated row per reviewed pair; unusable labels go to a quarantine table."""
    n = nodes(spark, data_dir)
    clean, quarantine = acc.clean_labels(tables.pair_labels(spark, data_dir), n)
    out = output_dir or work_dir(spark, "clerical_labels")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return layout.write_table(clean, f"{out}/clean")


def clerical_label_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truth-space table of the edges judged against cleaned clerical match/non-match labels."""
    n = nodes(spark, data_dir)
    clean, _ = acc.clean_labels(tables.pair_labels(spark, data_dir), n)
    lab = clean.where(F.col("clerical_match_score").isin(0.0, 1.0))
    best = acc.best_pair_scores(tables.pair_scores(spark, data_dir))
    scored = acc.scores_with_labels(lab, best)
    return acc.truth_space(acc.thin(scored))
