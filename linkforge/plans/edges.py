"""Jobs that generate candidate pairs and score them into edges."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.functions.geo import haversine_km
from linkforge.functions.similarity import add_jaro_winkler
from linkforge.operators import blocking as blk
from linkforge.operators import comparisons as cmp
from linkforge.operators import scoring
from linkforge.operators.pairs import oriented, with_node_columns
from linkforge.plans.common import materialise, nodes, scored_pairs
from linkforge.session import work_dir
from linkforge.sources import layout, tables
from linkforge.sources.model_json import comparisons_of, model_from_document, rules_of

log = logging.getLogger(__name__)

MAIN_MODEL = "fuzzy_tf"
EDGE_COLUMNS = [
    "unique_id_l", "unique_id_r", "match_key",
    "gamma_surname", "gamma_forename1", "gamma_forename2", "gamma_occupation", "gamma_dob", "gamma_place",
    "match_probability", "match_weight", "tf_adjusted_match_prob", "tf_adjusted_match_weight",
    "cluster_l", "cluster_r", "source_dataset_l", "source_dataset_r",
]


def block_single_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unordered node pair with equal raw dob and equal raw postcode."""
    n = nodes(spark, data_dir)
    p = blk.block_pairs(n, [blk.POSTCODE_DOB_RULE], keep=["dob", "postcode"])
    return p.select("unique_id_l", "unique_id_r", F.col("dob_l").alias("dob"), F.col("postcode_l").alias("postcode"))


def blocked_pairs(spark: SparkSession, data_dir: str, node_df: DataFrame | None = None,
                  rules: list[blk.Rule] | None = None, path: str | None = None) -> DataFrame:
    """Candidate pairs of the ten scoring rules, written before scoring and read back."""
    n = node_df if node_df is not None else nodes(spark, data_dir)
    return materialise(blk.block_pairs(n, rules or blk.SCORING_RULES), "blocked", path)


def block_multi_rule_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate pairs of the ten scoring rules in order, each with its first rule's index."""
    return blocked_pairs(spark, data_dir)


def block_wide_rule_set(spark: SparkSession, data_dir: str, files: int | None = None, output_dir: str | None = None) -> DataFrame:
    """Candidate pairs of the 24 wide rules, each with its first rule's index, written in ``files`` files."""
    path = f"{output_dir or work_dir(spark, 'wide_blocks')}/blocked_pairs"
    return materialise(blk.block_pairs(nodes(spark, data_dir), blk.WIDE_RULES), "blocked", path, files)


def block_inverted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose forename and surname phonetic codes are swapped, flagged when the birth year also agrees."""
    n = nodes(spark, data_dir)
    p = blk.block_pairs(n, [blk.crossed_names()], keep=["dob_year"])
    return p.select(
        "unique_id_l", "unique_id_r",
        F.coalesce(F.col("dob_year_l") == F.col("dob_year_r"), F.lit(False)).alias("with_same_year"),
    )


def blocking_rule_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs each scoring rule meets, the new pairs it adds after earlier rules, and its largest block."""
    return blk.blocking_rule_pair_counts(nodes(spark, data_dir), blk.SCORING_RULES)


def true_pairs(node_df: DataFrame, columns: list[str]) -> DataFrame:
    """Every unordered pair of distinct nodes with equal cluster, widened with node columns."""
    left = node_df.select(F.col("unique_id").alias("unique_id_l"), F.col("cluster").alias("__c"), *[F.col(c).alias(f"{c}_l") for c in columns])
    right = node_df.select(F.col("unique_id").alias("unique_id_r"), F.col("cluster").alias("__c2"), *[F.col(c).alias(f"{c}_r") for c in columns])
    return left.join(right, (F.col("__c") == F.col("__c2")) & (F.col("unique_id_l") < F.col("unique_id_r")), "inner").withColumnRenamed(
        "__c", "cluster"
    ).drop("__c2")


def _rule_columns(rules: list[blk.Rule]) -> list[str]:
    cols: list[str] = []
    for r in rules:
        for c in r.columns():
            if c not in cols:
                cols.append(c)
    return cols


def blocking_rule_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of true same-person pairs each rule, and the rules up to it, bring into the candidates."""
    rules = blk.SCORING_RULES
    tp = true_pairs(nodes(spark, data_dir), _rule_columns(rules))
    first = blk.first_rule_met(rules)
    aggs = [F.count(F.lit(1)).alias("T")]
    for i, r in enumerate(rules):
        aggs.append(F.count_if(blk.wide_condition(r)).alias(f"m{i}"))
        aggs.append(F.count_if(first == i).alias(f"n{i}"))
    one = tp.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(i).alias("rule_index"), F.col(f"m{i}").alias("meeting"), F.col(f"n{i}").alias("new")) for i in range(len(rules))]))
    long = one.select("T", rows.alias("x")).select("T", "x.*")
    w = F.expr("sum(new) over (order by rule_index rows between unbounded preceding and current row)")
    return long.select(
        F.col("rule_index").cast("int"), F.col("meeting").cast("long").alias("true_pairs_meeting"),
        F.col("new").cast("long").alias("true_pairs_new"),
        F.when(F.col("T") > 0, w / F.col("T")).alias("cumulative_recall"),
    )


def gamma_vectors(spark: SparkSession, data_dir: str, node_df: DataFrame | None = None, pairs: DataFrame | None = None) -> DataFrame:
    """Comparison vector of every blocked candidate pair for the six comparisons of the main model."""
    n = node_df if node_df is not None else nodes(spark, data_dir)
    p = pairs if pairs is not None else blocked_pairs(spark, data_dir, n)
    g = cmp.comparison_vectors(p, n, cmp.MAIN_COMPARISONS, keep=["match_key"])
    return g.select("unique_id_l", "unique_id_r", "match_key", *[f"gamma_{c.name}" for c in cmp.MAIN_COMPARISONS])


def score_pairs(pairs: DataFrame, node_df: DataFrame, model: scoring.ModelParams,
                comparisons: list[cmp.Comparison]) -> DataFrame:
    """Comparison vectors and Fellegi-Sunter scores of candidate pairs under one model."""
    frequent = scoring.tf_columns_needed(model)
    extra = ["cluster", "source_dataset", *[f"tf_{c}" for c in frequent]]
    wide = cmp.prepare_pairs(pairs, scoring.with_term_frequencies(node_df, frequent), comparisons, extra)
    g = wide.select(
        "unique_id_l", "unique_id_r", "match_key", *cmp.gamma_columns(comparisons),
        *[F.col(f"{c}_{s}") for c in extra for s in ("l", "r")],
    )
    return scoring.score(g, model)


def score_edges(spark: SparkSession, data_dir: str, output_dir: str | None = None, run_id: str = "run",
                settings: str | None = None) -> DataFrame:
    """Blocked pairs of all nodes scored with the trained model, with term-frequency adjustment.

    ``settings`` is the path of a model document, which then names the rules,
    comparisons and parameters.  Writes the stamped edges as Parquet, logs the
    edge count and writes the score histogram beside them.
    """
    n = nodes(spark, data_dir)
    if settings:
        document = layout.read_json(spark, settings)
        model, comparisons, rules = model_from_document(document), comparisons_of(document), rules_of(document)
    else:
        model = scoring.model_from_tables(tables.match_models(spark, data_dir), tables.model_priors(spark, data_dir), MAIN_MODEL)
        comparisons, rules = cmp.MAIN_COMPARISONS, blk.SCORING_RULES
    out_dir = output_dir or work_dir(spark, "edges")
    pairs = blocked_pairs(spark, data_dir, n, rules, path=f"{out_dir}/blocked_pairs")
    scored = score_pairs(pairs, n, model, comparisons).select(*EDGE_COLUMNS)
    edges = layout.write_table(layout.stamp(scored, run_id), f"{out_dir}/edges")
    log.info("edges written: %d", edges.count())
    from linkforge.plans.quality import histogram_of_scores

    histogram_of_scores(edges.select(F.col("tf_adjusted_match_prob").alias("score"))).write.mode("overwrite").parquet(f"{out_dir}/score_histogram")
    return edges.select(*EDGE_COLUMNS)


def rules_based_edges(node_df: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Deterministic baseline scores: 0.99 for pairs caught by a strict rule, 0 for the others."""
    rules = blk.STRICT_RULES + blk.SCORING_RULES
    p = pairs if pairs is not None else blk.block_pairs(node_df, rules)
    p = with_node_columns(p, node_df, ["cluster", "source_dataset"])
    strict = F.col("match_key") <= len(blk.STRICT_RULES) - 1
    prob = F.when(strict, F.lit(0.99)).otherwise(F.lit(0.0))
    weight = F.when(strict, F.lit(99.0)).otherwise(F.lit(0.0))
    return p.select(
        "unique_id_l", "unique_id_r", "match_key",
        prob.alias("match_probability"), weight.alias("match_weight"),
        prob.alias("tf_adjusted_match_prob"), weight.alias("tf_adjusted_match_weight"),
        "cluster_l", "cluster_r", "source_dataset_l", "source_dataset_r",
    )


def score_edges_rules_based(spark: SparkSession, data_dir: str, output_dir: str | None = None, run_id: str = "run") -> DataFrame:
    """Five strict rules ahead of the ten blocking rules; strict pairs 0.99, others 0; written stamped."""
    n = nodes(spark, data_dir)
    out_dir = output_dir or work_dir(spark, "rules_based")
    pairs = materialise(blk.block_pairs(n, blk.STRICT_RULES + blk.SCORING_RULES), "blocked", f"{out_dir}/blocked_pairs")
    edges = layout.write_table(layout.stamp(rules_based_edges(n, pairs), run_id), f"{out_dir}/edges")
    return edges.drop("run_id")


def load_preset_models(spark: SparkSession, data_dir: str) -> list[scoring.ModelParams]:
    mm = tables.match_models(spark, data_dir)
    pr = tables.model_priors(spark, data_dir)
    names = sorted(r["model_name"] for r in mm.select("model_name").distinct().collect())
    return [scoring.model_from_tables(mm, pr, name) for name in names]


def preset_comparisons(model: scoring.ModelParams) -> list[cmp.Comparison]:
    return cmp.comparisons_for_levels(model.num_levels(), inversion_names=(model.name == MAIN_MODEL))


def preset_pair_table(pairs: DataFrame, node_df: DataFrame, models: list[scoring.ModelParams], extra: list[str] | None = None) -> DataFrame:
    """Pairs with every node column, distance and similarity that any of the models reads, and the ``extra`` node columns."""
    comps = {c for m in models for c in preset_comparisons(m)}
    cols = cmp.needed_node_columns(sorted(comps, key=lambda c: (c.name, c.kind)))
    cols += [c for c in extra or [] if c not in cols]
    return with_preset_inputs(cmp.with_node_columns(pairs, cmp.with_derived_columns(node_df, cols), cols), comps)


def with_preset_inputs(wide: DataFrame, comps: Iterable[cmp.Comparison]) -> DataFrame:
    """Wide pairs with the distance and the similarity of all names that any of the comparisons reads."""
    if any(c.kind in ("place6", "place5") for c in comps):
        wide = wide.withColumn("km", haversine_km(F.col("lat_lng_l"), F.col("lat_lng_r")))
    names = sorted({c.name for c in comps if c.kind in cmp.JW_KINDS})
    return add_jaro_winkler(wide, [(f"{cmp.NAME_COMPARISONS[n]}_l", f"{cmp.NAME_COMPARISONS[n]}_r", f"__jw_{n}") for n in names])


def score_preset_pair_sets(spark: SparkSession, data_dir: str, node_df: DataFrame, out_dir: str,
                           models: list[scoring.ModelParams] | None = None) -> dict[str, DataFrame]:
    """Each model's scores on the preset candidate pairs (default: the stored models); one edge table per model, written."""
    models = models or load_preset_models(spark, data_dir)
    # One wide table with every input any model reads, written once and shared.
    pairs = blk.block_pairs(node_df, blk.PRESET_RULES)
    tf_cols = sorted({c for m in models for c in scoring.tf_columns_needed(m)})
    extra = ["cluster", "source_dataset", *[f"tf_{c}" for c in tf_cols]]
    wide = preset_pair_table(pairs, scoring.with_term_frequencies(node_df, tf_cols), models, extra)
    wide = materialise(wide, "preset_pairs", f"{out_dir}/preset_pairs")
    out = {}
    for m in models:
        mc = preset_comparisons(m)
        g = wide.select(
            "unique_id_l", "unique_id_r", "match_key", *cmp.gamma_columns(mc),
            *[F.col(f"{c}_{s}") for c in extra for s in ("l", "r")],
        )
        scored = scoring.score(g, m).select(
            F.lit(m.name).alias("model_name"), "unique_id_l", "unique_id_r", "match_key", "match_probability", "match_weight",
            "tf_adjusted_match_prob", "tf_adjusted_match_weight", "cluster_l", "cluster_r",
        )
        out[m.name] = layout.write_table(scored, f"{out_dir}/edges_{m.name}")
    return out


def score_edges_preset_models(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The preset candidate pairs scored by each of the stored models, one edge set per model."""
    n = nodes(spark, data_dir)
    out_dir = output_dir or work_dir(spark, "preset_edges")
    sets = score_preset_pair_sets(spark, data_dir, n, out_dir)
    return reduce(lambda a, b: a.unionByName(b), sets.values())


def edges_with_node_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct scored pair with its best occurrence's scores and both nodes' standardised columns."""
    n = nodes(spark, data_dir)
    sp = scored_pairs(spark, data_dir, n).select("unique_id_l", "unique_id_r", "match_key", "match_probability", "tf_adjusted_match_prob")
    cols = ["surname_std", "forename1_std", "dob", "postcode", "occupation", "birth_place"]
    w = with_node_columns(sp, n, cols)
    return w.select("unique_id_l", "unique_id_r", "match_key", "match_probability", "tf_adjusted_match_prob", *[f"{c}_{s}" for c in cols for s in ("l", "r")])


def missed_true_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """True same-person pairs that no scored edge covers, with the first rule that would catch each."""
    rules = blk.SCORING_RULES
    n = nodes(spark, data_dir)
    tp = true_pairs(n, _rule_columns(rules))
    seen = oriented(tables.pair_scores(spark, data_dir).select("unique_id_l", "unique_id_r"))
    kept = tp.join(seen, ["unique_id_l", "unique_id_r"], "left_anti")
    return kept.select("unique_id_l", "unique_id_r", "cluster", blk.first_rule_met(rules).cast("int").alias("match_key"))


def blocking_rule_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match_key of the scored edges: pairs, true pairs, mean score, pairs above one half, true share."""
    n = nodes(spark, data_dir)
    sp = with_node_columns(scored_pairs(spark, data_dir, n), n, ["cluster"])
    agg = sp.groupBy("match_key").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("cluster_l") == F.col("cluster_r")).alias("true_pairs"),
        F.avg("score").alias("mean_score"),
        F.count_if(F.col("score") > 0.5).alias("pairs_above_half"),
    )
    return agg.select(
        "match_key", F.col("pairs").cast("long"), F.col("true_pairs").cast("long"), "mean_score",
        F.col("pairs_above_half").cast("long"), (F.col("true_pairs") / F.col("pairs")).alias("true_share"),
    )

