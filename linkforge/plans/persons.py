"""Jobs that turn clustered records into persons: one consolidated record each,
links between registers, reviewed clusters and linkage errors by group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.operators import accuracy as acc
from linkforge.operators.components import connected_components
from linkforge.operators.pairs import with_node_columns
from linkforge.plans.clusters import cluster_nodes, edges_for_clustering
from linkforge.plans.common import materialise, nodes
from linkforge.session import work_dir
from linkforge.sources import layout, tables

PERSON_COLUMNS = ["full_name", "dob", "gender", "occupation", "birth_place", "postcode"]
ERROR_GROUPS = ["gender", "source_dataset", "birth_place", "dob_year"]


def consolidated(records: DataFrame) -> DataFrame:
    """One row per ``person_id``: each column's commonest value, then the latest, then the smallest as text.

    Nulls and blank values do not count.  ``conflicting_columns`` names the
    columns for which a person's records hold several values.
    """
    order = F.coalesce(-F.unix_micros(F.col("recorded_at").cast("timestamp")), F.lit((1 << 63) - 1))
    held = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in PERSON_COLUMNS]))
    values = records.select("person_id", order.alias("order"), held.alias("x")).select("person_id", "order", "x.*")
    values = values.where(F.col("value").rlike(r"(?U)\S")).groupBy("person_id", "name", "value").agg(
        (-F.count("*")).alias("commonest"), F.min("order").alias("latest")
    )
    best = values.groupBy("person_id", "name").agg(
        F.min(F.struct("commonest", "latest", "value")).getField("value").alias("value"), F.count("*").alias("values")
    )

    def of(name: str, column: str) -> F.Column:
        return F.max(F.when(F.col("name") == name, F.col(column)))

    chosen = best.groupBy("person_id").agg(
        *[of(c, "value").alias(c) for c in PERSON_COLUMNS],
        F.array_compact(F.array(*[F.when(of(c, "values") > 1, F.lit(c)) for c in PERSON_COLUMNS])).alias("conflicting_columns"),
    )
    counts = records.groupBy("person_id").agg(
        F.count("*").alias("record_count"), F.sort_array(F.collect_set("source_dataset")).alias("registers")
    )
    conflicting = F.coalesce("conflicting_columns", F.array().cast("array<string>")).alias("conflicting_columns")
    return counts.join(chosen, "person_id", "left").select("person_id", *PERSON_COLUMNS, "record_count", "registers", conflicting)


def consolidate_person_records(spark: SparkSession, data_dir: str, column: str = "cluster_medium",
                               output_dir: str | None = None) -> DataFrame:
    """The deduplicated person table, written beside a lookup from unique_id to person_id."""
    out = output_dir or work_dir(spark, "persons")
    lookup = layout.write_table(cluster_nodes(spark, data_dir).select("unique_id", F.col(column).alias("person_id")), f"{out}/lookup")
    return layout.write_table(consolidated(nodes(spark, data_dir).join(lookup, "unique_id")), f"{out}/persons")


def mutual_best(edges: DataFrame) -> DataFrame:
    """Pairs of nodes that are each other's best match in the other's register.

    ``edges`` holds each pair once with ``source_dataset_l``/``_r`` and ``score``.
    Of equal scores the smaller unique_id wins.
    """
    def seen_from(a: str, b: str) -> DataFrame:
        return edges.select(
            F.col(f"unique_id_{a}").alias("node"), F.col(f"source_dataset_{a}").alias("register"),
            F.col(f"unique_id_{b}").alias("other"), F.col(f"source_dataset_{b}").alias("other_register"), "score",
        )

    both = seen_from("l", "r").unionByName(seen_from("r", "l")).where("register <> other_register")
    best = both.groupBy("node", "register", "other_register").agg(F.min(F.struct(-F.col("score"), "other")).getField("other").alias("other"),
                                                                  F.max("score").alias("score"))
    first = best.where("register < other_register").select(
        F.col("register").alias("register_a"), F.col("node").alias("unique_id_a"),
        F.col("other_register").alias("register_b"), F.col("other").alias("unique_id_b"), F.col("score").alias("match_score"),
    )
    back = best.where("register > other_register").select(F.col("node").alias("unique_id_b"), F.col("other").alias("unique_id_a"))
    return first.join(back, ["unique_id_a", "unique_id_b"], "left_semi").select(
        "register_a", "unique_id_a", "register_b", "unique_id_b", "match_score"
    )


def link_registers_best_match(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """One-to-one links between the records of every two registers."""
    n = nodes(spark, data_dir)
    edges = edges_for_clustering(spark, data_dir, n).where(F.col("score") > threshold)
    return mutual_best(with_node_columns(edges, n, ["source_dataset"]))


def errors_by_group(clustered: DataFrame, groups: list[str] = ERROR_GROUPS) -> DataFrame:
    """Missed and wrong partners summed over the nodes of each group.

    ``clustered`` has one row per node with its true ``cluster``, its
    ``est_cluster`` and the group columns.  All sizes come from grouped counts.
    """
    both = clustered.groupBy("est_cluster", "cluster", *groups).agg(F.count("*").alias("nodes"))
    shared = both.groupBy("est_cluster", "cluster").agg(F.sum("nodes").alias("shared"))
    true = shared.groupBy("cluster").agg(F.sum("shared").alias("true_size"))
    estimated = shared.groupBy("est_cluster").agg(F.sum("shared").alias("est_size"))
    sized = both.join(shared.join(true, "cluster").join(estimated, "est_cluster"), ["est_cluster", "cluster"])
    group = F.explode(F.array(*[F.struct(F.lit(g).alias("group_column"), F.col(g).cast("string").alias("group_value")) for g in groups]))
    sums = sized.select(group.alias("g"), "nodes", "shared", "true_size", "est_size").groupBy("g.group_column", "g.group_value").agg(
        F.sum("nodes").alias("nodes"),
        F.sum(F.expr("nodes * (true_size - 1)")).alias("true_partners"),
        F.sum(F.expr("nodes * (shared - 1)")).alias("found_partners"),
        F.sum(F.expr("nodes * (est_size - shared)")).alias("wrong_partners"),
    )
    return sums.withColumns({
        "missed_rate": F.expr("1 - try_divide(found_partners, true_partners)"),
        "wrong_rate": F.expr("try_divide(wrong_partners, found_partners + wrong_partners)"),
    })


def linkage_errors_by_group(spark: SparkSession, data_dir: str, column: str = "cluster_medium") -> DataFrame:
    """Missed and wrong links by gender, register, birth place and year of birth."""
    c = cluster_nodes(spark, data_dir).select("unique_id", F.col(column).alias("est_cluster"))
    return errors_by_group(nodes(spark, data_dir).select("unique_id", "cluster", *ERROR_GROUPS).join(c, "unique_id"))


def reviewed_clusters(ids: DataFrame, links: DataFrame, decisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clusters of all nodes with and without reviewers' decisions, and rejected pairs that still share one.

    ``links`` and ``decisions`` hold each pair once, smaller unique_id first.  A
    decision of 1.0 links its pair, 0.0 removes the pair's own link, and any other changes nothing.
    """
    pair = ["unique_id_l", "unique_id_r"]
    links = links.select(*pair)
    accepted = decisions.where("clerical_match_score = 1.0").select(*pair)
    rejected = decisions.where("clerical_match_score = 0.0").select(*pair)

    def clustered(edges: DataFrame, name: str) -> DataFrame:
        found = connected_components(edges, *pair).select(F.col("node").alias("unique_id"), F.col("component").alias(name))
        return ids.select("unique_id").join(found, "unique_id", "left").withColumn(name, F.coalesce(name, "unique_id"))

    scored = clustered(links, "score_cluster")
    c = materialise(scored.join(clustered(links.join(rejected, pair, "left_anti").unionByName(accepted), "reviewed_cluster"), "unique_id"), "reviewed")
    groups = c.groupBy("score_cluster", "reviewed_cluster").agg(F.count("*").alias("shared"))
    # Two clusters hold the same nodes exactly when neither meets a second one.
    split = groups.groupBy("score_cluster").agg((F.count("*") > 1).alias("split"))
    joined = groups.groupBy("reviewed_cluster").agg((F.count("*") > 1).alias("joined"))
    own = c.select("unique_id", F.col("reviewed_cluster").alias("cluster"))
    together = with_node_columns(rejected, own, ["cluster"]).where("cluster_l = cluster_r").select(*pair, F.col("cluster_l").alias("reviewed_cluster"))
    partners = together.select(F.explode(F.array(*pair)).alias("unique_id")).groupBy("unique_id").agg(F.count("*").alias("rejected_partners"))
    out = c.join(split, "score_cluster").join(joined, "reviewed_cluster").join(partners, "unique_id", "left").select(
        "unique_id", "score_cluster", "reviewed_cluster", (F.col("split") | F.col("joined")).alias("changed"),
        F.coalesce("rejected_partners", F.lit(0)).cast("long").alias("rejected_partners"),
    )
    return out, together


def cluster_with_clerical_decisions(spark: SparkSession, data_dir: str, threshold: float = 0.8, files: int | None = None,
                                    output_dir: str | None = None) -> DataFrame:
    """Clusters in which reviewers' decisions overrule scores; pairs to review again are written beside them."""
    out = output_dir or work_dir(spark, "reviewed_clusters")
    n = nodes(spark, data_dir)
    links = edges_for_clustering(spark, data_dir, n).where(F.col("score") > threshold)
    decisions, _ = acc.clean_labels(tables.pair_labels(spark, data_dir), n)
    clusters, again = reviewed_clusters(n, links, decisions)
    again.write.mode("overwrite").parquet(f"{out}/review_again")
    return materialise(clusters, "reviewed_clusters", f"{out}/clusters", files)
