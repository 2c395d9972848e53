"""Tables that later deliveries must change, and counts that must stay exact."""

from pyspark.sql import functions as F

from linkforge.operators.accuracy import cluster_truth_flags
from linkforge.operators.pairs import possible_pairs
from linkforge.plans import common, ingest
from linkforge.sources import tables


def _deliver(spark, source, target, condition):
    rows = spark.read.parquet(f"{source}/person_records.parquet").where(condition)
    rows.coalesce(1).write.mode("append").parquet(f"{target}/person_records.parquet")


def test_nodes_follow_new_deliveries(spark, tiny_dir, tmp_path):
    _deliver(spark, tiny_dir, tmp_path, "snapshot_date < '2024-06-01'")
    before = common.nodes(spark, str(tmp_path)).count()
    _deliver(spark, tiny_dir, tmp_path, "snapshot_date >= '2024-06-01'")
    everything = tables.person_records(spark, str(tmp_path)).select("unique_id").distinct().count()
    assert before < common.nodes(spark, str(tmp_path)).count() == everything


def test_corrected_redelivery_leaves_quarantine(spark, tiny_dir, tmp_path):
    source = tmp_path / "source"
    out = str(tmp_path / "out")
    _deliver(spark, tiny_dir, source, "true")
    ingest.ingest_person_records(spark, str(source), out)
    folder = f"{out}/version=v01/person_records_quarantine"
    assert spark.read.parquet(folder).count() > 0
    fixed = tmp_path / "fixed"
    rows = spark.read.parquet(f"{source}/person_records.parquet").withColumn("dob", F.lit("1980-02-03"))
    rows.write.parquet(f"{fixed}/person_records.parquet")
    ingest.ingest_person_records(spark, str(fixed), out)
    schema = ingest.ingest_person_records(spark, str(fixed), out).schema
    assert spark.read.schema(schema).parquet(folder).count() == 0


def _flags(spark, sizes):
    rows = [("c", f"p{i}", n, n) for i, n in enumerate(sizes)]
    found = spark.createDataFrame(rows, "est_cluster string, gt_cluster string, nodes_in_both long, gt_cluster_size long")
    return cluster_truth_flags(found).first()["num_false_positive_edges_product"]


def test_product_of_person_sizes_is_exact_or_null(spark):
    assert _flags(spark, [3] * 37) == 3**37
    assert _flags(spark, [2] * 64) is None
    assert _flags(spark, [1, 1]) == 1


def test_possible_pairs_of_large_counts(spark):
    counts = [0, 1, 2, 3, 10**9 + 7, 4 * 10**9]
    rows = spark.createDataFrame([(n,) for n in counts], "n long").select("n", possible_pairs(F.col("n")).alias("p")).collect()
    assert {r["n"]: r["p"] for r in rows} == {n: n * (n - 1) // 2 for n in counts}
