"""Deliveries: current-record upserts and change history on built rows with repeats and ties."""

import datetime as dt

from pyspark.sql import functions as F

from linkforge.operators import snapshots as snap
from linkforge.operators.standardise import latest_versions
from linkforge.sources.tables import PERSON_RECORDS_SCHEMA


def _row(uid, snapshot, recorded, postcode="AB1 2CD", occupation="clerk", name="ann lee", dob="1950-01-02"):
    return (uid, "P" + uid, "register_a", name, dob, "female", occupation, "town", postcode, 51.0, -1.0, True, 0,
            snapshot, dt.datetime(2024, 1, 1) + dt.timedelta(days=recorded))


ROWS = [
    _row("a", "2024-01-01", 0),
    _row("a", "2024-01-01", 0),  # exact repeat
    _row("a", "2024-02-01", 30, postcode="ZZ1 1ZZ"),
    _row("a", "2024-03-01", 60, postcode="ZZ1 1ZZ"),  # no tracked change
    _row("a", "2024-04-01", 90, postcode="ZZ1 1ZZ", occupation="baker"),
    _row("b", "2024-02-01", 31, postcode="BB1 1BB"),
    _row("b", "2024-02-01", 31, postcode="AA1 1AA"),  # tie on time: smaller postcode wins
    _row("b", "2024-02-01", 31, postcode=None),
    _row("c", "2024-03-01", 5, dob="1950-02-30"),
    _row("c", "2024-01-01", 50, name="cat lee"),  # older snapshot, later recorded_at
]


def test_upsert_one_at_a_time_equals_all_at_once(spark):
    recs = spark.createDataFrame(ROWS, PERSON_RECORDS_SCHEMA)
    cols = recs.columns
    all_at_once = snap.with_version_columns(snap.current_records(recs), cols)
    state = None
    for d in ["2024-01-01", "2024-02-01", "2024-03-01", "2024-04-01"]:
        state = snap.merge_delivery(state, recs.where(F.col("snapshot_date") == d)).checkpoint(eager=True)
    again = snap.merge_delivery(state, recs.where(F.col("snapshot_date") == "2024-02-01"))
    one_by_one = snap.with_version_columns(state, cols)
    rerun = snap.with_version_columns(again, cols)
    assert all_at_once.exceptAll(one_by_one).count() == 0 and one_by_one.exceptAll(all_at_once).count() == 0
    assert rerun.exceptAll(one_by_one).count() == 0 and one_by_one.exceptAll(rerun).count() == 0
    got = {r.unique_id: r for r in all_at_once.collect()}
    assert got["a"].snapshot_date == "2024-04-01" and got["a"].occupation == "baker" and got["a"].version_count == 4
    assert got["a"].first_snapshot == "2024-01-01"
    assert got["b"].postcode == "AA1 1AA" and got["b"].version_count == 1
    assert got["c"].snapshot_date == "2024-03-01" and got["c"].full_name == "ann lee" and got["c"].version_count == 2


def test_change_history(spark):
    recs = spark.createDataFrame(ROWS, PERSON_RECORDS_SCHEMA)
    rows = {(r.unique_id, r.valid_from): r for r in snap.change_history(recs).collect()}
    assert sorted(k for k in rows if k[0] == "a") == [("a", "2024-01-01"), ("a", "2024-02-01"), ("a", "2024-04-01")]
    assert rows[("a", "2024-01-01")].changed_columns == [] and rows[("a", "2024-01-01")].valid_to == "2024-02-01"
    assert rows[("a", "2024-02-01")].changed_columns == ["postcode"]
    assert rows[("a", "2024-04-01")].changed_columns == ["occupation"] and rows[("a", "2024-04-01")].is_current
    assert rows[("b", "2024-02-01")].postcode == "AA1 1AA"
    assert rows[("c", "2024-03-01")].changed_columns == ["full_name", "dob"]


def test_dob_valid(spark):
    df = spark.createDataFrame([("1950-02-28",), ("1950-02-30",), ("1950-2-3",), (None,)], "dob string")
    assert [r.dob_valid for r in snap.with_dob_valid(df).collect()] == [True, False, False, False]


def test_records_of_one_version_are_not_shuffled(spark):
    versions = F.explode(F.when(F.col("id") % 100 == 0, F.array(F.lit("2024-01-01"), F.lit("2024-02-01"))).otherwise(F.array(F.lit("2024-01-01"))))
    rows = spark.range(0, 1000, 1, 8).select(F.col("id").cast("string").alias("unique_id"), versions.alias("snapshot_date"), F.floor(F.col("id") / 125).alias("part"))
    rows = rows.withColumns({"recorded_at": F.lit(None).cast("timestamp"), "postcode": F.lit("Q1 1AA"), "occupation": F.lit("baker")})
    found = latest_versions(rows).select("unique_id", "snapshot_date", (F.spark_partition_id() == F.col("part")).alias("in_place")).collect()
    assert len(found) == len({r.unique_id for r in found}) == 1000
    assert {int(r.unique_id) for r in found if r.snapshot_date == "2024-02-01"} == set(range(0, 1000, 100))
    assert all(r.in_place for r in found if int(r.unique_id) % 100)


def test_a_delivery_moves_only_the_records_that_it_changes(spark):
    columns = PERSON_RECORDS_SCHEMA.fieldNames()
    first = spark.createDataFrame([_row(f"r{i:03}", "2024-01-01", 0) for i in range(400)], PERSON_RECORDS_SCHEMA).repartition(8)
    state = snap.merge_delivery(None, first).withColumn("full_name", F.spark_partition_id().cast("string")).localCheckpoint()
    second = spark.createDataFrame([_row(f"r{i:03}", "2024-02-01", 30) for i in range(5)], PERSON_RECORDS_SCHEMA)
    merged = snap.merge_delivery(state, second).select("*", F.size("snapshots").alias("seen"))
    # The records that stay come last, in the order of their parts.
    parts = merged.where("seen = 1").select(F.spark_partition_id().alias("now"), "full_name").distinct().collect()
    assert len(parts) == len({r.full_name for r in parts}) == len({r.now for r in parts})
    assert merged.count() == 400 and merged.where("seen = 2").count() == 5 and merged.columns[:-2] == columns
