"""Jobs that load monthly deliveries of person records and keep the source tables current."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.operators import snapshots as snap
from linkforge.session import work_dir
from linkforge.sources import layout, tables

log = logging.getLogger(__name__)

# The source table as plain SQL over person_records: distinct rows plus the dob check.
INGEST_PERSON_RECORDS_SQL = """
SELECT DISTINCT
    unique_id, cluster, source_dataset, full_name, dob, gender, occupation, birth_place, postcode, lat, lng,
    uncorrupted_record, num_corruptions, snapshot_date, recorded_at,
    coalesce(regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(dob, '%Y-%m-%d') IS NOT NULL, false)
        AS dob_valid
FROM person_records
"""

# The current-record table as plain SQL: newest distinct row per id, with its snapshot count and first snapshot.
CURRENT_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM person_records),
v AS (
    SELECT unique_id, count(DISTINCT snapshot_date) AS version_count, min(snapshot_date) AS first_snapshot
    FROM d GROUP BY unique_id
),
r AS (
    SELECT *, row_number() OVER (
        PARTITION BY unique_id
        ORDER BY snapshot_date DESC, recorded_at DESC, postcode ASC NULLS LAST, occupation ASC NULLS LAST
    ) AS rn
    FROM d
)
SELECT r.unique_id, cluster, source_dataset, full_name, dob, gender, occupation, birth_place, postcode, lat, lng,
    uncorrupted_record, num_corruptions, snapshot_date, recorded_at,
    CAST(v.version_count AS INTEGER) AS version_count, v.first_snapshot
FROM r JOIN v ON r.unique_id = v.unique_id
WHERE rn = 1
"""


def ingest_person_records(spark: SparkSession, data_dir: str, output_root: str | None = None, version: str = "v01",
                          run_date: str | None = None) -> DataFrame:
    """Load deliveries with their declared schema, drop exact repeats and flag invalid dates of birth.

    The source table is Parquet partitioned by snapshot_date; only the
    delivered partitions are replaced, so a rerun after a stop rewrites the
    same partitions with the same rows.  The quarantine table is made
    anew from all stored rows with an invalid dob, so corrected ones leave it.
    """
    layout.check_version(version)
    if run_date is not None:
        layout.check_run_date(run_date)
    records = tables.person_records(spark, data_dir)
    root = f"{(output_root or work_dir(spark, 'ingest')).rstrip('/')}/version={version}"
    out = snap.with_dob_valid(records.distinct())
    cols = out.columns
    stored = layout.write_table(out, f"{root}/person_records", partition_by=["snapshot_date"]).select(*cols)
    layout.write_table(stored.where(~F.col("dob_valid")), f"{root}/person_records_quarantine", ["snapshot_date"], whole=True)
    counts = stored.agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("dob_valid")).alias("bad")).first()
    log.info("ingest: %d input rows, %d stored rows, %d with invalid dob", records.count(), counts["n"], counts["bad"])
    return stored


def upsert_node_snapshot(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current-record table built by merging the deliveries one snapshot_date at a time, oldest first.

    The list of snapshot dates (one per monthly delivery) is the only thing
    collected.  Each merged table is written and read back, so every merge
    starts from stored data and a stop loses at most one delivery's work.
    """
    records = tables.person_records(spark, data_dir)
    cols = records.columns
    dates = [r["snapshot_date"] for r in records.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    folder = output_dir or work_dir(spark, "current_records")
    state = None
    for i, d in enumerate(dates):
        merged = snap.merge_delivery(state, records.where(F.col("snapshot_date") == d))
        state = layout.write_table(merged, f"{folder}/after_{i:04d}")
    if state is None:
        return snap.with_version_columns(snap.current_records(records), cols)
    return snap.with_version_columns(state, cols)


def record_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity interval and changed fields of every version of every source record."""
    return snap.change_history(tables.person_records(spark, data_dir))
