"""Streaming node and cluster tables equal their batch forms, whatever the arrival order, across restarts."""

import datetime as dt
import random
from linkforge.operators.standardise import NODE_COLUMNS, standardise_nodes
from linkforge.sources.tables import PERSON_RECORDS_SCHEMA
from linkforge.streaming.nodes import run_node_stream


def _record(uid, snapshot, day, name, postcode):
    return (uid, "P" + uid[0], "register_a", name, "1950-01-02", "male", "clerk", "town", postcode, 51.0, -1.0,
            True, 0, snapshot, dt.datetime(2024, 1, 1) + dt.timedelta(days=day))


RECORDS = [
    [_record("a1", "2024-03-01", 60, "jon smith", "AB1 2CD"), _record("b1", "2024-03-01", 61, "ann lee", "ZZ1 1ZZ")],
    # Newer version of a1 arrives before an older one.
    [_record("a1", "2024-05-01", 120, "john smith", "AB1 9XX"), _record("c1", "2024-05-01", 121, "cat ray", None)],
    [_record("a1", "2024-01-01", 1, "jonny smith", "AB1 0AA"), _record("b1", "2024-03-01", 61, "ann lee", "AA1 1AA")],
]


def test_node_stream_matches_batch(spark, tmp_path):
    src = tmp_path / "deliveries"
    out = str(tmp_path / "node_stream")
    for i, rows in enumerate(RECORDS[:2]):
        spark.createDataFrame(rows, PERSON_RECORDS_SCHEMA).coalesce(1).write.parquet(str(src / f"d{i}"))
    run_node_stream(spark, str(src / "*"), out, max_files_per_trigger=1)
    spark.createDataFrame(RECORDS[2], PERSON_RECORDS_SCHEMA).coalesce(1).write.parquet(str(src / "d2"))
    # A second run resumes from the checkpoint and reads only the new delivery.
    got = run_node_stream(spark, str(src / "*"), out, max_files_per_trigger=1)
    allrows = spark.createDataFrame([r for rows in RECORDS for r in rows], PERSON_RECORDS_SCHEMA)
    want = standardise_nodes(allrows, with_alternate_codes=False).select(*NODE_COLUMNS)
    assert got.count() == 3
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    row = {r.unique_id: r for r in got.collect()}
    assert row["a1"].postcode == "AB1 9XX" and row["b1"].postcode == "AA1 1AA"
