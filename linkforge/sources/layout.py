"""Run layout and sinks: versioned, snapshot-partitioned Parquet tables and JSON documents.

Tables live under ``<root>/version=vNN/snapshot_date=YYYY-MM-DD``.  Writing a
run replaces only its own leaf, so a rerun after a stop replaces a partial
leaf and leaves other snapshots alone.  Reading the root and filtering on
``version``/``snapshot_date`` prunes partitions.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_DATE_PATTERN = re.compile(r"^\d{4}-\d{2}-\d{2}$")
VERSION_PATTERN = re.compile(r"^v\d{2}$")


class InvalidRunArgument(ValueError):
    """A run date or version that does not follow the layout."""


def check_run_date(value: str) -> str:
    import datetime

    if not isinstance(value, str) or not RUN_DATE_PATTERN.match(value):
        raise InvalidRunArgument(f"run date must be YYYY-MM-DD, got {value!r}")
    try:
        datetime.date.fromisoformat(value)
    except ValueError as exc:
        raise InvalidRunArgument(f"run date is not a calendar date: {value!r}") from exc
    return value


def check_version(value: str) -> str:
    if not isinstance(value, str) or not VERSION_PATTERN.match(value):
        raise InvalidRunArgument(f"version must be vNN, got {value!r}")
    return value


def leaf_path(root: str, version: str, snapshot_date: str) -> str:
    return f"{root.rstrip('/')}/version={check_version(version)}/snapshot_date={check_run_date(snapshot_date)}"


def write_leaf(df: DataFrame, root: str, version: str, snapshot_date: str) -> str:
    """Overwrite the one leaf of this run and return its path."""
    path = leaf_path(root, version, snapshot_date)
    df.write.mode("overwrite").parquet(path)
    return path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, whole: bool = False) -> DataFrame:
    """Write Parquet and read it back.

    A partitioned table keeps the partitions that get no new rows, unless ``whole`` replaces them all.

    Reading back cuts the lineage: later steps start from the stored table.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "static" if whole else "dynamic").partitionBy(*partition_by)
    writer.parquet(path)
    # The written schema keeps partition columns at their own type instead of an inferred one.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_json(spark: SparkSession, document: dict, path: str) -> str:
    """Write a small JSON document as a single text file folder (works on any storage)."""
    text = json.dumps(document, indent=2, sort_keys=False)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return path


def read_json(spark: SparkSession, path: str) -> dict:
    lines = spark.read.text(path, wholetext=True).collect()
    return json.loads(lines[0]["value"])


def stamp(df: DataFrame, run_id: str, column: str = "run_id") -> DataFrame:
    """Add the run id to every row."""
    return df.withColumn(column, F.lit(run_id))
