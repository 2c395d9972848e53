"""Keep the node table current while deliveries of person records stream in.

Each micro-batch is standardised on its own (standardisation is row by row
after the newest-version pick) and merged with the stored node table by the
same newest-version rule, so the final table does not depend on the order in
which versions arrive.  Batch ``k`` reads table version ``k - 1`` and writes
version ``k`` to its own folder; a batch replayed after a stop rewrites the
same folder from the same input, so nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkforge.operators.standardise import NODE_COLUMNS, latest_versions, standardise_nodes
from linkforge.session import work_dir
from linkforge.sources import tables
from linkforge.streaming.state import VersionedTable, stream_source


def merge_nodes(current: DataFrame | None, batch_records: DataFrame) -> DataFrame:
    """Node table after one batch of raw records: newest version of each unique_id wins."""
    fresh = standardise_nodes(batch_records, with_alternate_codes=False).select(*NODE_COLUMNS)
    if current is None:
        return fresh
    return latest_versions(current.select(*NODE_COLUMNS).unionByName(fresh)).select(*NODE_COLUMNS)


def run_node_stream(spark: SparkSession, source: str, output_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over every file now in ``source`` (a folder or glob of Parquet deliveries) and return the table.

    ``output_dir`` holds the stream checkpoint and the table versions; a second
    call resumes from the checkpoint and reads only files it has not seen.
    """
    table = VersionedTable(spark, f"{output_dir}/nodes")
    reader = spark.readStream.schema(tables.PERSON_RECORDS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.write(batch_id, merge_nodes(table.read_before(batch_id), tables.check_schema(batch, tables.PERSON_RECORDS_SCHEMA)))

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = table.read_latest()
    if latest is None:
        empty = spark.createDataFrame([], tables.PERSON_RECORDS_SCHEMA)
        return standardise_nodes(empty, with_alternate_codes=False).select(*NODE_COLUMNS)
    return latest


def stream_standardise_nodes(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Standardised node table built by streaming the person records of ``data_dir``."""
    out = output_dir or work_dir(spark, "node_stream")
    return run_node_stream(spark, stream_source(data_dir, "person_records"), out)
