"""Shared inputs of the jobs: the node table and the distinct scored pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.operators.pairs import distinct_scored_pairs
from linkforge.operators.standardise import standardise_nodes
from linkforge.sources import tables


_NODE_TABLES: dict[tuple, str] = {}


def nodes(spark: SparkSession, data_dir: str, with_alternate_codes: bool = True) -> DataFrame:
    """Standardised nodes of the person records in ``data_dir``.

    The node table is written to the work area and read back, so the
    phonetic-code UDF runs once and every self-join of a blocking job scans
    stored Parquet.  A session uses it again until the person records change.
    """
    key = tables.version(spark, data_dir, "person_records")
    path = _NODE_TABLES.get(key)
    if path is None:
        from linkforge.session import work_dir

        path = f"{work_dir(spark, 'node_table')}/nodes"
        standardise_nodes(tables.person_records(spark, data_dir), True).write.mode("overwrite").parquet(path)
        _NODE_TABLES[key] = path
    df = spark.read.parquet(path)
    if not with_alternate_codes:
        df = df.drop("surname_dm_alt", "forename1_dm_alt", "forename2_dm_alt")
    return df


def scored_pairs(spark: SparkSession, data_dir: str, node_df: DataFrame | None = None) -> DataFrame:
    """Distinct unordered node pairs of pair_scores with their best occurrence."""
    node_df = node_df if node_df is not None else nodes(spark, data_dir)
    return distinct_scored_pairs(tables.pair_scores(spark, data_dir), node_df)


def scored_pair_ids(spark: SparkSession, data_dir: str, node_df: DataFrame) -> DataFrame:
    return scored_pairs(spark, data_dir, node_df).select("unique_id_l", "unique_id_r")


def run_id_column(run_id: str) -> F.Column:
    return F.lit(run_id).alias("run_id")


def materialise(df: DataFrame, name: str, path: str | None = None, files: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet in the run's work folder (or ``path``) and read it back.

    ``files`` sets the number of files written; by default Spark chooses it.

    Used between expensive stages: a stop after the write does not repeat the
    work before it, and later stages start from a short lineage.
    """
    from linkforge.session import work_dir

    target = path or f"{work_dir(df.sparkSession, name)}/table"
    (df.repartition(files) if files else df).write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)
