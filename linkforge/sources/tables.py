"""Readers for the linkage tables, with their declared schemas.

Every reader takes the folder that holds the tables and returns a DataFrame.
Reads are plain ``spark.read.parquet`` scans, so filters and column selections
written later reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERSON_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("unique_id", T.StringType()),
        T.StructField("cluster", T.StringType()),
        T.StructField("source_dataset", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("dob", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("birth_place", T.StringType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("uncorrupted_record", T.BooleanType()),
        T.StructField("num_corruptions", T.IntegerType()),
        T.StructField("snapshot_date", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

PAIR_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("unique_id_l", T.StringType()),
        T.StructField("unique_id_r", T.StringType()),
        T.StructField("source_dataset_l", T.StringType()),
        T.StructField("source_dataset_r", T.StringType()),
        T.StructField("cluster_l", T.StringType()),
        T.StructField("cluster_r", T.StringType()),
        T.StructField("match_key", T.IntegerType()),
        T.StructField("match_probability", T.DoubleType()),
        T.StructField("match_weight", T.DoubleType()),
        T.StructField("tf_adjusted_match_prob", T.DoubleType()),
        T.StructField("tf_adjusted_match_weight", T.DoubleType()),
        T.StructField("run_id", T.StringType()),
    ]
)

PAIR_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("label_id", T.LongType()),
        T.StructField("unique_id_l", T.StringType()),
        T.StructField("source_dataset_l", T.StringType()),
        T.StructField("unique_id_r", T.StringType()),
        T.StructField("source_dataset_r", T.StringType()),
        T.StructField("clerical_match_score", T.DoubleType()),
        T.StructField("labeller", T.StringType()),
        T.StructField("labelled_at", T.TimestampType()),
    ]
)

MATCH_MODELS_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("comparison", T.StringType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("num_levels", T.IntegerType()),
        T.StructField("m_probability", T.DoubleType()),
        T.StructField("u_probability", T.DoubleType()),
        T.StructField("tf_adjustment_weight", T.DoubleType()),
    ]
)

MODEL_PRIORS_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("proportion_of_matches", T.DoubleType()),
        T.StructField("em_convergence", T.DoubleType()),
        T.StructField("max_iterations", T.IntegerType()),
        T.StructField("trained_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "person_records": PERSON_RECORDS_SCHEMA,
    "pair_scores": PAIR_SCORES_SCHEMA,
    "pair_labels": PAIR_LABELS_SCHEMA,
    "match_models": MATCH_MODELS_SCHEMA,
    "model_priors": MODEL_PRIORS_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Fail when a declared column is missing or typed differently; return the declared columns in order."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    cols = []
    for field in schema.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
            continue
        got = have[field.name]
        if got == field.dataType:
            cols.append(F.col(field.name))
        elif isinstance(field.dataType, T.TimestampType) and isinstance(got, T.TimestampNTZType):
            # Parquet written without a time zone holds UTC wall-clock values.
            cols.append(F.col(field.name).cast(T.TimestampType()).alias(field.name))
        else:
            problems.append(f"column {field.name} is {got.simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str, strict: bool = True) -> DataFrame:
    """Read one of the linkage tables; with strict, check it against its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    if strict and name in SCHEMAS:
        return check_schema(df, SCHEMAS[name], name)
    return df


def person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_records")


def pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pair_scores")


def pair_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pair_labels")


def match_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_models")


def model_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_priors")


def version(spark: SparkSession, data_dir: str, *names: str) -> tuple:
    """A key that changes whenever a file of the named tables is added, replaced or removed."""
    files = []
    for name in names:
        folder = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(folder, True)
        while found.hasNext():
            f = found.next()
            files.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return spark.sparkContext.applicationId, tuple(sorted(files))
