"""Jobs against their plain-SQL statements, run by DuckDB over the same Parquet tables."""

import os

import duckdb
import pandas as pd
import pytest

from linkforge.plans import ingest, nodes, quality

CASES = [
    (ingest.ingest_person_records, ingest.INGEST_PERSON_RECORDS_SQL),
    (ingest.upsert_node_snapshot, ingest.CURRENT_RECORDS_SQL),
    (nodes.truth_cluster_sizes, nodes.TRUTH_CLUSTER_SIZES_SQL),
    (nodes.estimate_lambda_from_truth, nodes.ESTIMATE_LAMBDA_FROM_TRUTH_SQL),
    (quality.score_histogram, quality.SCORE_HISTOGRAM_SQL),
    (quality.label_table, quality.LABEL_TABLE_SQL),
]


def _duck(data_dir, sql):
    con = duckdb.connect()
    for name in ("person_records", "pair_scores"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name + '.parquet')}')")
    return con.execute(sql).df()


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            col = out[c]
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = col.astype("datetime64[us]").astype("int64")
        elif pd.api.types.is_float_dtype(out[c]):
            out[c] = out[c].round(9)
        else:
            out[c] = out[c].astype(object).where(out[c].notna(), None).astype(str)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tiny_dir, job, sql):
    got = job(spark, tiny_dir).toPandas()
    want = _duck(tiny_dir, sql)
    assert list(got.columns) == list(want.columns)
    pd.testing.assert_frame_equal(_normal(got), _normal(want), check_dtype=False)
