"""Each analysis against its plain SQL statement, run by DuckDB on the same tables."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from impactlog.plans import incremental, jobs, pipelines
from impactlog.streaming import jobs as streaming
from impactlog.plans.reference_sql import BY_NAME

from row_bags import same_rows

JOBS = {
    **{n: getattr(jobs, n) for n in BY_NAME if hasattr(jobs, n)},
    "particle_hits": jobs.particle_hits_table,
    "collision_report": pipelines.collision_report,
    "ingest_collision_logs": pipelines.ingest_collision_logs,
    "export_events_csv": pipelines.export_events_csv,
    **{n: getattr(streaming, n) for n in BY_NAME if n.startswith("streaming_")},
    "incremental_event_load": incremental.incremental_event_load,
    "incremental_pair_gaps": incremental.incremental_pair_gaps,
}
# Statements sorted on purpose: their row order is part of the answer.
ORDERED = {"sorted_mean_intervals"}
DATASETS = ["sf0.01", "odd"]


def _duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("log_files", "log_lines", "pair_watch"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    rows = res.fetchall()
    fixed = []
    for r in rows:
        fixed.append(tuple(int(v.timestamp() * 1_000_000) if hasattr(v, "timestamp") else v for v in r))
    return cols, fixed


def _spark_rows(df):
    sel = [
        F.unix_micros(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (TimestampType, TimestampNTZType))
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.columns, [tuple(r) for r in df.select(*sel).collect()]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, data_root, dataset, name):
    data_dir = str(data_root / dataset)
    got_cols, got = _spark_rows(JOBS[name](spark, data_dir))
    want_cols, want = _duck(data_dir, BY_NAME[name])
    assert got_cols == want_cols
    assert len(got) == len(want)
    if name in ORDERED:
        assert all(same_rows([a], [b]) for a, b in zip(got, want))
    else:
        assert same_rows(got, want)
