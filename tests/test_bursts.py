"""Near contacts and streamed episodes against plain versions.  All events and log lines are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from impactlog.plans import jobs
from impactlog.streaming import jobs as streaming
from impactlog.streaming.episodes import episode_parts


def _near(a, b) -> bool:
    middle = lambda e: [(e[5 + i] + e[8 + i]) / 2 for i in range(3)]
    same = {str(a[2]), str(a[3])} == {str(b[2]), str(b[3])}
    return not same and abs(a[4] - b[4]) <= 1 and math.dist(middle(a), middle(b)) <= 5


def test_streamed_episodes_follow_late_lines(spark, tmp_path):
    rng = random.Random(3)
    wide = lambda t, r: f"e {rng.choice('12')} 7 {t} 0 0 0 0 0 0 {r} 1 0 0 0 0 0 0.5"
    lines = [(f, n, wide(rng.randrange(400) / 10, rng.choice([0.4, 0.6, "nan"]))) for f in (1, 2, 3) for n in range(1, 60)]
    rng.shuffle(lines)
    folder = tmp_path / "landing"
    manifest = [(1, "p", 1), (2, "p", 2), (3, "q", 1)]
    files = spark.createDataFrame(manifest, "file_id long, path string, day int")
    files.select("file_id", "path", F.timestamp_seconds("day").alias("opened_at")).write.parquet(f"{folder}/log_files.parquet")
    schema, state = "file_id long, line_no long, line string", {"out": str(tmp_path / "out"), "checkpoint": str(tmp_path / "state")}
    land = lambda rows, name: spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    land(lines[:60], "log_lines")
    early = streaming.streaming_contact_episodes(spark, str(folder), **state).collect()
    # The stream resumes; some lines are delivered again.
    land(lines[50:], "log_lines_2")
    late = streaming.streaming_contact_episodes(spark, str(folder), **state)
    (tmp_path / "whole").mkdir()
    for name in ("log_files", "pair_watch"):
        files = spark.read.parquet(f"{folder}/log_files.parquet")
        files.write.parquet(f"{tmp_path}/whole/{name}.parquet")
    spark.createDataFrame(lines, schema).write.parquet(f"{tmp_path}/whole/log_lines.parquet")
    want = jobs.contact_episodes(spark, str(tmp_path / "whole"))
    assert sorted(late.select(want.columns).collect()) == sorted(want.collect())
    assert early and len(early) != want.count()


def test_streamed_episodes_need_no_python_per_pair(spark):
    quiet, far = 0.3, 3e15
    times = [0.0, 0.1, 0.15, 0.3, 0.6, 0.90000001, -0.1, -0.15, far, far + 0.5, far + 1]
    events = spark.createDataFrame([(1, t, 1) for t in times], "pair int, time double, overlapping int")
    parts = episode_parts(events, ["pair"], quiet)
    assert "Python" not in parts._jdf.queryExecution().toString() and "Pandas" not in parts._jdf.queryExecution().toString()
    found = parts.collect()
    assert sum(r.n_events for r in found) == sum(r.n_overlapping for r in found) == len(times)
    # No pause within a part is too long for one episode, and parts do not overlap.
    assert all(r.end_time - r.start_time <= quiet for r in found)
    ordered = sorted(found, key=lambda r: r.start_time)
    assert all(x.end_time < y.start_time for x, y in zip(ordered, ordered[1:]))
