"""Plain text logs: exact line numbers even when files are split into blocks, and the jobs run on them.

The log lines are made up for the test.
"""

from __future__ import annotations

from impactlog.plans import jobs, pipelines
from impactlog.sources.tables import LogTables
from impactlog.sources.text_logs import read_text_logs


def test_text_logs_number_lines_exactly(spark, tmp_path):
    d = tmp_path / "logs"
    d.mkdir()
    (d / "a.log").write_text("tag p1 p2 time\n" + "".join(f"e 1 2 {i}\n" for i in range(1, 3001)))
    (d / "b.log").write_text("tag p1 p2 time\n" + "".join(f"e 3 4 {i}\n" for i in range(3001, 12001)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        logs = LogTables.from_text(spark, str(d))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    rows = pipelines.ingest_collision_logs(spark, logs).select("seq", "line_no", "time").collect()
    assert len(rows) == 12000
    assert all(r.seq == r.time for r in rows)
    assert sorted(r.line_no for r in rows if r.time <= 3000) == list(range(2, 3002))


def test_numbering_leaves_lines_where_they_are_read(spark, tmp_path):
    (tmp_path / "a.log").write_text("h\ne 1 2 1\n\ne 1 2 3")
    (tmp_path / "b.log").write_text("h\n")
    lines = read_text_logs(spark, str(tmp_path))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    # Only the few rows that describe blocks are sorted and numbered.
    assert "row_number" not in plan
    found = sorted((r.path[-5:], r.line_no, r.line) for r in lines.collect())
    assert found == [("a.log", 1, "h"), ("a.log", 2, "e 1 2 1"), ("a.log", 3, ""), ("a.log", 4, "e 1 2 3"), ("b.log", 1, "h")]


def test_report_gaps_and_csv_from_text_logs(spark, tmp_path):
    d = tmp_path / "logs"
    d.mkdir()
    (d / "x.log").write_text("h\ne 1 2 0.5\ne 1 2 1.0\ne 2 1 3.0\n\n")
    (d / "y.log").write_text("h\ne 1 2 1.25\n")
    logs = LogTables.from_text(spark, str(d))
    top = pipelines.collision_report(spark, logs, str(tmp_path / "report"))
    assert [(r.p1, r.p2, r.n_events) for r in top.collect()] == [(1, 2, 3), (2, 1, 1)]
    gaps = jobs.smallest_gaps(spark, logs).collect()
    assert [(r.p1, r.p2, r.event_index, r.delta_t) for r in gaps] == [(1, 2, 1, 0.25), (1, 2, 0, 0.5)]
    pipelines.export_events_csv(spark, logs, str(tmp_path / "csv"))
    parts = [p.read_text().splitlines()[1:] for p in sorted((tmp_path / "csv").glob("part-*.csv"))]
    assert [line.split(",")[:4] for part in parts for line in part] == [
        ["0", "1.0", "2.0", "0.5"], ["1", "1.0", "2.0", "1.0"], ["2", "2.0", "1.0", "3.0"],
        ["3", "", "", ""], ["4", "1.0", "2.0", "1.25"],
    ]


def test_text_logs_give_contact_speeds(spark, tmp_path):
    d = tmp_path / "logs"
    d.mkdir()
    # Head-on at closing speed 3, then the same pair separating at speed 1.
    (d / "w.log").write_text(
        "h\n"
        "e 1 2 1 0 0 0 2 0 0 1 3 0 0 -1 0 0 1\n"
        "e 1 2 2 0 0 0 -1 0 0 1 3 0 0 0 0 0 1\n"
    )
    r = jobs.pair_contact_velocity(spark, LogTables.from_text(spark, str(d))).collect()[0]
    assert (r.p1, r.p2, r.n_events, r.n_measured) == (1, 2, 2, 2)
    assert (r.mean_normal_speed, r.max_normal_speed, r.mean_tangential_speed) == (1.0, 3.0, 0.0)
