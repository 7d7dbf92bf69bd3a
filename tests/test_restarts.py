"""Loads and streams that stop, resume and see redeliveries.  All log lines are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from impactlog.operators.graph import connected_components
from impactlog.functions.parse import to_number
from impactlog.plans import incremental, jobs
from impactlog.sources.tables import LogTables
from impactlog.streaming import jobs as streaming

FIRST = {
    1: ("p", 0, ["h", "e 1 2 1", "e 1 2 2", "e 1 2 4"]),
    2: ("q", 0, ["h", "e 3 4 5", "e 3 4 9"]),
}
REDELIVERED = {**FIRST, 3: ("p", 1, ["h", "e 1 2 1", "e 5 6 3", "e 5 6 7"])}


def _write(spark, folder, files) -> str:
    """Tables with one delivery per entry ``file_id: (path, opened day, lines)``; odd ids never landed."""
    manifest = [(i, path, f"2024-01-0{day + 1} 00:00:00", None if i % 2 else f"2024-01-0{i} 00:00:00") for i, (path, day, _) in files.items()]
    logs = spark.createDataFrame(manifest, "file_id long, path string, opened text, landed text".replace("text", "string"))
    logs = logs.select(
        "file_id", "path", F.lit(0).alias("rank"), F.lit(0).alias("segment"), F.lit("narrow").alias("layout"),
        F.col("opened").cast("timestamp").alias("opened_at"), F.col("landed").cast("timestamp").alias("landed_at"),
        F.lit(4).cast("long").alias("n_lines"), F.lit("sim").alias("producer"),
    )
    lines = [(i, n, line) for i, (_, _, rows) in files.items() for n, line in enumerate(rows, 1)]
    folder.mkdir()
    logs.write.parquet(f"{folder}/log_files.parquet")
    spark.createDataFrame(lines, "file_id long, line_no long, line string").write.parquet(f"{folder}/log_lines.parquet")
    spark.range(0).write.parquet(f"{folder}/pair_watch.parquet")
    return str(folder)


def _rows(table) -> list[tuple]:
    return sorted(tuple(r) for r in table.collect())


def test_loads_resume_and_follow_redeliveries(spark, tmp_path):
    first, second = _write(spark, tmp_path / "a", FIRST), _write(spark, tmp_path / "b", REDELIVERED)
    store = str(tmp_path / "store")
    # A write that was stopped: its folder is there, but no log names it.
    spark.range(3).write.parquet(f"{store}/lines/parts/left-over")
    tables = LogTables.load(spark, first)
    incremental.merge_deliveries(spark, store, tables.log_files, tables.log_lines)
    # The load stops here, before the gaps are refreshed; the next run makes up for it.
    assert _rows(incremental.incremental_pair_gaps(spark, first, store)) == [(1, 2, 0, 1), (1, 2, 1, 2), (3, 4, 0, 4)]
    again = _rows(incremental.incremental_pair_gaps(spark, second, store))
    assert again == [(3, 4, 0, 4), (5, 6, 0, 4)] == _rows(incremental.incremental_pair_gaps(spark, second, store))
    assert again == _rows(jobs.all_pair_gaps(spark, second).select("p1", "p2", "event_index", "delta_t"))
    events = incremental.incremental_event_load(spark, second, store)
    assert {(r.path, r.file_id) for r in events.collect()} == {("p", 3), ("q", 2)} and events.count() == 5


def test_lines_that_land_after_a_merge_are_not_lost(spark, tmp_path):
    half = {1: ("p", 0, ["h", "e 1 2 1"]), 2: ("q", 0, ["h"])}
    store, whole = str(tmp_path / "store"), _write(spark, tmp_path / "b", FIRST)
    assert _rows(incremental.incremental_pair_gaps(spark, _write(spark, tmp_path / "a", half), store)) == []
    # The same deliveries, of which more lines have landed by now.
    assert _rows(incremental.incremental_pair_gaps(spark, whole, store)) == [(1, 2, 0, 1), (1, 2, 1, 2), (3, 4, 0, 4)]
    events = _rows(incremental.incremental_event_load(spark, whole, store))
    assert len(events) == 5 and str(events) == str(_rows(incremental.incremental_event_load(spark, whole)))


def test_streams_retract_superseded_deliveries(spark, tmp_path):
    import shutil

    landing, checkpoint = tmp_path / "landing", str(tmp_path / "checkpoint")
    _write(spark, landing, FIRST)
    later = _write(spark, tmp_path / "later", REDELIVERED)
    run = lambda folder: _rows(streaming.streaming_pair_counts(spark, folder, str(tmp_path / "out"), checkpoint))
    assert run(str(landing)) == [(1, 2, 3, 1, 4), (3, 4, 2, 5, 9)]
    # The redelivery lands in the same folder, with a manifest that names it.
    new = spark.read.parquet(f"{later}/log_lines.parquet").where("file_id = 3")
    new.coalesce(1).write.parquet(str(tmp_path / "new"))
    (part,) = (tmp_path / "new").glob("part-*.parquet")
    shutil.copy(part, landing / "log_lines_2.parquet")
    spark.read.parquet(f"{later}/log_files.parquet").where("file_id = 3").write.mode("append").parquet(f"{landing}/log_files.parquet")
    assert run(str(landing)) == [(1, 2, 1, 1, 1), (3, 4, 2, 5, 9), (5, 6, 2, 3, 7)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_separators_after_a_number_make_it_null(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        tokens = spark.createDataFrame([(f"12{c}",) for c in "\u0085  "] + [("12",)], "t string")
        assert [r[0] for r in tokens.select(to_number(F.col("t"))).collect()] == [None, None, None, 12.0]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_a_long_chain_is_one_component(spark):
    n = 10_000
    chain = spark.range(2, n).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.sql(f"select 1L, {n}L"))
    found = connected_components(chain, spark.range(1, n + 1).withColumnRenamed("id", "node"))
    assert found.select("component", "size").distinct().collect() == [(1, n)]


def test_quarantine_and_events_account_for_every_line(spark, tmp_path):
    folder = _write(spark, tmp_path / "d", {1: ("p", 0, ["h", "e 1 2 1", "e x 2 1", "", "e 1 2 nan"])})
    rejects = jobs.bad_line_quarantine(spark, folder, str(tmp_path / "out"))
    assert _rows(rejects.select("line_no", "reason")) == [(3, "bad_id"), (4, "blank"), (5, "bad_time")]
    assert _rows(spark.read.parquet(f"{tmp_path}/out/events").select("line_no")) == [(2,)]
