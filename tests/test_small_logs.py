"""Hand-made logs with known answers: ties, reversed and self pairs, damaged lines, redeliveries.

All log lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest
from pyspark.sql import Row

from impactlog.plans import jobs

WIDE_LOG = [
    "tag p1 p2 time p1x p1y p1z p1vx p1vy p1vz p1r p2x p2y p2z p2vx p2vy p2vz p2r",
    "e 1 2 0.0 0 0 0 1 2 3 1 1 0 0 4 5 6 1",
    "e 3 4 0.5 0 0 0 1 2 3 1 3 0 0 4 5 6 1",
    "e 1 2 1.0 0 0 0 1 2 3 2 3 4 0 4 5 6 3",
    "e 2 1 1.25 0 0 0 1 2 3 1 1 0 0 4 5 6 1",
    "e 1 2 2.5 7 8 9 1 2 3 2 8 10 11 4 5 6 2",
    "e 3 4 4.0 0 0 0 1 2 3 1 0 0 1 4 5 6 1",
    "e 1 3 4.0 0 0 0 1 2 3 1 0 3 0 4 5 6 1",
    "e 5 5 6.0 0 0 0 1 2 3 1 0 0 0 4 5 6 1",
    "e 1 2 10.0 0 0 0 1 2 3 1 0 0 4 4 5 6 1",
    "e 3 4 8.0 0 0 0 1 2 3 1 2 0 0 4 5 6 1",
]

DAMAGED_LOG = [
    "e 9 9 9",            # a header that looks like an event
    "e 1 2 0.5",
    " 1 2 1.5",           # empty tag
    "e 1  2 2.5",         # doubled space shifts fields
    "e x 2 3.5",          # not a number
    "",                   # blank line
    "e 1.0 2.0 4e0",      # same pair, other spelling
    "e\t1\t2\t5.5",       # tabs do not separate
    "e 1 2",              # truncated
    "e 1 2 nan",          # not a finite time
    "e 1 2 7.5\r",        # trailing CR is trimmed
    "e 1 2 −8.5",    # unicode minus is not a number
]


FILES_SCHEMA = (
    "file_id bigint, path string, rank int, segment int, layout string, opened_at timestamp, "
    "landed_at timestamp, n_lines bigint, producer string"
)
LINES_SCHEMA = "file_id bigint, line_no bigint, line string"
WATCH_SCHEMA = (
    "watch_id bigint, p1_text string, p2_text string, drop_last boolean, requested_at timestamp, "
    "requested_by string, note string"
)


def _rank(path):
    m = re.search(r"rank(\d+)", path)
    return int(m.group(1)) if m else 0


def _land(spark, tmp_path, files):
    """Writes log_files / log_lines / pair_watch tables for ``files``: {file_id: (path, opened_hour, lines)}."""
    t0 = dt.datetime(2026, 1, 1)
    manifest = [
        Row(file_id=fid, path=path, rank=_rank(path), segment=i, layout="wide", opened_at=t0 + dt.timedelta(hours=h),
            landed_at=t0 + dt.timedelta(hours=h + 1), n_lines=len(lines), producer="sim 1")
        for i, (fid, (path, h, lines)) in enumerate(sorted(files.items()))
    ]
    rows = [Row(file_id=fid, line_no=i + 1, line=l) for fid, (_, _, lines) in files.items() for i, l in enumerate(lines)]
    watch = [Row(watch_id=1, p1_text=' "1" ', p2_text="2.0", drop_last=None,
                 requested_at=t0, requested_by="test", note=None)]
    d = str(tmp_path)
    spark.createDataFrame(manifest, FILES_SCHEMA).write.parquet(f"{d}/log_files.parquet")
    spark.createDataFrame(rows, LINES_SCHEMA).write.parquet(f"{d}/log_lines.parquet")
    spark.createDataFrame(watch, WATCH_SCHEMA).write.parquet(f"{d}/pair_watch.parquet")
    return d


@pytest.fixture()
def wide(spark, tmp_path):
    return _land(spark, tmp_path, {10: ("runs/a/rank00000/seg0000.log", 0, WIDE_LOG)})


def test_pair_summary(spark, wide):
    got = {(r.p1, r.p2): (r.n_events, r.span) for r in jobs.pair_summary(spark, wide).collect()}
    assert got == {(1, 2): (4, 10), (3, 4): (3, 7.5), (1, 3): (1, 0), (2, 1): (1, 0), (5, 5): (1, 0)}


def test_overlap_is_strict(spark, wide):
    got = sorted((r.line_no, r.distance, r.is_overlap) for r in jobs.overlap_flags(spark, wide).collect())
    assert [d for _, d, _ in got] == [1, 3, 5, 1, 3, 1, 3, 0, 4, 2]
    assert [n - 1 for n, _, o in got if o] == [1, 4, 5, 6, 8]


def test_pair_gaps_and_drop_last(spark, wide):
    full = sorted(tuple(r) for r in jobs.pair_gaps(spark, wide, 1, 2).collect())
    assert full == [(0, True, 1.0), (1, False, 1.5), (2, True, 7.5)]
    short = sorted(tuple(r) for r in jobs.pair_gaps(spark, wide, 1, 2, drop_last=True).collect())
    assert short == full[:2]


def test_trims_at_pair_ends(spark, wide):
    after = sorted(r.line_no - 1 for r in jobs.events_after_first(spark, wide).collect())
    before = sorted(r.line_no - 1 for r in jobs.events_before_last(spark, wide).collect())
    assert after == [3, 5, 6, 9, 10]
    assert before == [1, 2, 3, 5, 6]


def test_particles(spark, wide):
    counts = sorted(tuple(r) for r in jobs.particle_counts(spark, wide).collect())
    assert counts == [(1, 6), (2, 5), (3, 4), (4, 3), (5, 2)]
    curve = sorted((r.arrival_index, r.particle, r.time) for r in jobs.unique_particle_curve(spark, wide).collect())
    assert curve == [(0, 1, 0), (1, 2, 0), (2, 3, 0.5), (3, 4, 0.5), (4, 5, 6)]
    means = {r.particle: r.mean_interval for r in jobs.particle_mean_interval(spark, wide).collect()}
    assert means == {1: 2, 2: 2.5, 3: 3.75, 4: 3.75}
    sums = sorted(tuple(r) for r in jobs.particle_trimmed_sums(spark, wide).collect())
    assert sums == [(1, 5, 18.75, 8.75), (2, 4, 14.75, 4.75), (3, 2, 12, 4.5), (4, 2, 12, 4.5)]


def test_time_bins(spark, wide):
    got = sorted(tuple(r) for r in jobs.time_histogram(spark, wide, bins=5).collect())
    assert got == [(0, 0, 1), (1, 2, 3), (2, 4, 3), (3, 6, 1), (4, 8, 1), (5, 10, 1)]
    folded = sorted(tuple(r) for r in jobs.phase_histogram(spark, wide, bins=5, period=3, divisor=2).collect())
    assert folded == [(0, 4), (0.5, 4), (1, 2)]


def test_time_bin_cap(spark, tmp_path):
    d = _land(spark, tmp_path, {1: ("p", 0, ["h", "e 1 2 169"])})
    got = jobs.time_histogram(spark, d).collect()
    assert [(r.bin, r.n_events) for r in got] == [(5000, 1)]


def test_ties_use_file_order(spark, tmp_path):
    log = ["tag p1 p2 time", "e 1 2 1", "e 1 2 1", "e 1 2 2", "e 3 4 10", "e 3 4 13", "e 3 4 17"]
    d = _land(spark, tmp_path, {1: ("p", 0, log)})
    got = sorted((r.p1, r.p2, r.event_index, r.delta_t) for r in jobs.all_pair_gaps_view(spark, d).collect())
    assert got == [(1, 2, 0, 0.0), (1, 2, 1, 1.0), (3, 4, 0, 3.0), (3, 4, 1, 4.0)]


def test_damaged_lines(spark, tmp_path):
    d = _land(spark, tmp_path, {1: ("p", 0, DAMAGED_LOG)})
    parsed = {r.line_no: (r.p1, r.p2, r.time) for r in jobs.parse_core_events(spark, d).collect()}
    assert 1 not in parsed
    assert parsed[2] == (1, 2, 0.5) and parsed[3] == (1, 2, 1.5)
    assert parsed[4] == (1, None, 2) and parsed[5] == (None, 2, 3.5)
    assert parsed[6] == (None, None, None) and parsed[7] == (1, 2, 4)
    assert parsed[8] == (None, None, None) and parsed[9] == (1, 2, None)
    assert math.isnan(parsed[10][2]) and parsed[11] == (1, 2, 7.5) and parsed[12] == (1, 2, None)
    summary = [tuple(r) for r in jobs.pair_summary(spark, d).collect()]
    assert summary == [(1, 2, 4, 7.0)]
    reasons = {r.line_no: r.reason for r in jobs.bad_line_quarantine_view(spark, d).collect()}
    assert reasons == {4: "bad_id", 5: "bad_id", 6: "blank", 8: "bad_id", 9: "bad_time", 10: "bad_time", 12: "bad_time"}


def test_redelivery_supersedes(spark, tmp_path):
    old = ["h", "e 1 2 1", "e 1 2 2"]
    new = ["h", "e 1 2 1", "e 1 2 3", "e 5 6 4"]
    d = _land(spark, tmp_path, {1: ("p", 0, old), 2: ("p", 5, new), 3: ("q", 1, ["h", "e 7 8 1"])})
    summary = sorted(tuple(r) for r in jobs.pair_summary(spark, d).collect())
    assert summary == [(1, 2, 2, 2.0), (5, 6, 1, 0.0), (7, 8, 1, 0.0)]
    ch = jobs.redelivery_changes(spark, d).collect()[0]
    assert (ch.first_file_id, ch.last_file_id, ch.first_lines, ch.last_lines) == (1, 2, 3, 4)
    assert (ch.n_added, ch.n_removed, ch.n_changed) == (1, 0, 1)


def test_pair_watch(spark, wide):
    norm = jobs.normalize_pair_watch(spark, wide).collect()[0]
    assert (norm.p1, norm.p2, norm.drop_last, norm.usable, norm.first_watch_id) == (1, 2, False, True, 1)
    summ = jobs.pair_watch_summary(spark, wide).collect()[0]
    assert (summ.n_events, summ.n_gaps, summ.min_delta_t) == (4, 3, 1.0)


def test_numbering_is_dense_in_file_order(spark, tmp_path):
    a = ["h"] + [f"e 1 2 {i}" for i in range(1, 301)]
    b = ["h"] + [f"e 1 2 {i}" for i in range(301, 1201)]
    d = _land(spark, tmp_path, {2: ("b.log", 0, b), 1: ("a.log", 0, a)})
    for rows_per_task in (7, 1 << 20):
        got = [(r.cumulative_events, r.time) for r in jobs.cumulative_event_curve(spark, d, rows_per_task).collect()]
        assert sorted(got) == [(i, float(i)) for i in range(1, 1201)]


def test_contact_speeds(spark, tmp_path):
    log = [
        "h",
        "e 1 2 1 0 0 0 2 0 0 1 3 0 0 -1 0 0 1",   # head-on: closing at 3 along the centre line
        "e 3 4 2 0 0 0 0 5 0 1 0 0 2 0 0 0 1",    # grazing: moving across the centre line
        "e 1 2 3",                                # narrow: no velocities
        "e 1 2 4 0 0 0 inf 0 0 1 1 0 0 0 0 0 1",  # not finite
        "e 5 6 5 1 1 1 1 2 3 1 1 1 1 4 5 6 1",    # same centre
        "e 7 8 6 0 0 0 1 2 3 1 1 0 0 4 5 6 1",    # separating
    ]
    d = _land(spark, tmp_path, {1: ("p", 0, log)})
    got = {r.line_no: (r.normal_speed, r.tangential_speed, r.relative_speed)
           for r in jobs.contact_velocity(spark, d).collect()}
    assert got[2] == (3.0, 0.0, 3.0) and got[3] == (0.0, 5.0, 5.0)
    assert got[4] == got[5] == got[6] == (None, None, None)
    vn, vt, v = got[7]
    assert vn == -3.0 and math.isclose(vt, math.sqrt(18)) and math.isclose(v, math.sqrt(27))
    pairs = {(r.p1, r.p2): tuple(r)[2:] for r in jobs.pair_contact_velocity(spark, d).collect()}
    assert pairs[(1, 2)] == (3, 1, 3.0, 3.0, 0.0)
    assert pairs[(5, 6)] == (1, 0, None, None, None)


def test_events_per_rank_step(spark, tmp_path):
    a = ["h", "e 1 2 1", "e 1 2 2", "e 1 2 10"]
    b = ["h", "e 3 4 2", "e 3 4 9"]
    c = ["h", "e 5 6 10", "e x 6 3"]
    d = _land(spark, tmp_path, {
        1: ("runs/r/rank00000/seg0000.log", 0, a),
        2: ("runs/r/rank00001/seg0000.log", 0, b),
        3: ("runs/r/rank00001/seg0001.log", 0, c),
    })
    got = sorted(tuple(r) for r in jobs.events_per_rank_step(spark, d, steps=2).collect())
    assert got == [(0, 1, 5.0, 2, 1, 2 / 3), (0, 2, 10.0, 1, 1, 1 / 3), (1, 1, 5.0, 1, 1, 1 / 3),
                   (1, 2, 10.0, 2, 2, 2 / 3)]


def test_streams_across_micro_batches(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from impactlog.streaming import jobs as streaming

    d = _land(spark, tmp_path / "base", {1: ("p", 0, ["h"]), 2: ("q", 0, ["h"])})
    # Lines land in three files, one per trigger; row (1, 3) lands twice and counts once.
    chunks = [
        [(1, 1, "h"), (1, 2, "e 1 2 1"), (1, 3, "e 1 2 2"), (2, 1, "h"), (2, 2, "e 3 4 5")],
        [(1, 3, "e 1 2 2"), (1, 4, "e 1 2 7"), (2, 3, "e 1 2 0.5")],
        [(1, 5, "e 3 4 9"), (1, 6, "e x 4 9")],
    ]
    land = tmp_path / "landing"
    land.mkdir()
    spark.read.parquet(f"{d}/log_files.parquet").write.parquet(str(land / "log_files.parquet"))
    schema = pa.schema([("file_id", pa.int64()), ("line_no", pa.int64()), ("line", pa.string())])
    for name, rows in zip(["log_lines.parquet", "log_lines_2.parquet", "log_lines_3.parquet"], chunks):
        cols = list(zip(*rows))
        pq.write_table(pa.table([pa.array(c) for c in cols], schema=schema), land / name)
    got = {(r.p1, r.p2): (r.n_events, r.first_time, r.last_time)
           for r in streaming.streaming_pair_counts(spark, str(land), max_files_per_trigger=1).collect()}
    assert got == {(1, 2): (4, 0.5, 7.0), (3, 4): (2, 5.0, 9.0)}
    bins = {r.bin_start: r.n_events for r in streaming.streaming_time_bins(
        spark, str(land), width=5.0, max_files_per_trigger=1).collect()}
    assert bins == {0.0: 3, 5.0: 3}
    seen = {r.particle: (r.first_time, r.n_hits) for r in streaming.streaming_first_seen(
        spark, str(land), max_files_per_trigger=1).collect()}
    assert seen == {1: (0.5, 4), 2: (0.5, 4), 3: (5.0, 2), 4: (5.0, 2)}
