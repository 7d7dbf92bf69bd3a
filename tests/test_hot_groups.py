"""The split path for hot groups gives the same answers as the whole-group path.

With a tiny ``rows_per_task`` every pair, file and particle with more rows
than that is cut into buckets, so these runs exercise the bucket stitching
that large inputs rely on.
"""

from __future__ import annotations

import functools

import pytest
from pyspark.sql import functions as F

from impactlog.operators.events import EVENT_ORDER, PAIR
from impactlog.operators.sequence import ordered_neighbours, ordered_pieces
from impactlog.plans import jobs
from impactlog.plans.reference_sql import BY_NAME

from row_bags import same_rows
from test_against_sql import _duck, _spark_rows

SPLIT = [
    "pair_timeline", "pair_gaps", "pair_gaps_drop_last", "pair_gap_series", "min_gap_per_pair",
    "pair_gap_stats", "smallest_gaps", "contact_episodes", "stuck_pairs", "out_of_order_events",
    "hits_after_first", "hits_before_last", "particle_trimmed_sums", "pair_watch_gaps",
    "pair_watch_summary", "cumulative_event_curve",
]


@pytest.mark.parametrize("rows_per_task", [3, 40])
@pytest.mark.parametrize("name", SPLIT)
def test_split_groups_match(spark, data_root, name, rows_per_task):
    data_dir = str(data_root / "odd")
    job = functools.partial(getattr(jobs, name), rows_per_task=rows_per_task)
    _, got = _spark_rows(job(spark, data_dir))
    _, want = _duck(data_dir, BY_NAME[name])
    assert same_rows(got, want)


def test_many_events_at_one_time_are_split(spark):
    """A pair with 90 of 100 events at one time: the pieces stay small and the order is kept."""
    times = [0.0] * 5 + [1.0] * 90 + [2.0] * 5
    rows = [(1.0, 2.0, t, "f", i) for i, t in enumerate(times)]
    events = spark.createDataFrame(rows, "p1 double, p2 double, time double, path string, line_no long")
    pieces = ordered_pieces(events, PAIR + EVENT_ORDER, 10).groupBy("_piece").count().collect()
    assert max(r["count"] for r in pieces) <= 10
    placed = ordered_neighbours(events, PAIR, EVENT_ORDER, carry=["line_no"], running=F.lit(1), rows_per_task=10)
    rows = placed.collect()
    assert len(rows) == 100
    for r in rows:
        assert r.seq_index == r.line_no and r.running_sum == r.line_no + 1 and r.group_size == 100
        assert r.prev_line_no == (r.line_no - 1 if r.line_no else None)
        assert r.next_line_no == (r.line_no + 1 if r.line_no < 99 else None)
        assert r.is_last == (r.line_no == 99)
