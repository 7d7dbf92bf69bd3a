"""How often rows are moved between tasks."""

from __future__ import annotations

from impactlog.plans import jobs


def exchanges(table) -> int:
    return table._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_places_are_read_without_moving_events(spark, data_root):
    # Only the manifest is grouped.
    assert exchanges(jobs._placed_events(spark, str(data_root / "sf0.01"))) == 1
