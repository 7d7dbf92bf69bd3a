"""Contact episodes as streaming state: a pair's events by short stretches of time, to which any later event can be added."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stretch(time: Column, quiet: float) -> Column:
    """Start of the stretch of time that holds ``time``; events in one stretch always belong to one episode."""
    if quiet <= 0:
        return time
    # Half as long as allowed, so that no pause in a stretch exceeds ``quiet`` whatever is rounded.
    width = F.lit(quiet / 2)
    step = time / width
    # Further out, doubles are too coarse for stretches: every time is its own.
    return F.when(F.abs(step) < 2.0**50, F.floor(step).cast("double") * width).otherwise(time)


def episode_parts(events: DataFrame, keys: list[str], quiet: float) -> DataFrame:
    """(keys, stretch, start_time, end_time, n_events, n_overlapping): what happened so far in each stretch of time.

    ``events`` (keys, time, overlapping) has 1 for overlapping spheres and 0 for others, in any order.
    The state of a key grows with the time it is active, not with its events.
    """
    return events.groupBy(*keys, stretch(F.col("time"), quiet).alias("stretch")).agg(
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        F.count("*").alias("n_events"),
        F.sum("overlapping").alias("n_overlapping"),
    )
