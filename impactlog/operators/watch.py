"""Answering the pair-watch requests that users type by hand.

Requests name an ordered pair as free text (stray quotes, white space, a
``.0`` suffix, words).  The requests table is small and fixed in size, so
the set of requested pairs is broadcast to select their events; the gaps of
those pairs come from the skew-safe gap operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from impactlog.functions.parse import parse_id_text
from impactlog.operators.events import PAIR
from impactlog.operators.gaps import gaps
from impactlog.operators.sequence import DEFAULT_ROWS_PER_TASK


def normalize_pair_watch(pair_watch: DataFrame) -> DataFrame:
    """(watch_id, p1, p2, drop_last, usable, first_watch_id): cleaned requests.

    ``first_watch_id`` is the smallest id of a usable request for the same
    pair and ``drop_last``; NULL when the request is not usable.
    """
    clean = pair_watch.select(
        "watch_id",
        parse_id_text("p1_text").alias("p1"),
        parse_id_text("p2_text").alias("p2"),
        F.coalesce(F.col("drop_last"), F.lit(False)).alias("drop_last"),
    ).withColumn("usable", F.col("p1").isNotNull() & F.col("p2").isNotNull())
    w = Window.partitionBy("p1", "p2", "drop_last")
    first = F.when(F.col("usable"), F.min(F.when(F.col("usable"), F.col("watch_id"))).over(w))
    return clean.withColumn("first_watch_id", first)


def _requested_events(valid: DataFrame, requests: DataFrame) -> DataFrame:
    pairs = requests.select(*PAIR).distinct()
    return valid.join(F.broadcast(pairs), PAIR, "left_semi")


def pair_watch_gaps(
    valid: DataFrame, requests: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """(watch_id, p1, p2, event_index, is_overlap, delta_t) for every usable request.

    ``drop_last`` leaves out the pair's final gap; repeated requests repeat rows.
    """
    req = requests.where("usable").select("watch_id", *PAIR, "drop_last")
    g = gaps(_requested_events(valid, req), rows_per_task)
    keep = ~F.col("drop_last") | (F.col("event_index") < F.col("group_size") - 2)
    return (
        g.join(F.broadcast(req), PAIR)
        .where(keep)
        .select("watch_id", *PAIR, "event_index", "is_overlap", "delta_t")
    )


def pair_gap_series_by_request(
    valid: DataFrame, requests: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """(watch_id, series, event_index, delta_t): the gaps of each request as an overlapping and a clear series.

    A gap belongs to the series of its first event and is left out if that event's overlap is unknown.
    """
    known = pair_watch_gaps(valid, requests, rows_per_task).where("is_overlap IS NOT NULL")
    series = F.when(F.col("is_overlap"), "overlapping").otherwise("clear").alias("series")
    return known.select("watch_id", series, "event_index", "delta_t")


def pair_watch_summary(
    valid: DataFrame, requests: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """(watch_id, p1, p2, n_events, n_gaps, min_delta_t) per usable request.

    Pairs that never collide give 0 events and 0 gaps.
    """
    req = requests.where("usable").select("watch_id", *PAIR, "drop_last")
    ev = _requested_events(valid, req)
    if "is_overlap" not in ev.columns:
        ev = ev.withColumn("is_overlap", F.lit(None).cast("boolean"))
    counts = ev.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("_n"))
    g = gaps(ev, rows_per_task)
    mins = g.groupBy(*PAIR).agg(
        F.min("delta_t").alias("_min_all"),
        F.min(F.when(F.col("event_index") < F.col("group_size") - 2, F.col("delta_t"))).alias("_min_trim"),
    )
    n = F.coalesce(F.col("_n"), F.lit(0))
    n_gaps = F.greatest(n - 1, F.lit(0))
    return (
        req.join(counts, PAIR, "left")
        .join(mins, PAIR, "left")
        .select(
            "watch_id",
            *PAIR,
            n.cast("long").alias("n_events"),
            F.when(F.col("drop_last") & (n_gaps > 0), n_gaps - 1).otherwise(n_gaps).cast("long").alias("n_gaps"),
            F.when(F.col("drop_last"), F.col("_min_trim")).otherwise(F.col("_min_all")).alias("min_delta_t"),
        )
    )
