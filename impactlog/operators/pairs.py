"""Per-pair aggregates over valid events.  Pairs are ordered: (1, 2) and (2, 1) differ.

All of these are partial (map-side combined) aggregates on the pair, so a pair
holding a large share of the events costs no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlog.operators.events import PAIR


def pair_summary(valid: DataFrame) -> DataFrame:
    """(p1, p2, n_events, span): events per pair and latest minus earliest time."""
    return valid.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_events"),
        (F.max("time") - F.min("time")).alias("span"),
    )


def pair_counts(valid: DataFrame) -> DataFrame:
    """(p1, p2, n_events), repeated lines included."""
    return valid.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n_events"))


def pair_span(valid: DataFrame) -> DataFrame:
    """(p1, p2, span): 0 for a pair with one distinct time."""
    return valid.groupBy(*PAIR).agg((F.max("time") - F.min("time")).alias("span"))


def pair_first_event(valid: DataFrame) -> DataFrame:
    """(p1, p2, time): each pair's earliest time."""
    return valid.groupBy(*PAIR).agg(F.min("time").alias("time"))


def pair_last_event(valid: DataFrame) -> DataFrame:
    """(p1, p2, time): each pair's latest time."""
    return valid.groupBy(*PAIR).agg(F.max("time").alias("time"))


def _trim_end(valid: DataFrame, which: str) -> DataFrame:
    edge = (F.min if which == "first" else F.max)("time").alias("_edge")
    ends = valid.groupBy(*PAIR).agg(edge)
    keep = F.col("time") > F.col("_edge") if which == "first" else F.col("time") < F.col("_edge")
    # Equi-join on the pair; adaptive execution splits the hot pair's partition.
    return valid.join(ends, PAIR, "inner").where(keep).select(
        "path", "line_no", "p1", "p2", "time"
    )


def events_after_first(valid: DataFrame) -> DataFrame:
    """Valid events later than their pair's earliest time; every tie at that time is removed."""
    return _trim_end(valid, "first")


def events_before_last(valid: DataFrame) -> DataFrame:
    """Valid events earlier than their pair's latest time; every tie at that time is removed."""
    return _trim_end(valid, "last")


def filter_pair(events: DataFrame, p1: float, p2: float) -> DataFrame:
    """Events of one ordered pair, compared as numbers; the reversed pair does not match."""
    return events.where((F.col("p1") == F.lit(float(p1))) & (F.col("p2") == F.lit(float(p2))))


def top_pairs(valid: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest pairs with their spans; ties by p1, p2 (a top-k, planned as TakeOrderedAndProject)."""
    return pair_summary(valid).orderBy(F.desc("n_events"), "p1", "p2").limit(k)


def pair_reversals(valid: DataFrame) -> DataFrame:
    """Unordered pairs seen in both orders: (p_low, p_high, n_forward, n_backward).

    One aggregate keyed on (least, greatest); no self-join.
    """
    lo, hi = F.least("p1", "p2"), F.greatest("p1", "p2")
    return (
        valid.where(F.col("p1") != F.col("p2"))
        .groupBy(lo.alias("p_low"), hi.alias("p_high"))
        .agg(
            F.count(F.when(F.col("p1") < F.col("p2"), 1)).alias("n_forward"),
            F.count(F.when(F.col("p1") > F.col("p2"), 1)).alias("n_backward"),
        )
        .where((F.col("n_forward") > 0) & (F.col("n_backward") > 0))
    )


def self_pair_events(valid: DataFrame) -> DataFrame:
    """Particles recorded colliding with themselves: (particle, n_events, first_time, last_time)."""
    return (
        valid.where(F.col("p1") == F.col("p2"))
        .groupBy(F.col("p1").alias("particle"))
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def pair_event_rate(valid: DataFrame) -> DataFrame:
    """(p1, p2, n_events, span, rate): events per unit time over pairs with a positive span."""
    return (
        pair_summary(valid)
        .where((F.col("n_events") >= 2) & (F.col("span") > 0))
        .withColumn("rate", (F.col("n_events") - 1) / F.col("span"))
    )
