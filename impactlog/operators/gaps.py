"""Gaps between consecutive events of the same ordered pair, and what is built on them.

Within a pair events are ordered by time, ties in file order (path, line_no).
Each event but the pair's last gives one gap: the next event's time minus its
own, with the event's 0-based position and overlap flag.  The ordering is done
by the skew-safe ordered-neighbours operator, so a pair holding a large share
of all events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlog.operators.events import EVENT_ORDER, PAIR
from impactlog.operators.sequence import DEFAULT_ROWS_PER_TASK, ordered_neighbours


def pair_sequence(events: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Valid events with ``event_index``, ``prev_time``, ``next_time``, ``is_last``, ``group_size``."""
    seq = ordered_neighbours(events, PAIR, EVENT_ORDER, carry=["time"], rows_per_task=rows_per_task)
    return seq.withColumnRenamed("seq_index", "event_index")


def pair_timeline(events: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """(event_index, time, is_overlap, path, line_no) of the pairs present in ``events``."""
    needed = events.select(*PAIR, *EVENT_ORDER, "is_overlap")
    return pair_sequence(needed, rows_per_task).select(
        *PAIR, "event_index", "time", "is_overlap", "path", "line_no"
    )


def gaps(events: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """(p1, p2, event_index, is_overlap, delta_t, group_size) for every pair in ``events``.

    ``events`` must be valid events carrying ``is_overlap``.  A pair with n
    events gives n - 1 rows; ``group_size`` is n.
    """
    return (
        pair_sequence(events.select(*PAIR, *EVENT_ORDER, "is_overlap"), rows_per_task)
        .where(F.col("next_time").isNotNull())
        .select(
            *PAIR,
            "event_index",
            "is_overlap",
            (F.col("next_time") - F.col("time")).alias("delta_t"),
            "group_size",
        )
    )


def drop_final_gap(g: DataFrame) -> DataFrame:
    """Leaves out each pair's final gap: n events give n - 2 rows."""
    return g.where(F.col("event_index") < F.col("group_size") - 2)


def all_pair_gaps(events: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """(p1, p2, event_index, is_overlap, delta_t) of every pair."""
    return gaps(events, rows_per_task).drop("group_size")


def split_by_overlap(g: DataFrame) -> DataFrame:
    """Labels gaps 'overlapping' or 'clear' by the earlier event's flag; NULL flags are left out."""
    return g.where(F.col("is_overlap").isNotNull()).select(
        F.when(F.col("is_overlap"), F.lit("overlapping")).otherwise(F.lit("clear")).alias("series"),
        "event_index",
        "delta_t",
    )


def smallest_gaps(g: DataFrame, k: int = 20) -> DataFrame:
    """The k smallest gaps over all pairs, ties by p1, p2, event_index (a distributed top-k)."""
    return g.orderBy("delta_t", *PAIR, "event_index").limit(k).select(
        *PAIR, "event_index", "is_overlap", "delta_t"
    )


def min_gap_per_pair(g: DataFrame) -> DataFrame:
    """(p1, p2, n_gaps, min_delta_t, event_index, is_overlap): the lowest-indexed smallest gap."""
    best = F.min(F.struct("delta_t", "event_index", "is_overlap"))
    return g.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n_gaps"), best.alias("_b")).select(
        *PAIR,
        "n_gaps",
        F.col("_b.delta_t").alias("min_delta_t"),
        F.col("_b.event_index").alias("event_index"),
        F.col("_b.is_overlap").alias("is_overlap"),
    )


def pair_gap_stats(g: DataFrame) -> DataFrame:
    """Per pair: n_gaps, n_zero_gaps, min/max/mean delta_t and gaps starting in overlap."""
    return g.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_gaps"),
        F.count(F.when(F.col("delta_t") == 0, 1)).alias("n_zero_gaps"),
        F.min("delta_t").alias("min_delta_t"),
        F.max("delta_t").alias("max_delta_t"),
        F.avg("delta_t").alias("mean_delta_t"),
        F.count(F.when(F.col("is_overlap"), 1)).alias("n_overlapping"),
    )


def gap_histogram(g: DataFrame) -> DataFrame:
    """Gaps per decade floor(log10(delta_t)); zero gaps form the NULL decade."""
    decade = F.when(F.col("delta_t") > 0, F.floor(F.log10("delta_t"))).cast("long")
    return g.groupBy(decade.alias("decade")).agg(F.count(F.lit(1)).alias("n_gaps"))


def approx_gap_quantiles(g: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per pair: n_gaps and approximate q50, q90, q99 of its gaps.

    ``percentile_approx`` keeps a mergeable summary per pair (partial
    aggregation), with rank error at most n / accuracy, so pairs with fewer
    than ``accuracy`` gaps are exact.
    """
    q = F.percentile_approx("delta_t", [0.5, 0.9, 0.99], accuracy)
    return g.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n_gaps"), q.alias("_q")).select(
        *PAIR, "n_gaps", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99")
    )


def contact_episodes(
    events: DataFrame, quiet: float = 1.0, rows_per_task: int = DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """Episodes of each pair: runs of events with no pause longer than ``quiet``.

    An episode starts at the pair's first event and wherever the time since
    the previous event exceeds ``quiet`` (equal continues).
    """
    starts = F.col("prev_time").isNull() | (F.col("time") - F.col("prev_time") > quiet)
    numbered = ordered_neighbours(
        events.select(*PAIR, *EVENT_ORDER, "is_overlap"), PAIR, EVENT_ORDER,
        carry=["time"], running=starts.cast("int"), rows_per_task=rows_per_task,
    )
    return numbered.groupBy(*PAIR, (F.col("running_sum") - 1).alias("episode_index")).agg(
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("is_overlap"), 1)).alias("n_overlapping"),
    )


def join_episodes(parts: DataFrame, quiet: float = 1.0, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Episodes of each pair from ``parts`` (p1, p2, start_time, end_time, n_events, n_overlapping) of them.

    Parts of one pair must not overlap; those that lie within ``quiet`` of each other become one episode.
    """
    starts = F.col("prev_end_time").isNull() | (F.col("start_time") - F.col("prev_end_time") > quiet)
    numbered = ordered_neighbours(
        parts, PAIR, ["start_time"], carry=["end_time"], running=starts.cast("int"), rows_per_task=rows_per_task
    )
    return numbered.groupBy(*PAIR, (F.col("running_sum") - 1).alias("episode_index")).agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("n_events").alias("n_events"),
        F.sum("n_overlapping").alias("n_overlapping"),
    )


def stuck_pairs(events: DataFrame, min_run: int = 5, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Pairs whose longest run of consecutive overlapping events has at least ``min_run`` events.

    A NULL flag breaks a run.  Runs are numbered by a running count of breaks,
    then measured with a partial aggregate; the earliest longest run is kept.
    """
    numbered = ordered_neighbours(
        events.select(*PAIR, *EVENT_ORDER, "is_overlap"), PAIR, EVENT_ORDER,
        running=F.when(F.col("is_overlap"), 0).otherwise(1), rows_per_task=rows_per_task,
    )
    runs = (
        numbered.where(F.col("is_overlap"))
        .groupBy(*PAIR, F.col("running_sum").alias("_run"))
        .agg(F.count(F.lit(1)).alias("_len"), F.min("time").alias("_start"), F.max("time").alias("_end"))
    )
    best = F.max(F.struct("_len", (-F.col("_run")).alias("_neg_run"), "_start", "_end"))
    return (
        runs.groupBy(*PAIR)
        .agg(best.alias("_b"))
        .where(F.col("_b._len") >= min_run)
        .select(
            *PAIR,
            F.col("_b._len").alias("longest_run"),
            F.col("_b._start").alias("run_start"),
            F.col("_b._end").alias("run_end"),
        )
    )
