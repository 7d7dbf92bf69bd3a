"""How events spread over simulated time: equal-width bins anchored at time 0.

Bin widths depend on the latest valid time.  That maximum is a scalar
subquery: Spark evaluates the one-row aggregate once and uses the value in the
main plan, so nothing passes through Python and no join is needed.  Events are
thus read twice, so a written table serves these functions best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impactlog.operators.events import PAIR


def max_time(valid: DataFrame) -> DataFrame:
    """One row: the largest valid time, NULL when there is none."""
    return valid.agg(F.max("time").alias("max_time"))


def bin_width(valid: DataFrame, bins: int) -> Column:
    """The latest valid time divided by ``bins``, as a value for other expressions; NULL without events."""
    return valid.agg((F.max("time") / F.lit(float(bins))).alias("_w")).scalar()


def with_bin(valid: DataFrame, bins: int, name: str = "bin") -> DataFrame:
    """Adds ``name`` = ceil(time / w) capped at ``bins`` and ``_w`` = max_time / bins.

    Bins are right-closed, ((k - 1)w, kw]; time 0 falls in bin 0.  Rows vanish
    when the maximum is not positive.
    """
    width = bin_width(valid, bins)
    b = F.least(F.ceil(F.col("time") / width), F.lit(bins)).cast("long")
    return valid.where(width > 0).withColumn("_w", width).withColumn(name, b)


def time_histogram(valid: DataFrame, bins: int = 5000) -> DataFrame:
    """(bin, bin_end, n_events) over non-empty right-closed bins."""
    return (
        with_bin(valid, bins)
        .groupBy("bin", "_w")
        .agg(F.count(F.lit(1)).alias("n_events"))
        .select("bin", (F.col("bin") * F.col("_w")).alias("bin_end"), "n_events")
    )


def phase_histogram(histogram: DataFrame, period: int = 50, divisor: int = 10) -> DataFrame:
    """Folds the time histogram: phase = ((bin - 1) mod period) / divisor."""
    phase = F.pmod(F.col("bin") - 1, F.lit(period)) / F.lit(float(divisor))
    return histogram.groupBy(phase.alias("phase")).agg(F.sum("n_events").cast("long").alias("n_events"))


def events_per_step(valid: DataFrame, steps: int = 100) -> DataFrame:
    """Per step of 100 equal steps: step_end, events, overlapping events, distinct pairs."""
    return (
        with_bin(valid, steps, "step")
        .groupBy("step", "_w")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count(F.when(F.col("is_overlap"), 1)).alias("n_overlapping"),
            F.countDistinct(*PAIR).alias("n_pairs"),
        )
        .select("step", (F.col("step") * F.col("_w")).alias("step_end"), "n_events", "n_overlapping", "n_pairs")
    )


def overlap_by_time_bin(valid: DataFrame, bins: int = 5000) -> DataFrame:
    """Per non-empty bin: events, events with a known flag, overlapping events."""
    return (
        with_bin(valid, bins)
        .groupBy("bin")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count("is_overlap").alias("n_flagged"),
            F.count(F.when(F.col("is_overlap"), 1)).alias("n_overlapping"),
        )
    )


def cumulative_event_curve(numbered: DataFrame) -> DataFrame:
    """(cumulative_events, time): the file-order number of each event line against its time."""
    return numbered.select(F.col("seq").alias("cumulative_events"), "time")


def events_per_rank_step(valid: DataFrame, deliveries: DataFrame, steps: int = 100) -> DataFrame:
    """Valid events per writer rank and time step, and the rank's share of the step.

    Columns: rank, step, step_end, n_events, n_files, share.  Steps are the 100
    right-closed bins of ``events_per_step``.  Events are first counted per
    (path, step), so the join with the manifest (``deliveries``: path, rank)
    sees at most one row per file and step, not one per event; the per-step
    totals are ``steps`` rows and are broadcast.
    """
    per_file = with_bin(valid, steps, "step").groupBy("path", "step", "_w").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_rank = (
        per_file.join(deliveries.select("path", "rank"), "path")
        .groupBy("rank", "step", "_w")
        .agg(F.sum("n").cast("long").alias("n_events"), F.count(F.lit(1)).alias("n_files"))
    )
    totals = per_rank.groupBy("step").agg(F.sum("n_events").alias("_total"))
    return per_rank.join(F.broadcast(totals), "step").select(
        "rank", "step", (F.col("step") * F.col("_w")).alias("step_end"), "n_events", "n_files",
        (F.col("n_events") / F.col("_total")).alias("share"),
    )
