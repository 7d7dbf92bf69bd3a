"""Per-particle statistics over hits: one row per participant of each valid event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlog.operators.ordering import global_index
from impactlog.operators.sequence import DEFAULT_ROWS_PER_TASK, ordered_neighbours


def particle_counts(hits: DataFrame) -> DataFrame:
    """(particle, n_collisions): hits per particle; a self-pair counts twice."""
    return hits.groupBy("particle").agg(F.count(F.lit(1)).alias("n_collisions"))


def count_frequency(counts: DataFrame) -> DataFrame:
    """(n_collisions, n_particles): how many particles collided exactly n times."""
    return counts.groupBy("n_collisions").agg(F.count(F.lit(1)).alias("n_particles"))


def count_histogram(counts: DataFrame, width: int = 30) -> DataFrame:
    """(bucket_start, n_particles) in left-closed buckets [width*k, width*k + width)."""
    start = (F.floor(F.col("n_collisions") / F.lit(width)) * F.lit(width)).cast("long")
    return counts.groupBy(start.alias("bucket_start")).agg(F.count(F.lit(1)).alias("n_particles"))


def top_particles(counts: DataFrame, k: int = 20) -> DataFrame:
    """The k particles with most hits, ties by particle."""
    return counts.orderBy(F.desc("n_collisions"), "particle").limit(k)


def first_seen(hits: DataFrame) -> DataFrame:
    """(particle, time): earliest hit."""
    return hits.groupBy("particle").agg(F.min("time").alias("time"))


def last_seen(hits: DataFrame) -> DataFrame:
    """(particle, time): latest hit."""
    return hits.groupBy("particle").agg(F.max("time").alias("time"))


def distinct_hits(hits: DataFrame) -> DataFrame:
    """Distinct (particle, time): simultaneous and repeated hits collapse."""
    return hits.select("particle", "time").distinct()


def _placed_distinct(hits: DataFrame, rows_per_task: int) -> DataFrame:
    return ordered_neighbours(
        distinct_hits(hits), ["particle"], ["time"], rows_per_task=rows_per_task
    )


def hits_after_first(hits: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Distinct hits of each particle except its first."""
    return _placed_distinct(hits, rows_per_task).where(F.col("seq_index") > 0).select("particle", "time")


def hits_before_last(hits: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Distinct hits of each particle except its last."""
    return _placed_distinct(hits, rows_per_task).where(~F.col("is_last")).select("particle", "time")


def trimmed_sums(hits: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """(particle, n_intervals, sum_after_first, sum_before_last) over distinct hit times, m >= 2."""
    placed = _placed_distinct(hits, rows_per_task)
    return (
        placed.groupBy("particle")
        .agg(
            F.count(F.when(F.col("seq_index") > 0, 1)).alias("n_intervals"),
            F.sum(F.when(F.col("seq_index") > 0, F.col("time"))).alias("sum_after_first"),
            F.sum(F.when(~F.col("is_last"), F.col("time"))).alias("sum_before_last"),
        )
        .where(F.col("n_intervals") >= 1)
    )


def mean_interval(hits: DataFrame) -> DataFrame:
    """(particle, mean_interval) = (last - first) / (m - 1) over m >= 2 distinct hit times."""
    d = distinct_hits(hits).groupBy("particle").agg(
        F.min("time").alias("_lo"), F.max("time").alias("_hi"), F.count(F.lit(1)).alias("_m")
    )
    return d.where(F.col("_m") >= 2).select(
        "particle", ((F.col("_hi") - F.col("_lo")) / (F.col("_m") - 1)).alias("mean_interval")
    )


def sorted_mean_intervals(hits: DataFrame) -> DataFrame:
    """All mean intervals, ascending, without ids."""
    return mean_interval(hits).select("mean_interval").orderBy("mean_interval")


def unique_particle_curve(hits: DataFrame) -> DataFrame:
    """(particle, time, arrival_index): particles in order of first hit, ties by id, from 0."""
    return global_index(first_seen(hits), ["time", "particle"], "arrival_index")


def particle_partners(valid: DataFrame) -> DataFrame:
    """(particle, n_events, n_partners): events a particle is in, and distinct other ids met.

    A self-pair counts once and adds no partner.
    """
    sides = F.when(
        F.col("p1") == F.col("p2"),
        F.array(F.struct(F.col("p1").alias("particle"), F.lit(None).cast("double").alias("other"))),
    ).otherwise(
        F.array(
            F.struct(F.col("p1").alias("particle"), F.col("p2").alias("other")),
            F.struct(F.col("p2").alias("particle"), F.col("p1").alias("other")),
        )
    )
    rows = valid.select(F.explode(sides).alias("s")).select("s.particle", "s.other")
    return rows.groupBy("particle").agg(
        F.count(F.lit(1)).alias("n_events"), F.countDistinct("other").alias("n_partners")
    )
