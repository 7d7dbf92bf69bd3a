"""Approximate answers with stated error bounds, from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from impactlog.operators.events import PAIR
from impactlog.operators.timeline import with_bin

#: Registers of a stored sketch, as a power of two: 64 kB at most, 0.4 % standard error for any union.
SKETCH_SIZE = 16


def _id(c: str) -> F.Column:
    # Adding 0.0 turns -0.0 into 0.0, so equal ids hash alike.
    return F.col(c) + F.lit(0.0)


def approx_distinct_particles(valid: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row: HyperLogLog++ estimate of distinct ids among p1 and p2."""
    ids = valid.select(F.explode(F.array(_id("p1"), _id("p2"))).alias("particle"))
    return ids.agg(F.approx_count_distinct("particle", rsd).cast("double").alias("n_particles"))


def heavy_pairs(valid: DataFrame, share: float = 0.01) -> DataFrame:
    """(p1, p2, est_events): pairs holding at least ``share`` of all valid events.

    Counts come from a map-side combined aggregate, so they are exact (the
    error bound is met with room to spare); the threshold is a scalar
    subquery over the same events.
    """
    total = valid.agg(F.count(F.lit(1)).alias("_n")).scalar()
    counts = valid.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("est_events"))
    return counts.where(F.col("est_events") >= total * F.lit(share)).select(*PAIR, "est_events")


def approx_distinct_pairs_per_step(valid: DataFrame, steps: int = 100, rsd: float = 0.005) -> DataFrame:
    """(step, n_pairs): HyperLogLog++ estimate of distinct ordered pairs per step."""
    key = F.xxhash64(_id("p1"), _id("p2"))
    return (
        with_bin(valid, steps, "step")
        .groupBy("step")
        .agg(F.approx_count_distinct(key, rsd).cast("double").alias("n_pairs"))
    )


def particle_sketches(valid: DataFrame, steps: int = 100) -> DataFrame:
    """(step, sketch): one HyperLogLog sketch of the colliding particles per time step with an event.

    Steps are those of ``approx_distinct_pairs_per_step``; times of 0 or below are in step 0.  A sketch
    has a bounded size however many events there are.  ``valid`` should be a written table.
    """
    ids = with_bin(valid, steps, "step").select(
        F.greatest("step", F.lit(0)).alias("step"), F.explode(F.array(_id("p1"), _id("p2"))).alias("particle")
    )
    # The sketch takes whole numbers; 64-bit hashes of the ids stand for them.
    return ids.groupBy("step").agg(F.hll_sketch_agg(F.xxhash64("particle"), F.lit(SKETCH_SIZE)).alias("sketch"))


def distinct_particles_by_range(sketches: DataFrame, steps: int = 100) -> DataFrame:
    """(from_step, to_step, n_particles) for every two steps from 0 to ``steps``, both included.

    Answered from the stored sketches alone: from each first step on, they are merged one by one.  A
    range without events has 0.  No rows without sketches.
    """
    step = lambda name: sketches.sparkSession.range(steps + 1).select(F.col("id").alias(name))
    some = sketches.agg(F.count("*")).scalar() > 0
    starts = step("to_step").where(some).withColumn("from_step", F.explode(F.sequence(F.lit(0).cast("long"), "to_step")))
    held = starts.join(sketches.withColumnRenamed("step", "to_step"), "to_step", "left")
    so_far = Window.partitionBy("from_step").orderBy("to_step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = held.withColumn("merged", F.hll_union_agg("sketch").over(so_far))
    number = F.coalesce(F.hll_sketch_estimate("merged").cast("double"), F.lit(0.0))
    return merged.select("from_step", "to_step", number.alias("n_particles"))
