"""How fast something spreads from one particle through contacts in time order.

A carrier passes it on at every contact from the time it carries it, so only paths whose
contacts do not go back in time count.  Following such paths hop by hop would take a pass
over the log per hop.  Here the contacts are cut into slices of time instead:

* Within a slice one task goes through the contacts in order, however many hops that takes,
  starting from what is known to have reached its particles before.
* What a slice finds is handed to the slices in which those particles meet others, and only
  these run again.  The earliest waiting slices go first, a limited number per pass: later ones
  would have to run again for most of what these find.  After each pass at least one more slice is
  final, so the number of passes is at most that of slices, and smaller where news crosses many at once.

The slices, what has been reached and the news of a pass are written to the shared folder.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impactlog.sources.written import materialise, small_side

#: Contacts that one task goes through in order.
CONTACTS_PER_SLICE = 1 << 20

#: Slices that run side by side.
SLICES_PER_PASS = 16

_REACHED = "particle double, reached_at double"


def _go_through(contacts: pa.Table, known: pa.Table) -> pa.Table:
    """Particles that the contacts of one slice reach earlier than known, and when."""
    ids = np.concatenate([contacts["a"].to_numpy(), contacts["b"].to_numpy(), known["particle"].to_numpy()])
    # Numbered, so that ids that are not numbers (NaN) can be compared too.
    particles, code = np.unique(ids, return_inverse=True)
    n = len(contacts)
    before = np.full(len(particles), np.inf)
    before[code[2 * n :]] = known["reached_at"].to_numpy()
    order = np.argsort(contacts["time"].to_numpy(), kind="stable")
    time, a, b = contacts["time"].to_numpy()[order], code[:n][order], code[n : 2 * n][order]
    # Where both sides carry it already, a contact changes nothing.
    open_ = (before[a] > time) | (before[b] > time)
    time, a, b = time[open_], a[open_].tolist(), b[open_].tolist()
    reached = before.tolist()
    starts = np.flatnonzero(np.append(True, np.diff(time) > 0)) if len(time) else []
    for first, end in zip(starts, [*starts[1:], len(time)]):
        now = float(time[first])
        if end - first == 1:
            x, y = a[first], b[first]
            if reached[x] <= now:
                reached[y] = min(reached[y], now)
            elif reached[y] <= now:
                reached[x] = now
            continue
        # At one time it passes along chains in any order.
        met = defaultdict(list)
        for x, y in zip(a[first:end], b[first:end]):
            met[x].append(y)
            met[y].append(x)
        carriers = [p for p in met if reached[p] <= now]
        while carriers:
            for other in met[carriers.pop()]:
                if reached[other] > now:
                    reached[other] = now
                    carriers.append(other)
    reached = np.array(reached)
    new = reached < before
    return pa.table({"particle": particles[new], "reached_at": reached[new]})


def disturbance_spread(valid: DataFrame, source: float = 2.0, contacts_per_slice: int = CONTACTS_PER_SLICE) -> DataFrame:
    """(particle, reached_at) for every particle that ever carries what ``source`` has from its first event on.

    Contacts at one time pass it along in any order, and both ways round.  No rows if the source
    has no valid event.  Repeated and reordered lines change nothing.
    """
    spark = valid.sparkSession
    involved = (F.col("p1") == source) | (F.col("p2") == source)
    start = valid.where(involved).agg(F.min("time")).first()[0]
    if start is None:
        return spark.createDataFrame([], _REACHED)
    pairs = valid.where((F.col("time") >= start) & (F.col("p1") != F.col("p2"))).select(
        "time", F.least("p1", "p2").alias("a"), F.greatest("p1", "p2").alias("b")
    )
    pairs = materialise(pairs.distinct(), "contacts")
    n_slices = pairs.count() // contacts_per_slice + 1
    # All contacts of one time are in one slice.
    contacts = materialise(pairs.repartitionByRange(n_slices, "time").withColumn("slice", F.spark_partition_id()), "contact-slices")
    seen = contacts.select("slice", "time", F.explode(F.array("a", "b")).alias("particle"))
    seen = materialise(seen.groupBy("particle", "slice").agg(F.max("time").alias("last")), "slice-particles")

    reached = spark.createDataFrame([(float(source), float(start))], _REACHED)
    in_time = F.col("reached_at") <= F.col("last")

    def touched(news: DataFrame, among: Column) -> set[int]:
        """Numbers of the slices in which particles with news meet others later."""
        return {r.slice for r in seen.where(among).join(small_side(news), "particle").where(in_time).select("slice").distinct().collect()}

    waiting = touched(reached, F.lit(True))
    while waiting:
        now = sorted(waiting)[:SLICES_PER_PASS]
        waiting -= set(now)
        runs = F.col("slice").isin(now)
        known = seen.where(runs).join(reached, "particle").where(in_time).select("slice", "particle", "reached_at")
        found = (
            contacts.where(runs)
            .groupBy("slice")
            .cogroup(known.groupBy("slice"))
            .applyInArrow(_go_through, _REACHED)
            .groupBy("particle")
            .agg(F.min("reached_at").alias("reached_at"))
        )
        earlier = reached.withColumnRenamed("reached_at", "known_at")
        news = found.join(earlier, "particle", "left").where("known_at IS NULL OR reached_at < known_at")
        news = materialise(news.select("particle", "reached_at"), "newly-reached")
        if news.isEmpty():
            continue
        # News is never older than the slice it comes from, and slices that wait run anyway.
        waiting |= touched(news, (F.col("slice") >= now[0]) & ~F.col("slice").isin(sorted(waiting)))
        both = reached.unionByName(news).groupBy("particle").agg(F.min("reached_at").alias("reached_at"))
        reached = materialise(both, "reached")
    return reached
