"""The network of collisions: components, cores and triangles.

Connected components come from alternating large-star and small-star steps.

A large-star step links every node's larger neighbours to its smallest one, a small-star
step links its smaller neighbours and itself to the smallest.  Both keep components
intact and shorten paths, so that even a long chain becomes a star around its smallest
node within a few dozen rounds.  Each round is checkpointed to the shared folder, which
keeps the lineage short and survives lost executors.  The only values that reach the
driver are a count and a checksum of the edges per round; the loop ends when they stay
the same.

Where components are sought in many scopes, such as time steps, most scopes are small.  Their links
are brought together first and each task solves what it holds; only scopes that were spread over several
tasks go through the rounds, with no more links than nodes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlog.session import shared_root
from impactlog.sources.written import materialise, small_side

#: Links that one task looks at together.
LINKS_PER_TASK = 1 << 21


def connected_components(edges: DataFrame, nodes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """(*scope, node, component, size): component is the smallest node id in it.

    ``edges`` has (*scope, a, b); ``nodes`` has (*scope, node).  Components
    never cross scopes (e.g. a time step).
    """
    shared_root(edges.sparkSession)
    scope = list(scope)
    stars = _scoped_stars(edges, scope) if scope else _stars(edges, scope)
    labels = (
        nodes.select(*scope, "node")
        .distinct()
        .join(stars.select(*scope, F.col("a").alias("node"), F.col("b").alias("component")), [*scope, "node"], "left")
        .select(*scope, "node", F.coalesce("component", "node").alias("component"))
    )
    sizes = labels.groupBy(*scope, "component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, [*scope, "component"]).select(*scope, "node", "component", "size")


def smallest_reached(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of the nodes 0 to n - 1 the smallest that it is linked to, directly or not."""
    least = np.arange(n)
    while len(a):
        np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
        while (least[least] != least).any():
            least = least[least]
        a, b = least[a], least[b]
        apart = a != b
        a, b = a[apart], b[apart]
    return least


def _scoped_stars(edges: DataFrame, scope: list[str]) -> DataFrame:
    """As ``_stars``; scopes whose links fit one task are solved there."""
    edges = edges.where("a <> b").select(*scope, "a", "b")
    names = [*edges.columns, "task"]

    def solve(batches: list[pa.RecordBatch], task: int) -> pa.RecordBatch:
        links = pa.Table.from_batches(batches)
        group = np.zeros(len(links), np.int64)
        for c in scope:
            values, code = np.unique(links[c].to_numpy(), return_inverse=True)
            group = np.unique(group * len(values) + code, return_inverse=True)[1]
        ends = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])
        values, code = np.unique(ends, return_inverse=True)
        # Numbered by scope, then by value, so that the smallest number is the smallest node.
        _, row, node = np.unique(np.tile(group, 2) * len(values) + code, return_index=True, return_inverse=True)
        least = smallest_reached(node[: len(links)], node[len(links) :], len(row))
        linked = np.flatnonzero(least != np.arange(len(row)))
        own = links.select(scope).take(pa.array(row[linked] % len(links)))
        columns = [*(own[c].combine_chunks() for c in scope), pa.array(ends[row[linked]]), pa.array(ends[row[least[linked]]])]
        return pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(linked), task))], names)

    def forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= LINKS_PER_TASK:
                yield solve(held, int.from_bytes(os.urandom(7)))
                held, size = [], 0
        if size:
            yield solve(held, int.from_bytes(os.urandom(7)))

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in edges.schema)
    # Splits what is too large for one task and joins what is small.
    found = materialise(edges.hint("rebalance", *scope).mapInArrow(forests, f"{kinds}, task long"), "forests")
    spread = found.groupBy(*scope).agg(F.min("task").alias("first"), F.max("task").alias("last")).where("first < last")
    spread = materialise(spread.select(*scope), "spread-scopes")
    found = found.drop("task")
    if spread.isEmpty():
        return found
    spread = small_side(spread)
    return found.join(spread, scope, "left_anti").unionByName(_stars(found.join(spread, scope), scope))


def _stars(edges: DataFrame, scope: list[str]) -> DataFrame:
    """One edge (*scope, a, b) from every node ``a`` to the smallest node ``b`` of its component."""
    keys = [*scope, "a"]
    smallest = lambda pairs: pairs.groupBy(*keys).agg(F.min("b").alias("least"))
    down = edges.where("a <> b").select(*scope, F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    down, before = down.checkpoint(), None
    while True:
        state = down.agg(F.count("*"), F.bit_xor(F.xxhash64(*keys, "b"))).first()
        if state == before:
            return down
        before = state
        both = down.unionByName(down.select(*scope, F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            both.where("b > a")
            .join(smallest(both), keys)
            .select(*scope, F.col("b").alias("a"), F.least("a", "least").alias("b"))
            .distinct()
        )
        least = smallest(large)
        small = large.join(least, keys).where("b > least").select(*scope, F.col("b").alias("a"), F.col("least").alias("b"))
        down = small.unionByName(least.withColumnRenamed("least", "b")).distinct().checkpoint()


def collision_components(valid: DataFrame) -> DataFrame:
    """(particle, component, size) of the graph with one edge per valid event."""
    edges = valid.select(F.col("p1").alias("a"), F.col("p2").alias("b"))
    nodes = valid.select(F.explode(F.array("p1", "p2")).alias("node"))
    return connected_components(edges, nodes).select(
        F.col("node").alias("particle"), "component", "size"
    )


def overlap_clusters_by_step(valid: DataFrame, width: float = 5.0) -> DataFrame:
    """(step, particle, cluster, size): components of overlapping contacts per time step."""
    ov = valid.where(F.col("is_overlap")).withColumn(
        "step", F.floor(F.col("time") / F.lit(width)).cast("long")
    )
    edges = ov.select("step", F.col("p1").alias("a"), F.col("p2").alias("b"))
    nodes = ov.select("step", F.explode(F.array("p1", "p2")).alias("node"))
    return connected_components(edges, nodes, ["step"]).select(
        "step", F.col("node").alias("particle"), F.col("component").alias("cluster"), "size"
    )


def _meetings(valid: DataFrame) -> DataFrame:
    """(a, b, met_at) for every two different particles that met, a < b, and when they first did."""
    pairs = valid.where("p1 <> p2").select(F.least("p1", "p2").alias("a"), F.greatest("p1", "p2").alias("b"), "time")
    return pairs.groupBy("a", "b").agg(F.min("time").alias("met_at"))


def _lowered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of partners by value, brought up to date, and the value that they still allow.

    ``counts[i]`` is how many partners have value i; its last entry, at ``core``, holds those with more too.
    """
    for batch in batches:
        was, counts, news = batch.column("core").to_numpy(), batch.column("counts"), batch.column("news")
        end = np.cumsum(was + 1)
        begin = end - was - 1
        known = np.zeros(end[-1] if len(end) else 0, np.int64)
        if counts.null_count < len(counts):
            known[:] = counts.flatten().to_numpy()
        row = np.repeat(np.arange(len(was)), news.value_lengths().fill_null(0).to_numpy())
        value, n = (news.flatten().field(i).to_numpy() for i in range(2))
        np.add.at(known, begin[row] + np.minimum(value, was[row]), n)
        row = np.repeat(np.arange(len(was)), was + 1)
        level, total = np.arange(len(known)) - begin[row], np.append(0, np.cumsum(known))
        at_least = total[end[row]] - total[:-1]
        core = np.zeros(len(was), np.int64)
        np.maximum.at(core, row, np.where(at_least >= level, level, 0))
        top = level == core[row]
        known[top] = at_least[top]
        offsets = pa.array(np.append(0, np.cumsum(core + 1)).astype(np.int32))
        lists = pa.ListArray.from_arrays(offsets, pa.array(known[level <= core[row]]))
        yield pa.RecordBatch.from_arrays([batch.column("a"), pa.array(core), lists, pa.array(was)], ["a", "core", "counts", "was"])


def collision_cores(valid: DataFrame) -> DataFrame:
    """(particle, core): the largest k so that the particle is in a set whose members each met k others of it.

    Every particle starts with its number of partners and is lowered, again and again, to the largest
    h for which h partners still have h or more.  That ends at the cores.  Each particle keeps how many
    partners it has of each value, so that a round only follows the links of particles that were
    lowered in the round before; these soon become few.  Particles seen only with themselves have core 0.
    """
    pairs = materialise(valid.select(F.least("p1", "p2").alias("a"), F.greatest("p1", "p2").alias("b")).distinct(), "pairs")
    met = pairs.where("a <> b")
    links = materialise(met.unionByName(met.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    state = materialise(links.groupBy("a").agg(F.count("*").alias("core")), "cores")
    kind = "a double, core long, counts array<long>, was long"
    news = state.select(F.col("a").alias("b"), F.col("core").alias("value"), F.lit(1).alias("n"))
    state = state.withColumn("counts", F.lit(None).cast("array<long>"))
    while True:
        # News are added up by value before they are brought together, so that a busy particle gets few rows.
        told = links.join(small_side(news), "b").groupBy("a", "value").agg(F.sum("n").alias("n")).where("n <> 0")
        told = materialise(told.groupBy("a").agg(F.collect_list(F.struct("value", "n")).alias("news")), "news")
        state = state.select("a", "core", "counts").join(small_side(told), "a", "left")
        state = materialise(state.mapInArrow(_lowered, kind), "cores")
        lowered = state.where("core < was")
        if lowered.isEmpty():
            break
        change = F.array(F.struct(F.col("was").alias("value"), F.lit(-1).alias("n")), F.struct(F.col("core").alias("value"), F.lit(1).alias("n")))
        news = lowered.select(F.col("a").alias("b"), F.inline(change))
    everyone = pairs.select(F.explode(F.array("a", "b")).alias("particle")).distinct()
    found = everyone.join(state.select(F.col("a").alias("particle"), "core"), "particle", "left")
    return found.select("particle", F.coalesce("core", F.lit(0)).cast("long").alias("core"))


def collision_triangles(valid: DataFrame) -> DataFrame:
    """(low, mid, high, closed_at) for every three particles that all met, and when the last two of them did.

    Links point from the particle with fewer partners to the one with more.  Then no particle points to
    more than the square root of twice the number of links, however busy it is, and a triangle is a link whose
    ends both point to the same third particle.
    """
    met = materialise(_meetings(valid), "meetings")
    degree = met.select(F.explode(F.array("a", "b")).alias("particle")).groupBy("particle").count()
    rank = lambda end: degree.select(F.col("particle").alias(end), F.struct("count", "particle").alias(f"rank_{end}"))
    up = F.col("rank_a") < F.col("rank_b")
    links = met.join(rank("a"), "a").join(rank("b"), "b").select(
        F.when(up, F.col("a")).otherwise(F.col("b")).alias("tail"), F.when(up, F.col("b")).otherwise(F.col("a")).alias("head")
    )
    links = materialise(links, "directed-links")
    heads = links.groupBy("tail").agg(F.collect_list("head").alias("heads"))
    third = F.explode(F.array_intersect("heads", "further")).alias("third")
    closed = (
        links.join(heads, "tail")
        .join(heads.select(F.col("tail").alias("head"), F.col("heads").alias("further")), "head")
        .select("tail", "head", third)
        .select(F.sort_array(F.array("tail", "head", "third")).alias("t"))
        .select(F.col("t")[0].alias("low"), F.col("t")[1].alias("mid"), F.col("t")[2].alias("high"))
    )
    side = lambda a, b: met.select(F.col("a").alias(a), F.col("b").alias(b), F.col("met_at").alias(f"{a}_{b}"))
    timed = closed.join(side("low", "mid"), ["low", "mid"]).join(side("low", "high"), ["low", "high"]).join(side("mid", "high"), ["mid", "high"])
    return timed.select("low", "mid", "high", F.greatest("low_mid", "low_high", "mid_high").alias("closed_at"))
