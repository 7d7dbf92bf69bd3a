"""Cores, triangles and distinct particles per range of steps against plain Python versions."""

from __future__ import annotations

import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from impactlog.operators import graph
from impactlog.plans import jobs
from impactlog.plans.inputs import valid
from impactlog.sources.tables import LogTables


def partners(events) -> dict:
    met = {}
    for p1, p2, time in events:
        # Ids are compared as text, so that nan equals nan.
        a, b = str(p1), str(p2)
        met.setdefault(a, {}), met.setdefault(b, {})
        if a != b:
            met[a][b] = met[b][a] = min(time, met[a].get(b, math.inf))
    return met


def plain_cores(events) -> dict:
    left, cores, k = {a: set(others) for a, others in partners(events).items()}, {}, 0
    while left:
        a = min(left, key=lambda p: len(left[p]))
        k = cores[a] = max(k, len(left[a]))
        for b in left.pop(a):
            left[b].discard(a)
    return cores


def plain_triangles(events) -> set:
    met = partners(events)
    order = lambda a: (a == "nan", float(a))
    found = set()
    for a in met:
        for b, c in combinations(sorted(met[a], key=order), 2):
            if order(a) < order(b) and c in met[b]:
                found.add((a, b, c, max(met[a][b], met[a][c], met[b][c])))
    return found


def check(table):
    events = [tuple(e) for e in table.select("p1", "p2", "time").collect()]
    assert {str(r.particle): r.core for r in graph.collision_cores(table).collect()} == plain_cores(events)
    found = [(str(r.low), str(r.mid), str(r.high), r.closed_at) for r in graph.collision_triangles(table).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_triangles(events)


def test_made_up_networks(spark):
    rng = random.Random(5)
    ids = [*map(float, range(30)), float("nan")]
    events = [(rng.choice(ids), rng.choice(ids[: 6 if rng.random() < 0.5 else 31]), rng.random()) for _ in range(200)]
    check(spark.createDataFrame([*events, (99.0, 99.0, 0.5)], "p1 double, p2 double, time double"))
    assert graph.collision_triangles(spark.createDataFrame([(1.0, 1.0, 0.0)], "p1 double, p2 double, time double")).count() == 0


def test_cores_follow_only_links_of_lowered_particles(spark, monkeypatch):
    # Made-up network: twenty particles that all met each other, and a short chain that needs several rounds.
    met = [*combinations(range(20), 2), *((n, n + 1) for n in range(100, 110))]
    told, write = [], graph.materialise

    def noted(table, name):
        written = write(table, name)
        if name == "news":
            told.append(written.count())
        return written

    monkeypatch.setattr(graph, "materialise", noted)
    events = spark.createDataFrame([(float(a), float(b), 0.0) for a, b in met], "p1 double, p2 double, time double")
    found = {r.particle: r.core for r in graph.collision_cores(events).collect()}
    assert found == {float(n): 19 if n < 20 else 1 for pair in met for n in pair}
    # All particles hear of their partners once, later only those next to a lowered one.
    assert told[0] == 31 and len(told) > 3 and max(told[1:]) <= 4


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_landed_logs(spark, data_root, dataset):
    check(valid(LogTables.load(spark, str(data_root / dataset))))


def test_distinct_particles_of_every_range(spark, data_root):
    folder = str(data_root / "sf0.01")
    events = valid(LogTables.load(spark, folder)).collect()
    width = max(e.time for e in events) / 100
    steps = [set() for _ in range(101)]
    for e in events:
        steps[max(0, min(100, math.ceil(e.time / width)))] |= {str(e.p1), str(e.p2)}
    found = jobs.distinct_particles_by_range(spark, folder).collect()
    assert len(found) == 101 * 102 // 2
    for r in found:
        exact = len(set().union(*steps[r.from_step : r.to_step + 1]))
        assert abs(r.n_particles - exact) <= 0.02 * exact


def plain_clusters(links: list[tuple]) -> dict:
    """(step, node): smallest node that it is linked to in that step."""
    least = {(s, x): x for s, a, b in links for x in (a, b)}
    while True:
        lower = dict(least)
        for s, a, b in links:
            lower[s, a] = lower[s, b] = min(lower[s, a], lower[s, b])
        if lower == least:
            return least
        least = lower


@pytest.mark.parametrize("per_task", [10, 1 << 21])
def test_clusters_of_small_steps_need_no_rounds(spark, monkeypatch, per_task):
    rng = random.Random(8)
    links = [(s, float(rng.randrange(40)), float(rng.randrange(40))) for s in range(30) for _ in range(rng.choice([1, 5, 25]))]
    rounds, stars = [], graph._stars
    monkeypatch.setattr(graph, "_stars", lambda *x: rounds.append(1) or stars(*x))
    monkeypatch.setattr(graph, "LINKS_PER_TASK", per_task)
    # Many small batches, so that steps are spread over several tasks where few links fit one.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        edges = spark.createDataFrame(links, "step long, a double, b double")
        nodes = edges.select("step", F.explode(F.array("a", "b")).alias("node"))
        found = {(r.step, r.node): r.component for r in graph.connected_components(edges, nodes, ["step"]).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == plain_clusters(links)
    assert len(rounds) == (per_task == 10)
