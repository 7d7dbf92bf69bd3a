"""The spread of a disturbance against a plain sweep through all events in order of time."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from impactlog.operators import spread
from impactlog.plans import jobs
from impactlog.plans.inputs import valid
from impactlog.sources.tables import LogTables

EVENTS = "p1 double, p2 double, time double"


def plain_spread(events: list[tuple[float, float, float]], source: float) -> dict:
    """Ids are compared as text, so that nan equals nan."""
    name = str
    reached = {}
    for time, group in groupby(sorted(events, key=lambda e: e[2]), key=lambda e: e[2]):
        pairs = [(name(a), name(b)) for a, b, _ in group]
        if any(name(source) in pair for pair in pairs):
            reached.setdefault(name(source), time)
        for _ in pairs:
            for a, b in pairs:
                if a in reached or b in reached:
                    reached.setdefault(a, time)
                    reached.setdefault(b, time)
    return reached


def found(rows) -> dict:
    return {str(r.particle): r.reached_at for r in rows}


@pytest.mark.parametrize("per_slice", [7, 60, 1 << 20])
@pytest.mark.parametrize("seed", [1, 2])
def test_random_contacts(spark, seed, per_slice):
    rng = random.Random(seed)
    ids = [*map(float, range(40)), float("nan")]
    # Few distinct times, so that chains within one time are common.
    events = [(rng.choice(ids), rng.choice(ids), rng.randrange(60) / 4) for _ in range(130)]
    table = spark.createDataFrame(events + events[:20], EVENTS)
    assert found(spread.disturbance_spread(table, 2.0, per_slice).collect()) == plain_spread(events, 2.0)


def test_long_chain_needs_few_passes(spark, monkeypatch):
    passes = []
    write = spread.materialise
    monkeypatch.setattr(spread, "materialise", lambda table, name: passes.append(name) or write(table, name))
    chain = [(float(i), float(i + 1), i / 10) for i in range(2, 3000)]
    table = spark.createDataFrame(chain, EVENTS)
    reached = found(spread.disturbance_spread(table, 2.0, 1000).collect())
    assert len(reached) == 2999 and reached["3000.0"] == 299.9
    assert passes.count("newly-reached") <= 5


def test_slices_run_a_few_times_each(spark, monkeypatch):
    rng = random.Random(6)
    # The source meets others all the time, so that every slice has news from the start.
    events = [(2.0 if n % 10 == 0 else float(rng.randrange(600)), float(rng.randrange(600)), float(n)) for n in range(1200)]
    runs = spark.sparkContext.accumulator(0)
    go_through = spread._go_through

    def counted(contacts, known):
        runs.add(1)
        return go_through(contacts, known)

    monkeypatch.setattr(spread, "_go_through", counted)
    monkeypatch.setattr(spread, "SLICES_PER_PASS", 2, raising=False)
    table = spark.createDataFrame(events, EVENTS)
    assert found(spread.disturbance_spread(table, 2.0, 60).collect()) == plain_spread(events, 2.0)
    assert runs.value <= 2 * 21


def test_source_without_events_reaches_nothing(spark):
    table = spark.createDataFrame([(1.0, 3.0, 0.0)], EVENTS)
    assert spread.disturbance_spread(table, 2.0).count() == 0
    alone = spark.createDataFrame([(2.0, 2.0, 4.0), (2.0, 2.0, 3.0)], EVENTS)
    assert found(spread.disturbance_spread(alone, 2.0).collect()) == {"2.0": 3.0}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_landed_logs(spark, data_root, dataset):
    folder = str(data_root / dataset)
    events = valid(LogTables.load(spark, folder)).select("p1", "p2", "time").collect()
    assert found(jobs.disturbance_spread(spark, folder).collect()) == plain_spread([tuple(e) for e in events], 2.0)
