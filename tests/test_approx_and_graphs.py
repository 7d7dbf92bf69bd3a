"""Analyses without a plain SQL statement, checked against brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb
import pytest

from impactlog.plans import jobs
from impactlog.plans.reference_sql import BASE

DATASETS = ["sf0.01", "odd"]


def _duck(data_dir, sql):
    con = duckdb.connect()
    for t in ("log_files", "log_lines", "pair_watch"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _key(x):
    return "nan" if isinstance(x, float) and math.isnan(x) else x


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_distinct_particles(spark, data_root, dataset):
    d = str(data_root / dataset)
    est = jobs.approx_distinct_particles(spark, d).collect()[0]["n_particles"]
    exact = _duck(d, BASE + "SELECT count(DISTINCT particle) FROM hits")[0][0]
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_heavy_pairs(spark, data_root, dataset):
    d = str(data_root / dataset)
    got = {(r.p1, r.p2): r.est_events for r in jobs.approx_heavy_pairs(spark, d).collect()}
    counts = _duck(d, BASE + "SELECT p1, p2, count(*) FROM valid GROUP BY p1, p2")
    n = sum(c for _, _, c in counts)
    for p1, p2, c in counts:
        if c >= 0.01 * n:
            assert (p1, p2) in got and abs(got[(p1, p2)] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert (p1, p2) not in got


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_distinct_pairs_per_step(spark, data_root, dataset):
    d = str(data_root / dataset)
    got = {r.step: r.n_pairs for r in jobs.approx_distinct_pairs_per_step(spark, d).collect()}
    exact = dict(_duck(d, BASE + """
        SELECT least(ceil("time" / w), 100)::BIGINT AS step, count(DISTINCT (p1, p2))
        FROM valid, (SELECT max("time") / 100.0 AS w FROM valid) m WHERE w > 0 GROUP BY 1"""))
    assert set(got) == set(exact)
    for s, n in exact.items():
        assert abs(got[s] - n) <= 0.03 * n


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_gap_quantiles(spark, data_root, dataset):
    d = str(data_root / dataset)
    got = {(r.p1, r.p2): r for r in jobs.approx_gap_quantiles(spark, d).collect()}
    per_pair = defaultdict(list)
    for p1, p2, dt in _duck(d, BASE + "SELECT p1, p2, delta_t FROM gaps"):
        per_pair[(p1, p2)].append(dt)
    assert set(got) == set(per_pair)
    for pair, vals in per_pair.items():
        vals.sort()
        n = len(vals)
        row = got[pair]
        assert row.n_gaps == n
        for q, v in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            target = math.ceil(q * n)
            tol = 0 if n < 100 else 0.01 * n
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def _components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=repr)] = min(ra, rb, key=repr)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    out = {}
    for members in groups.values():
        finite = [m for m in members if not (isinstance(m, float) and math.isnan(m))]
        smallest = min(finite) if finite else members[0]
        for m in members:
            out[_key(m)] = (_key(smallest), len(members))
    return out


@pytest.mark.parametrize("dataset", DATASETS)
def test_collision_components(spark, data_root, dataset):
    d = str(data_root / dataset)
    pairs = _duck(d, BASE + "SELECT DISTINCT p1, p2 FROM valid")
    nodes = {_key(x) for p in pairs for x in p}
    want = _components([(_key(a), _key(b)) for a, b in pairs], nodes)
    got = {_key(r.particle): (_key(r.component), r.size) for r in jobs.collision_components(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_overlap_clusters_by_step(spark, data_root, dataset):
    d = str(data_root / dataset)
    rows = _duck(d, BASE + 'SELECT DISTINCT floor("time" / 5.0)::BIGINT, p1, p2 FROM valid WHERE is_overlap')
    by_step = defaultdict(list)
    for s, a, b in rows:
        by_step[s].append((_key(a), _key(b)))
    want = {}
    for s, edges in by_step.items():
        nodes = {x for e in edges for x in e}
        for n, v in _components(edges, nodes).items():
            want[(s, n)] = v
    got = {(r.step, _key(r.particle)): (_key(r.cluster), r.size) for r in jobs.overlap_clusters_by_step(spark, d).collect()}
    assert got == want
