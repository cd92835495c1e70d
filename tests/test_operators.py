"""Distributed operators against brute-force versions on small invented rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from deskpulse.operators.asof import scan_extreme
from deskpulse.operators.graph import connected_components
from deskpulse.operators.numbering import number_in_order


def _random_points(seed, n=400):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 6)  # key 1 is hot
        ts = base + dt.timedelta(minutes=rnd.choice([0, 0, rnd.randint(0, 3000)]))
        val = rnd.randint(0, 50) if rnd.random() < 0.3 else None
        rows.append((i, key if rnd.random() > 0.02 else None, ts if rnd.random() > 0.02 else None, val))
    return rows


def _brute(rows, forward, inclusive):
    out = {}
    for i, k, ts, _ in rows:
        if k is None or ts is None:
            out[i] = None
            continue
        cands = []
        for j, k2, ts2, v2 in rows:
            if k2 != k or ts2 is None or v2 is None:
                continue
            if forward:
                ok = (ts2, j) >= (ts, i) if not inclusive else ts2 >= ts
                ok = ok and (inclusive or (ts2, j) > (ts, i))
            else:
                ok = ts2 <= ts if inclusive else (ts2, j) < (ts, i)
            if ok:
                cands.append(v2)
        out[i] = (min(cands) if forward else max(cands)) if cands else None
    return out


def test_scan_extreme_matches_brute_force(spark):
    for seed in (1, 2):
        rows = _random_points(seed)
        df = spark.createDataFrame(rows, "id long, k long, ts timestamp_ntz, v long")
        for forward in (True, False):
            for inclusive in (True, False):
                order = ["ts"] if inclusive else ["ts", "id"]
                got = scan_extreme(df, ["k"], order, "v", "out", "forward" if forward else "backward",
                                   inclusive, bucket_seconds=3600)
                got = {r["id"]: r["out"] for r in got.collect()}
                assert got == _brute(rows, forward, inclusive), (seed, forward, inclusive)


def test_scan_extreme_does_not_depend_on_bucket_width(spark):
    rows = _random_points(3)
    df = spark.createDataFrame(rows, "id long, k long, ts timestamp_ntz, v long")
    results = []
    for width in (60, 3600, 86400 * 30):
        out = scan_extreme(df, ["k"], ["ts"], "v", "out", "forward", True, bucket_seconds=width)
        results.append(sorted((r["id"], r["out"]) for r in out.collect()))
    assert results[0] == results[1] == results[2]


def test_number_in_order_matches_sorting(spark):
    rnd = random.Random(5)
    rows = [(g, pos) for g in ("a", "b", "c") for pos in rnd.sample(range(100000), 700)]
    df = spark.createDataFrame(rows, "g string, pos long").repartition(7)
    got = number_in_order(df, "g", "pos", "n").collect()
    expect = {}
    for g in ("a", "b", "c"):
        for n, pos in enumerate(sorted(p for gg, p in rows if gg == g), start=1):
            expect[(g, pos)] = n
    assert {(r["g"], r["pos"]): r["n"] for r in got} == expect


def test_connected_components_match_union_find(spark):
    rnd = random.Random(9)
    edges = [(rnd.randint(1, 60), rnd.randint(1, 60)) for _ in range(45)] + [(100, 101), (101, 102), (102, 103)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["vertex"]: r["component"] for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    verts = {v for e in edges for v in e}
    comp = {}
    for v in verts:
        comp.setdefault(find(v), []).append(v)
    expect = {v: min(members) for members in comp.values() for v in members}
    assert got == expect


def test_exact_median_matches_sorting(spark):
    from deskpulse.plans.kpis import exact_median

    rnd = random.Random(11)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 7), ("d", 40)):
        for i in range(n):
            rows.append((g, len(rows), rnd.choice([None, rnd.randint(-5, 5)])))
    df = spark.createDataFrame(rows, "g string, id long, v long").repartition(5)
    got = {r["g"]: r["median"] for r in exact_median(df, "g", "v", "id").collect()}
    expect = {}
    for g in "abcd":
        vals = sorted(v for gg, _, v in rows if gg == g and v is not None)
        if vals:
            p = (len(vals) - 1) / 2
            lo, hi = vals[int(p)], vals[min(int(p) + 1, len(vals) - 1)]
            expect[g] = lo + (hi - lo) * (p - int(p))
    assert got == expect
