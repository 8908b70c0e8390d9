"""Order-dependent and grouping operators against brute force on random input."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlake.operators.components import connected_components
from eventlake.operators.latest import latest_by_key
from eventlake.operators.quantiles import kth_smallest

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 5000),
                          st.sampled_from(["x", "y", None])),
                min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1]))
FAST = settings(max_examples=8, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


@FAST
@given(st.lists(st.tuples(st.sampled_from(["p", "q", None]), st.integers(0, 10**6)),
                min_size=1, max_size=80))
def test_kth_smallest(spark, rows):
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: (r.n, r.lo, r.hi) for r in kth_smallest(
        df, ["g"], "v", {"lo": F.ceil(F.col("n") / 2), "hi": F.expr("(95 * n + 99) div 100")}
    ).collect()}
    by = defaultdict(list)
    for g, v in rows:
        by[g].append(v)
    for g, vs in by.items():
        vs.sort()
        n = len(vs)
        assert got[g] == (n, vs[math.ceil(n / 2) - 1], vs[(95 * n + 99) // 100 - 1])


def test_latest_by_key_keeps_whole_row(spark):
    df = spark.createDataFrame([(1, 1, "a", 1.0), (1, 2, None, float("nan")), (2, 1, "c", 3.0)],
                               "k int, o int, s string, v double")
    got = {r.k: (r.s, r.v) for r in latest_by_key(df, ["k"], ["o"], ["k", "s", "v"]).collect()}
    assert got[1][0] is None and math.isnan(got[1][1]) and got[2] == ("c", 3.0)


def test_connected_components_without_pairs(spark):
    rnd = random.Random(3)
    nodes = [f"u{i:02d}" for i in range(40)]
    links = [(rnd.choice(nodes), f"k{rnd.randrange(25)}") for _ in range(45)]
    links += [(n, "shared") for n in nodes[:15]]  # one key shared by many nodes
    got = {r.n: r.group_id for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "n string"),
        spark.createDataFrame(links, "n string, k string"), "n", "k").collect()}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    by_key = defaultdict(list)
    for n, k in links:
        by_key[k].append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for n in nodes:
        comps[find(n)].append(n)
    for members in comps.values():
        assert {got[m] for m in members} == {min(members)}


def test_connected_components_long_chain(spark):
    nodes = [f"n{i:03d}" for i in range(64)]
    # Each key joins two neighbours, so the items form one chain of 64 links.
    links = [(nodes[i], f"k{i}") for i in range(63)] + [(nodes[i + 1], f"k{i}") for i in range(63)]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "n string"),
                               spark.createDataFrame(links, "n string, k string"), "n", "k").collect()
    assert {r.group_id for r in got} == {"n000"} and len(got) == 64
