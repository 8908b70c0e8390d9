"""Reports over the keyed table, checked against plain-Python versions on the
odd folder (nulls, repeated rows, repeated keys, a hot user)."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from eventlake.plans import analytics as A
from eventlake.plans.common import final_event_table
from helpers import assert_rows_close, norm, rows_of


@pytest.fixture(scope="module")
def table(odd_dir):
    msgs = pq.read_table(f"{odd_dir}/event_messages.parquet").to_pylist()
    for m in msgs:
        m["timestamp"] = m["timestamp"].replace(tzinfo=None)
    stored = pq.read_table(f"{odd_dir}/stored_events.parquet").to_pylist()
    return brute.final_table(stored, msgs)


def test_final_table(spark, odd_dir, table):
    got = {(r.user_id, r.timestamp): (r.action, r.username, norm(r.value))
           for r in final_event_table(spark, odd_dir).collect()}
    want = {k: (a, u, norm(v)) for k, (a, u, v) in table.items()}
    assert got == want


def test_user_action_totals(spark, odd_dir, table):
    acc = defaultdict(list)
    for (u, _), (a, _, v) in table.items():
        acc[(u, a)].append(v)
    want = [(u, a, len(vs), brute.nan_safe_sum(vs) or 0.0, sum(math.isnan(v) for v in vs))
            for (u, a), vs in acc.items()]
    assert_rows_close(rows_of(A.user_action_totals(spark, odd_dir)), want)


def test_daily_action_summary(spark, odd_dir, table):
    acc = defaultdict(list)
    for (u, ts), (a, _, v) in table.items():
        acc[(brute.utc_day(ts), a)].append((u, v))
    want = []
    for (d, a), rows in acc.items():
        fin = [v for _, v in rows if not math.isnan(v)]
        want.append((d, a, len(rows), len({u for u, _ in rows}),
                     sum(fin) if fin else None, sum(fin) / len(fin) if fin else None,
                     max(fin) if fin else None))
    assert_rows_close(rows_of(A.daily_action_summary(spark, odd_dir)), want)


def test_distinct_users_and_estimate(spark, odd_dir, table):
    acc = defaultdict(lambda: [set(), 0, set()])
    for (u, ts), (a, _, _) in table.items():
        e = acc[brute.utc_day(ts)]
        e[0].add(u)
        e[1] += 1
        if a == "purchase":
            e[2].add(u)
    want = [(d, len(e[0]), e[1], len(e[2])) for d, e in acc.items()]
    assert rows_of(A.distinct_users_per_day(spark, odd_dir)) == sorted(want, key=repr)
    est = {r.day: r.users_estimate for r in A.approx_distinct_users_per_day(spark, odd_dir).collect()}
    assert set(est) == set(acc)
    for d, e in acc.items():
        assert abs(est[d] - len(e[0])) <= 0.05 * len(e[0])


def test_value_quantiles_rank_error(spark, odd_dir, table):
    acc = defaultdict(list)
    for _, (a, _, v) in table.items():
        acc[a].append(v)
    got = {r.action: r for r in A.approx_value_quantiles(spark, odd_dir).collect()}
    assert set(got) == set(acc)
    for a, vs in acc.items():
        fin = sorted(v for v in vs if not math.isnan(v))
        assert got[a].events == len(fin)
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            q = getattr(got[a], name)
            if not fin:
                assert q is None
                continue
            lo = sum(v < q for v in fin)
            hi = sum(v <= q for v in fin)
            target = p * len(fin)
            assert lo - 0.01 * len(fin) - 1 <= target <= hi + 0.01 * len(fin) + 1


def test_top_users_by_value(spark, odd_dir, table):
    acc = defaultdict(lambda: [[], 0])
    for (u, ts), (_, _, v) in table.items():
        e = acc[(brute.utc_day(ts), u)]
        e[0].append(v)
        e[1] += 1
    per_day = defaultdict(list)
    for (d, u), (vs, n) in acc.items():
        per_day[d].append((-(brute.nan_safe_sum(vs) or 0.0), u, n))
    want = []
    for d, rows in per_day.items():
        for rank, (neg, u, n) in enumerate(sorted(rows)[:5], 1):
            want.append((d, rank, u, -neg, n))
    assert_rows_close(rows_of(A.top_users_by_value(spark, odd_dir)), want)


def test_first_last_seen(spark, odd_dir, table):
    acc = defaultdict(list)
    for (u, ts), (_, name, _) in table.items():
        acc[u].append((ts, name))
    want = [(u, min(t for t, _ in r), max(t for t, _ in r), len(r),
             len({brute.utc_day(t) for t, _ in r}), len({n for _, n in r if n is not None}))
            for u, r in acc.items()]
    assert rows_of(A.user_first_last_seen(spark, odd_dir)) == sorted(want, key=repr)


def test_sessions(spark, odd_dir, table):
    want = [(u, s, e, n, p, v) for (u, s), (e, n, p, v) in brute.sessions(table).items()]
    got = A.user_sessions(spark, odd_dir).select(
        "user_id", "session_start", "session_end", "events", "purchases", "value_sum")
    assert_rows_close(rows_of(got), want)


def test_gaps(spark, odd_dir, table):
    want = [(u, *g) for u, g in brute.gaps(table).items()]
    assert_rows_close(rows_of(A.inter_event_gaps(spark, odd_dir)), want)


def test_transitions(spark, odd_dir, table):
    want = [(a, b, *t) for (a, b), t in brute.transitions(table).items()]
    assert rows_of(A.action_transitions(spark, odd_dir)) == sorted(want, key=repr)


def test_purchase_conversion(spark, odd_dir, table):
    acc = defaultdict(lambda: defaultdict(set))
    for (u, ts), (a, _, _) in table.items():
        acc[brute.utc_day(ts)][a].add(u)
    want = []
    for d, by in acc.items():
        v, p = by.get("view", set()), by.get("purchase", set())
        want.append((d, len(v), len(p), len(v & p), len(v & p) / len(v) if v else None))
    assert_rows_close(rows_of(A.purchase_conversion_daily(spark, odd_dir)), want)


def test_daily_rollup_table(spark, odd_dir, table):
    acc = defaultdict(lambda: [0, 0, 0, 0, []])
    for (u, ts), (a, _, v) in table.items():
        e = acc[(u, brute.utc_day(ts))]
        idx = {"click": 0, "view": 1, "purchase": 2}.get(a, 3)
        e[idx] += 1
        e[4].append(v)
    want = [(u, d, *e[:4], brute.nan_safe_sum(e[4]) or 0.0) for (u, d), e in acc.items()]
    assert_rows_close(rows_of(A.user_daily_activity(spark, odd_dir)), want)


def test_retention(spark, odd_dir, table):
    weeks = defaultdict(set)
    for (u, ts) in table:
        d = brute.utc_day(ts)
        weeks[u].add(d - dt.timedelta(days=d.weekday()))
    cohort = {u: min(w) for u, w in weeks.items()}
    size = defaultdict(int)
    for c in cohort.values():
        size[c] += 1
    active = defaultdict(int)
    for u, ws in weeks.items():
        for w in ws:
            active[(cohort[u], (w - cohort[u]).days // 7)] += 1
    want = [(c, k, size[c], n, n / size[c]) for (c, k), n in active.items()]
    assert_rows_close(rows_of(A.user_retention_weekly(spark, odd_dir)), want)


def test_rolling_7d(spark, odd_dir, table):
    per = defaultdict(lambda: [0, []])
    for (u, ts), (_, _, v) in table.items():
        e = per[(u, brute.utc_day(ts))]
        e[0] += 1
        e[1].append(v)
    want = []
    for (u, d) in per:
        n, vs = 0, []
        for back in range(7):
            e = per.get((u, d - dt.timedelta(days=back)))
            if e:
                n += e[0]
                vs += e[1]
        want.append((u, d, n, brute.nan_safe_sum(vs) or 0.0))
    assert_rows_close(rows_of(A.user_rolling_value_7d(spark, odd_dir)), want)


def test_segments_assign_every_user(spark, odd_dir, table):
    seg = A.user_activity_segments(spark, odd_dir, k=3).collect()
    assert {r.user_id for r in seg} == {u for u, _ in table}
    assert {r.segment for r in seg} <= {0, 1, 2}
