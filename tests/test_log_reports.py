"""Reports over the topic log and the acknowledgements, against plain Python."""

from __future__ import annotations

import datetime
import datetime as dt
import json
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

import brute
from eventlake.plans import delivery as D
from eventlake.plans import log as L
from helpers import assert_rows_close, envelope_rows, log_df, norm, rows_of


@pytest.fixture(scope="module")
def log_rows(odd_dir):
    rows = pq.read_table(f"{odd_dir}/event_messages.parquet").to_pylist()
    for r in rows:
        r["timestamp"] = r["timestamp"].replace(tzinfo=None)
    return rows


@pytest.fixture(scope="module")
def valid_msgs(log_rows):
    out = []
    for m in brute.distinct_messages(log_rows):
        ev = brute.decode(m["value"])
        if brute.valid(ev):
            out.append((m, ev))
    return out


def _hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def test_hourly_throughput(spark, odd_dir, log_rows):
    acc = defaultdict(lambda: [0, 0, 0])
    for m in brute.distinct_messages(log_rows, topic=None):
        e = acc[(m["topic"], _hour(m["timestamp"]))]
        size = len(m["value"]) if m["value"] is not None else 0
        e[0] += 1
        e[1] += size
        e[2] += size == 0
    want = [(t, h, *e) for (t, h), e in acc.items()]
    assert rows_of(L.hourly_topic_throughput(spark, odd_dir)) == sorted(want, key=repr)


def test_hot_keys_and_heavy_users(spark, odd_dir, valid_msgs):
    per = defaultdict(lambda: [0, set()])
    for m, ev in valid_msgs:
        per[ev["user_id"]][0] += 1
        per[ev["user_id"]][1].add(m["partition"])
    n = len(valid_msgs)
    ranked = sorted(per.items(), key=lambda kv: (-kv[1][0], kv[0]))[:10]
    want = [(i + 1, u, c, c / n, len(p)) for i, (u, (c, p)) in enumerate(ranked)]
    assert_rows_close(rows_of(L.hot_key_report(spark, odd_dir)), want)
    heavy = {r.user_id: r.est_messages for r in L.approx_heavy_users(spark, odd_dir).collect()}
    for u, (c, _) in per.items():
        if c >= 0.01 * n:
            assert abs(heavy[u] - c) <= 0.002 * n
        if c < 0.005 * n:
            assert u not in heavy


def _reason(ev):
    if ev["user_id"] is None:
        return "user_id"
    if ev["timestamp"] is None:
        return "timestamp"
    if ev["value"] is None:
        return "value"
    return "accepted"


def test_reject_reason_daily(spark, odd_dir, log_rows):
    acc = defaultdict(int)
    for m in brute.distinct_messages(log_rows):
        acc[(m["timestamp"].date(), _reason(brute.decode(m["value"])))] += 1
    totals = defaultdict(int)
    for (d, _), c in acc.items():
        totals[d] += c
    want = [(d, r, c, c / totals[d]) for (d, r), c in acc.items()]
    assert_rows_close(rows_of(L.reject_reason_daily(spark, odd_dir)), want)


def _strict_object(text):
    try:
        pairs = json.loads(text, object_pairs_hook=lambda kv: kv)
    except ValueError:
        return None
    return pairs if isinstance(pairs, list) and (not pairs or isinstance(pairs[0], tuple)) \
        and text.strip().startswith("{") else None


def test_payload_field_census(spark, odd_dir, log_rows):
    acc = defaultdict(int)
    for m in brute.distinct_messages(log_rows):
        if m["value"] is None:
            continue
        pairs = _strict_object(bytes(m["value"]).decode("utf-8", errors="replace"))
        if pairs is None:
            continue
        for name in {k for k, _ in pairs}:
            acc[name] += 1
    schema = {"user_id", "username", "action", "value", "timestamp"}
    want = [(f, c, f in schema) for f, c in acc.items()]
    assert rows_of(L.payload_field_census(spark, odd_dir)) == sorted(want, key=repr)


def test_duplicates_and_offsets(spark, odd_dir, log_rows):
    groups = defaultdict(list)
    for r in log_rows:
        groups[(r["topic"], r["partition"], r["offset"])].append(
            tuple(r[c] for c in ("key", "value", "topic", "partition", "offset", "timestamp",
                                 "timestampType")))
    want = [(*k, len(v), len(set(v)) == 1) for k, v in groups.items() if len(v) > 1]
    assert rows_of(L.duplicate_log_rows(spark, odd_dir)) == sorted(want, key=repr)
    parts = defaultdict(list)
    for (t, p, o), v in groups.items():
        parts[(t, p)].append((o, v[0][5]))
    want = []
    for (t, p), rows in parts.items():
        offs = [o for o, _ in rows]
        ts = [x for _, x in rows]
        want.append((t, p, len(offs), min(offs), max(offs), max(offs) - min(offs) + 1 - len(offs),
                     min(ts), max(ts)))
    assert rows_of(L.offset_coverage(spark, odd_dir)) == sorted(want, key=repr)


def test_key_rewrites(spark, odd_dir, log_rows):
    stored = pq.read_table(f"{odd_dir}/stored_events.parquet").to_pylist()
    hist = defaultdict(list)
    for r in stored:
        hist[(r["user_id"], r["timestamp"])].append(((0,), (r["action"], r["username"], r["value"])))
    for m in brute.distinct_messages(log_rows):
        ev = brute.decode(m["value"])
        if brute.valid(ev):
            hist[(ev["user_id"], ev["timestamp"])].append(
                ((1, m["timestamp"], m["partition"], m["offset"]),
                 (ev["action"], ev["username"], ev["value"])))

    def same(a, b):
        return all(x == y or (isinstance(x, float) and isinstance(y, float) and x != x and y != y)
                   for x, y in zip(a, b))
    want = []
    for k, ws in hist.items():
        if len(ws) < 2:
            continue
        ws.sort(key=lambda w: w[0])
        first, last = ws[0][1], ws[-1][1]
        want.append((*k, len(ws), ws[0][0] == (0,), first[2], last[2],
                     first[1] is not None and last[1] is None, not same(first, last)))
    assert_rows_close(rows_of(L.key_rewrite_report(spark, odd_dir)), want)


def test_lag_anomalies_census(spark, odd_dir, valid_msgs):
    lag = defaultdict(list)
    anomalies, census = [], defaultdict(int)
    for m, ev in valid_msgs:
        arrival = (m["timestamp"] - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
        d = arrival - ev["timestamp"]
        b = ("future" if d < 0 else "<=1s" if d <= 1000 else "<=1h" if d <= 3_600_000
             else "<=1d" if d <= 86_400_000 else ">1d")
        lag[(m["timestamp"].date(), b)].append(d)
        v = ev["value"]
        kind = "nan" if v != v else "negative" if v < 0 else "too_large" if v >= 100 else None
        if kind:
            anomalies.append((m["partition"], m["offset"], ev["user_id"], ev["timestamp"], v, kind))
        census[ev["action"]] += 1
    want = [(d, b, len(x), max(x)) for (d, b), x in lag.items()]
    assert rows_of(L.event_arrival_lag(spark, odd_dir)) == sorted(want, key=repr)
    assert_rows_close(rows_of(L.value_anomalies(spark, odd_dir)), anomalies)
    want = [(a, c, a in ("click", "view", "purchase"), None if a is None else a.strip(" ").lower())
            for a, c in census.items()]
    assert rows_of(L.action_census(spark, odd_dir)) == sorted(want, key=repr)


def test_misrouted_contacts(spark):
    # Made-up contact records and events for the test.
    payloads = ['{"first_name":"Ann","last_name":"Lee","email":"a@example.com"}',
                '{"first_name":"Bo","email":null}',
                '{"first_name":"Cy","user_id":3}',
                '{"email":"d@example.com","value":1}',
                '{"other":1}', "[1]", None]
    got = rows_of(L.misrouted_contacts_of(log_df(spark, envelope_rows(payloads))))
    assert got == [(0, 0, "Ann", "Lee", "a@example.com"), (0, 1, "Bo", None, None)]


def test_reports_match_sql(spark, odd_dir):
    from eventlake.plans import events as E
    con = duckdb.connect()
    for t in ("delivery_reports", "event_messages", "stored_events"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{odd_dir}/{t}.parquet'")
    for fn, sql in ((D.delivery_summary, D.DELIVERY_SUMMARY_SQL),
                    (D.delivery_reconciliation, D.DELIVERY_RECONCILIATION_SQL),
                    (L.duplicate_log_rows, L.DUPLICATE_LOG_ROWS_SQL),
                    (E.create_event_table, E.CREATE_EVENT_TABLE_SQL)):
        want = sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
        assert rows_of(fn(spark, odd_dir)) == want


def test_forecast_beats_flat_baseline_on_held_out_day(spark, odd_dir):
    counts = L.hourly_valid_counts(L._valid(spark, odd_dir)).cache()
    last = counts.agg({"day": "max"}).first()[0]
    history = counts.filter(counts.day < last)
    fc = {(r.action, r.hour): r.forecast_messages
          for r in L.forecast_next_day(history).collect()}
    actual = {(r.action, r.hour): r.messages for r in counts.filter(counts.day == last).collect()}
    keys = set(fc) | set(actual)
    err = sum(abs(fc.get(k, 0.0) - actual.get(k, 0)) for k in keys)
    mean = sum(actual.values()) / max(1, len(keys))
    flat = sum(abs(mean - actual.get(k, 0)) for k in keys)
    assert err < flat
    assert all(h.date() == last for _, h in fc)


def test_forecast_of_a_steady_stream_is_steady(spark):
    hours = [(action, h, d) for action in ("view",) for d in (1, 2) for h in range(24)]
    counts = spark.createDataFrame(
        [(a, datetime.date(2026, 3, d), h, 100) for a, h, d in hours],
        "action string, day date, hour_of_day int, messages long")
    assert {r.forecast_messages for r in L.forecast_next_day(counts).collect()} == {100.0}


def test_payloads_with_text_after_the_object_are_not_counted(spark):
    # Made-up payloads for the test.
    texts = ['{"a":1}', '{"a":1} {"b":2}', '{"c":1} x}', '{"v":NaN}', "{'a':1}"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    kept = rows.filter(L.strict_json_object(rows.t)).collect()
    assert [r.t for r in kept] == ['{"a":1}', '{"v":NaN}']
