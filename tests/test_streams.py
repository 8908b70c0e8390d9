"""Streaming jobs: the final result equals the batch result for any batch split."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from eventlake.plans import streams as S
from helpers import assert_rows_close, envelope_rows, event, rows_of, write_log


def _payloads():
    out = []
    base = 1_772_400_000_000
    for i in range(120):
        user = 7 if i % 3 == 0 else i % 11
        action = ["click", "view", "purchase", "View ", None][i % 5]
        value = float("nan") if i % 17 == 0 else float(i % 13)
        ts = base + (i * 37_000) % 4_000_000 - (3_600_000 if i % 10 == 0 else 0)
        out.append(event(user, "u", action, value, ts))
    out += ["not json", None, event(None, "x", "click", 1.0, base), '{"user_id": 3}']
    return out


@pytest.fixture(scope="module")
def log_folder(spark, tmp_path_factory):
    rows = envelope_rows(_payloads())
    rows = rows + rows[:10]  # repeated export rows
    folder = str(tmp_path_factory.mktemp("streams") / "event_messages.parquet")
    write_log(spark, rows, folder, files=4)
    return folder, rows


@pytest.fixture(scope="module")
def base_dir(log_folder):
    return os.path.dirname(log_folder[0])


def test_split_does_not_change_results(spark, base_dir):
    one = rows_of(S.stream_minute_counts(spark, base_dir))
    assert rows_of(S.stream_minute_counts(spark, base_dir, files_per_batch=1)) == one
    one = rows_of(S.stream_session_windows(spark, base_dir))
    assert rows_of(S.stream_session_windows(spark, base_dir, files_per_batch=1)) == one


@pytest.fixture(scope="module")
def valid(log_folder):
    out = []
    for m in brute.distinct_messages([dict(zip(
            ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"], r))
            for r in log_folder[1]]):
        ev = brute.decode(m["value"])
        if brute.valid(ev):
            out.append((m, ev))
    return out


def _ts(ms, unit):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms - ms % unit)


def test_minute_counts(spark, base_dir, valid):
    want = defaultdict(int)
    for _, ev in valid:
        want[(_ts(ev["timestamp"], 60_000), ev["action"])] += 1
    got = S.stream_minute_counts(spark, base_dir)
    assert rows_of(got) == sorted(((*k, n) for k, n in want.items()), key=repr)


def test_daily_rollup_and_bursts(spark, base_dir, valid):
    acc = defaultdict(lambda: [0, 0, []])
    for _, ev in valid:
        e = acc[(ev["user_id"], brute.utc_day(ev["timestamp"]))]
        e[0] += 1
        e[1] += ev["action"] == "purchase"
        e[2].append(ev["value"])
    want = [(*k, n, p, brute.nan_safe_sum(v) or 0.0) for k, (n, p, v) in acc.items()]
    assert_rows_close(rows_of(S.stream_user_daily_rollup(spark, base_dir)), want)
    per_min = defaultdict(int)
    for _, ev in valid:
        per_min[(ev["user_id"], _ts(ev["timestamp"], 60_000))] += 1
    bursts = S.stream_burst_users(spark, base_dir, threshold=2)
    assert rows_of(bursts) == sorted(((*k, n) for k, n in per_min.items() if n > 2), key=repr)


def test_sliding_windows(spark, base_dir, valid):
    acc = defaultdict(lambda: [0, []])
    for _, ev in valid:
        start = ev["timestamp"] - ev["timestamp"] % 300_000
        for s in (start - 300_000, start):
            e = acc[(_ts(s, 1), _ts(s + 600_000, 1), ev["action"])]
            e[0] += 1
            e[1].append(ev["value"])
    want = [(*k, n, brute.nan_safe_sum(v) or 0.0) for k, (n, v) in acc.items()]
    assert_rows_close(rows_of(S.stream_sliding_action_value(spark, base_dir)), want)


def test_session_windows(spark, base_dir, valid):
    per_user = defaultdict(list)
    for _, ev in valid:
        per_user[ev["user_id"]].append(ev["timestamp"])
    want = []
    for u, ts in per_user.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last > 1_800_000:
                want.append((u, start, last, n))
                start, n = t, 0
            last = t
            n += 1
        want.append((u, start, last, n))
    got = S.stream_session_windows(spark, base_dir).select(
        "user_id", "session_start", "session_end", "writes")
    assert rows_of(got) == sorted(want, key=repr)


def test_reject_rate(spark, base_dir, log_folder):
    acc = defaultdict(lambda: [0, 0])
    rows = [dict(zip(["key", "value", "topic", "partition", "offset", "timestamp",
                      "timestampType"], r)) for r in log_folder[1]]
    for m in brute.distinct_messages(rows):
        ms = (m["timestamp"] - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
        e = acc[_ts(ms, 600_000)]
        e[0] += 1
        e[1] += not brute.valid(brute.decode(m["value"]))
    want = [(k, n, r, r / n) for k, (n, r) in acc.items()]
    assert_rows_close(rows_of(S.stream_reject_rate(spark, base_dir)), want)


def test_dedup_passes_each_message_once(spark, base_dir, log_folder):
    got = S.stream_dedup_messages(spark, base_dir)
    positions = {(r[2], r[3], r[4]) for r in log_folder[1]}
    keys = [(r.topic, r.partition, r.offset) for r in got.collect()]
    assert len(keys) == len(set(keys)) == len(positions)


def test_watermark_drops_only_late_events(spark, base_dir, valid):
    got = S.stream_watermarked_counts(spark, base_dir)
    counts = {(r.window_start, r.action): r.writes for r in got.collect()}
    full = defaultdict(int)
    for _, ev in valid:
        full[(_ts(ev["timestamp"], 60_000), ev["action"])] += 1
    for k, n in counts.items():
        assert n <= full[k]
    assert got.agg(F.sum("writes")).first()[0] <= len(valid)


def test_aggregation_restart_continues_counts(spark, scratch, valid):
    from eventlake.streaming.aggregates import AggregateStream, valid_event_stream
    rows = envelope_rows(_payloads())
    folder = os.path.join(scratch, "log")
    write_log(spark, rows[:60], folder, 2)
    job = AggregateStream(spark, os.path.join(scratch, "agg"), ["action"], compact_every=2)

    def run_once():
        stream = valid_event_stream(spark, folder, max_files_per_trigger=1).select("action")
        job.run(stream, [F.count(F.lit(1)).alias("writes")])
    run_once()
    write_log(spark, rows[60:], folder, 2)
    run_once()
    want = defaultdict(int)
    for _, ev in valid:
        want[ev["action"]] += 1
    assert rows_of(job.rows()) == sorted(want.items(), key=repr)


def test_watermark_drops_events_that_come_too_late(spark, scratch):
    # Made-up events: one batch each, the fourth an hour behind. Spark drops what is older
    # than the watermark that the batch before it ran with.
    hour = 3_600_000
    times = [10 * hour, 12 * hour, 12 * hour, 11 * hour, 14 * hour]
    for n, at in enumerate(times):
        write_log(spark, envelope_rows([event(timestamp=at)], start_offset=n),
                  os.path.join(scratch, "event_messages.parquet"))
    got = S.stream_watermarked_counts(spark, scratch, files_per_batch=1).collect()
    assert [(r.window_start, r.writes) for r in sorted(got)] == [
        (_ts(10 * hour, 60_000), 1), (_ts(12 * hour, 60_000), 2)]
