"""Daily runs, topic routing, repaired rejects and purchase paths, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest

import brute
from eventlake.plans import analytics, events
from eventlake.plans.common import final_event_table, log_path
from eventlake.sources.topic import read_topic
from helpers import T0, envelope_rows, event, rows_of, stored_table, write_log

COLS = ["user_id", "timestamp", "action", "username", "value"]


def data_folder(spark, scratch, messages, stored):
    """A data folder with made-up messages and stored rows."""
    write_log(spark, messages, os.path.join(scratch, "event_messages.parquet"))
    stored_table(spark, stored, scratch)
    return scratch


# -- daily runs ---------------------------------------------------------------

def test_daily_runs_report_what_changed(spark, scratch):
    day = [envelope_rows(payloads, start=T0 + dt.timedelta(days=n), start_offset=100 * n)
           for n, payloads in enumerate([
               [event(1, "a", "view", 1.0, 5), event(1, "a", "view", 2.0, 5), event(2, "b", "view", 1.0, 5), "no"],
               [],
               [event(1, "a", "view", 2.0, 5), event(2, "b", "click", 1.0, 5), event(3, None, None, 0.0, 5)]])]
    folder = data_folder(spark, scratch, day[0] + day[0][:2], [(2, 5, "view", "b", 1.0), (9, 9, None, None, math.nan)])
    state = f"{scratch}/state"
    first = events.ingest_daily_runs(spark, folder, state=state, table="eventlake.made_up_days")
    assert rows_of(first) == [(T0.date(), 4, 1, 1, 0, 1, 3)]
    write_log(spark, day[2], log_path(folder))
    second = events.ingest_daily_runs(spark, folder, state=state, table="eventlake.made_up_days")
    assert rows_of(second) == [(T0.date(), 4, 1, 1, 0, 1, 3), (day[2][0][5].date(), 3, 0, 1, 1, 1, 4)]
    assert rows_of(spark.table("eventlake.made_up_days"), COLS) == rows_of(final_event_table(spark, folder), COLS)


# -- routing --------------------------------------------------------------------

def test_each_message_goes_to_the_topic_of_its_kind(spark, odd_dir):
    found = events.route_events_topic(spark, odd_dir).collect()
    source = {(m["partition"], m["offset"]): m["value"] for m in brute.distinct_messages(
        [r.asDict() for r in read_topic(spark, log_path(odd_dir), "events").collect()])}
    valid = {(r.partition, r.offset) for r in events.decode_event_messages(spark, odd_dir).filter("valid").collect()}
    from eventlake.plans.log import misrouted_contacts
    contacts = {(r.partition, r.offset) for r in misrouted_contacts(spark, odd_dir).collect()}
    assert {(r.source_partition, r.source_offset): r.value for r in found} == source and len(found) == len(source)
    for r in found:
        place = (r.source_partition, r.source_offset)
        assert r.topic == ("events_valid" if place in valid else
                           "contacts" if place in contacts else "events_rejected")


def check_order(found):
    """Positions are unique, and each source partition keeps to one partition and its order."""
    assert len({(r.topic, r.partition, r.offset) for r in found}) == len(found)
    for topic, source in {(r.topic, r.source_partition) for r in found}:
        mine = sorted((r for r in found if (r.topic, r.source_partition) == (topic, source)),
                      key=lambda r: r.source_offset)
        assert len({r.partition for r in mine}) == 1
        assert [r.offset for r in mine] == sorted(r.offset for r in mine)


# -- repaired rejects -------------------------------------------------------------

REPAIRS = [  # user_id, timestamp and value as JSON, and what they are repaired to
    ('"7"', "5", "1", (7, 5, 1.0)), ("7.0", '"5.0"', '"1.5"', (7, 5, 1.5)), ("7e0", "5", "1", (7, 5, 1.0)),
    ('" 7"', "5", "1", None), ('"07"', "5", "1", None), ("7.5", "5", "1", None), ('"7."', "5", "1", None),
    ("7.00000000000001", "5", "1", None), ("2147483648.0", "5", "1", None), ("true", "5", "1", None),
    ("7", '"9007199254740993"', "1", (7, 9007199254740993, 1.0)), ("7", "9007199254740993.0", "1", (
        7, 9007199254740993, 1.0)), ("7", '"9223372036854775808"', "1", None), ("7", "5", '"1e999"', None),
    ("7", "5", "null", None), ("[7]", "5", "1", None), ('"1,000"', "5", "1", None),
    ('"7"', "5", "NaN", (7, 5, math.nan)), ("7", '"-5"', '"-0.0"', (7, -5, -0.0)),
]


@pytest.mark.parametrize("quote", ['"', "'"])
def test_wrong_types_are_repaired(spark, scratch, quote):
    sent = [f'{{"user_id": {u}, "timestamp": {t}, "value": {v}, "action": "x1y"}}'.replace('"', quote)
            for u, t, v, _ in REPAIRS] + ['[{"user_id": "7", "timestamp": 5, "value": 1}]', None, "", "7"]
    folder = data_folder(spark, scratch, envelope_rows(sent), [])
    rows = events.replay_rejected_events(spark, folder).orderBy("offset").collect()
    expected = [r[3] for r in REPAIRS] + [None] * 4
    assert [repr((r.user_id, r.timestamp, r.value)) for r in rows] == [repr(e or (None,) * 3) for e in expected]
    assert [r.outcome == "unrepairable" for r in rows] == [e is None for e in expected]


# -- purchase paths -----------------------------------------------------------------

def test_purchase_paths_equal_plain_python(spark, odd_dir):
    users = defaultdict(list)
    for r in final_event_table(spark, odd_dir).collect():
        users[r.user_id].append(r)
    expected = []
    for user, rows in users.items():
        path = []
        for r in sorted(rows, key=lambda r: r.timestamp):
            if r.action in ("click", "view"):
                path.append(r)
            elif r.action == "purchase":
                start = path[0].timestamp if path else None
                expected.append((user, r.timestamp, r.value, sum(p.action == "click" for p in path),
                                 sum(p.action == "view" for p in path), start, path and r.timestamp - start or None))
                path = []
    found = analytics.purchase_paths(spark, odd_dir)
    assert len(expected) > 1000
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))
