"""Event decoding: one typed row per message, validity, reject reasons."""

from __future__ import annotations

import math

import pytest

from eventlake.operators.decode import coerce_event_types, decode_events, rejected
from eventlake.schemas import EVENT_TABLE
from helpers import envelope_rows, log_df

BASE = '{"user_id":1,"username":"a","action":"click","value":1.5,"timestamp":1000}'

CASES = [
    # (payload, expected (user_id, username, action, value, timestamp), valid)
    (BASE, (1, "a", "click", 1.5, 1000), True),
    ('{"user_id":1,"username":"a","action":"click","value":1.5,"timestamp":1000,"x":9}',
     (1, "a", "click", 1.5, 1000), True),
    ("{'user_id':1,'username':'a','action':'click','value':1.5,'timestamp':1000}",
     (1, "a", "click", 1.5, 1000), True),
    (BASE + " trailing text", (1, "a", "click", 1.5, 1000), True),
    ('{"user_id":0,"username":"","action":"click","value":0,"timestamp":0}',
     (0, "", "click", 0.0, 0), True),
    ('{"user_id":-3,"username":null,"action":"view","value":-2.5,"timestamp":-7}',
     (-3, None, "view", -2.5, -7), True),
    ('{"user_id":1,"value":NaN,"timestamp":5}', (1, None, None, "NaN", 5), True),
    ('{"user_id":1,"username":42,"action":{"x": 1},"value":1,"timestamp":5}',
     (1, "42", '{"x":1}', 1.0, 5), True),
    ('{"user_id":1,"user_id":2,"value":1e3,"timestamp":5}', (2, None, None, 1000.0, 5), True),
    ('{"user_id":"1","value":1,"timestamp":5}', (None, None, None, 1.0, 5), False),
    ('{"user_id":1.0,"value":1,"timestamp":5}', (None, None, None, 1.0, 5), False),
    ('{"user_id":2147483648,"value":1,"timestamp":5}', (None, None, None, 1.0, 5), False),
    ('{"USER_ID":1,"value":1,"timestamp":5}', (None, None, None, 1.0, 5), False),
    ('{"user_id":1,"value":"1.5","timestamp":5}', (1, None, None, None, 5), False),
    ('{"user_id":1,"value":null,"timestamp":5}', (1, None, None, None, 5), False),
    ('{"user_id":1,"value":1,"timestamp":"2024-01-01"}', (1, None, None, 1.0, None), False),
    ("[" + BASE + "]", (None,) * 5, False),
    ('{"user_id":1,"value":1', (None,) * 5, False),
    ("{}", (None,) * 5, False),
    ("null", (None,) * 5, False),
    ("not json", (None,) * 5, False),
    ('{"first_name":"Ann","last_name":"Lee","email":"a@example.com"}', (None,) * 5, False),
    ("", (None,) * 5, False),
    (None, (None,) * 5, False),
]


def _norm(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


@pytest.fixture(scope="module")
def decoded(spark):
    rows = envelope_rows([c[0] for c in CASES])
    return {r.offset: r for r in decode_events(log_df(spark, rows)).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_decoding_case(decoded, i):
    payload, fields, ok = CASES[i]
    r = decoded[i]
    got = tuple(_norm(x) for x in (r.user_id, r.username, r.action, r.value, r.timestamp))
    assert got == fields, payload
    assert r.valid is ok


def test_every_message_gives_one_row(decoded):
    assert sorted(decoded) == list(range(len(CASES)))


def test_reject_reason_is_first_failing_field(spark):
    payloads = ['{"value":1,"timestamp":5}', '{"user_id":1,"value":1}', '{"user_id":1,"timestamp":5}',
                None, BASE]
    got = {r.offset: (r.reason, r.payload)
           for r in rejected(decode_events(log_df(spark, envelope_rows(payloads)))).collect()}
    assert got == {0: ("user_id", payloads[0]), 1: ("timestamp", payloads[1]),
                   2: ("value", payloads[2]), 3: ("user_id", None)}


def test_payload_is_parsed_once(spark):
    df = decode_events(log_df(spark, envelope_rows([BASE]))).filter("valid")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1


def test_text_columns_take_the_table_types(spark):
    rows = spark.createDataFrame(
        [("7", "1700000000000", "login", "ann", "1.5"), ("x", "", None, "bob", "many")],
        "user_id string, timestamp string, action string, username string, value string")
    typed = coerce_event_types(rows)
    assert [(f.name, f.dataType) for f in typed.schema] == [(f.name, f.dataType) for f in EVENT_TABLE]
    assert [tuple(r) for r in typed.collect()] == [
        (7, 1_700_000_000_000, "login", "ann", 1.5), (None, None, None, "bob", None)]
