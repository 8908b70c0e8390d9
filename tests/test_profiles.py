"""Profile flows: the three flatteners on built documents and on the odd folder."""

from __future__ import annotations

import copy
import json
from collections import defaultdict

import duckdb
import pytest

from eventlake.plans import profiles as P
from eventlake.schemas import LENIENT_PROFILE_FIELDS
from helpers import envelope_rows, rows_of, write_log

# A made-up user document for the tests.
BASE = {"gender": "female", "name": {"first": "Zoë", "last": "Lee"},
        "location": {"street": {"number": 12, "name": "Elm St"}, "city": "Oslo",
                     "state": "Viken", "country": "Norway", "postcode": 150},
        "email": "z@example.com", "login": {"username": "zl"},
        "dob": {"date": "1990-01-02T03:04:05.000Z"},
        "registered": {"date": "2015-06-07T08:09:10.000Z"},
        "phone": "555-0100", "picture": {"medium": "https://example.com/m/1.jpg"}}
FULL = "12 Elm St, Oslo, Viken, Norway"


def _doc(change=None, body=None):
    if body is not None:
        return body
    u = copy.deepcopy(BASE)
    if change:
        change(u)
    return json.dumps({"results": [u]})


def _set(path, value):
    def f(u):
        node = u
        *parents, leaf = path.split(".")
        for p in parents:
            node = node[p]
        node[leaf] = value
    return f


def _drop(path):
    def f(u):
        node = u
        *parents, leaf = path.split(".")
        for p in parents:
            node = node[p]
        del node[leaf]
    return f


# (body, status, strict address or None, lenient address ("-" for no row), contact row?)
CASES = [
    (_doc(), 200, FULL, FULL, True),
    (_doc(_set("location.street.number", 0)), 200, "0 Elm St, Oslo, Viken, Norway",
     "Elm St, Oslo, Viken, Norway", True),
    (_doc(_set("location.city", "")), 200, "12 Elm St, , Viken, Norway",
     "12 Elm St, Viken, Norway", True),
    (_doc(_set("location.state", None)), 200, "12 Elm St, Oslo, None, Norway",
     "12 Elm St, Oslo, Norway", True),
    (_doc(_drop("location.street")), 200, None, "Oslo, Viken, Norway", True),
    (_doc(_set("location", None)), 200, None, None, True),
    (_doc(_drop("login")), 200, None, FULL, True),
    (_doc(_set("name", None)), 200, None, FULL, True),
    (_doc(body='{"results": []}'), 200, None, "-", False),
    (_doc(body='{"results": [{}]}'), 200, None, None, False),
    (_doc(body='{"error": "x"}'), 200, None, "-", False),
    (_doc(body="unavailable"), 503, None, "-", False),
    (json.dumps({"results": [BASE, {"gender": "x"}]}), 200, FULL, FULL, True),
    (_doc(_set("location.street.name", None)), 200, "12 None, Oslo, Viken, Norway",
     "Oslo, Viken, Norway", True),
    (_doc(_set("email", None)), 200, FULL, FULL, True),
    (_doc(_drop("email")), 200, None, FULL, True),
    (_doc(body='{"results": [null]}'), 200, None, "-", False),
    (_doc(_set("name", "Zoë Lee")), 200, None, "-", False),
    (_doc(body='{"results": [{"name": 0, "email": "e@example.com"}]}'), 200, None, None, True),
    (_doc(body='{"results": [{"a": 1}], "results": []}'), 200, None, "-", False),
]


@pytest.fixture(scope="module")
def responses(spark):
    rows = [(i, 1, status, body, None) for i, (body, status, *_rest) in enumerate(CASES)]
    return spark.createDataFrame(rows, "request_id long, attempt int, status int, body string, error string")


def test_strict(spark, responses):
    got = {r.request_id: r for r in P.strict_profiles_of(responses).collect()}
    for i, (_, status, strict, _, _) in enumerate(CASES):
        if strict is None:
            assert i not in got, i
        else:
            assert got[i].address == strict, i
            assert json.loads(got[i].payload)["post_code"] == 150


def test_lenient(spark, responses):
    got = {r.request_id: r for r in P.lenient_profiles_of(responses).collect()}
    for i, (_, _, _, lenient, _) in enumerate(CASES):
        if lenient == "-":
            assert i not in got, i
        else:
            assert got[i].address == lenient, i
    assert all(getattr(got[9], f) is None for f in LENIENT_PROFILE_FIELDS)
    text = json.loads(got[0].text)
    assert list(text) == LENIENT_PROFILE_FIELDS and text["postcode"] == 150


def test_contact(spark, responses):
    got = {r.request_id: r for r in P.contacts_of(responses).collect()}
    assert set(got) == {i for i, c in enumerate(CASES) if c[4]}
    assert (got[7].first_name, got[7].last_name) == (None, None)
    assert got[14].email is None and got[15].email is None
    assert json.loads(got[0].payload) == {"first_name": "Zoë", "last_name": "Lee",
                                          "email": "z@example.com"}


def test_flows_pick_their_own_responses(spark, scratch):
    # Made-up responses: a repeated row, a failed status, a second object after the document.
    good, failed, tail = _doc(), _doc(), _doc() + " {}"
    flows = ["publish_profiles", "publish_contacts", "export_profiles", "export_profiles",
             "publish_profiles"]
    spark.createDataFrame(list(enumerate(flows)), "request_id long, flow string").write.parquet(
        f"{scratch}/api_requests.parquet")
    rows = [(0, 1, 200, good), (0, 1, 200, good), (1, 1, 200, good), (2, 1, 500, failed),
            (2, 2, 200, good), (3, 1, 200, tail), (4, 1, 200, tail)]
    spark.createDataFrame([(*r, None) for r in rows],
                          "request_id long, attempt int, status int, body string, error string"
                          ).write.parquet(f"{scratch}/api_responses.parquet")
    assert rows_of(P.publish_profiles(spark, scratch), ["request_id", "attempt", "username", "address"]) \
        == [(0, 1, "zl", FULL)]
    assert rows_of(P.publish_contacts(spark, scratch),
                   ["request_id", "attempt", "first_name", "last_name", "email"]) \
        == [(1, 1, "Zoë", "Lee", "z@example.com")]
    assert rows_of(P.export_profiles(spark, scratch), ["request_id", "attempt", "username", "postcode"]) \
        == [(2, 2, "zl", "150")]


def _lenient_all(spark, odd_dir):
    """Flattened profiles by attempt; the flattener has its own tests above."""
    return {(r.request_id, r.attempt): (r.received_at, r.asDict())
            for r in P.all_lenient_profiles(spark, odd_dir).collect()}


def test_latest_history_groups_country(spark, odd_dir):
    profiles = _lenient_all(spark, odd_dir)
    by_user = defaultdict(list)
    for (rid, a), (ts, d) in profiles.items():
        if d["username"] is not None:
            by_user[d["username"]].append(((ts, rid, a), d))
    latest = {u: max(v, key=lambda x: x[0]) for u, v in by_user.items()}
    got = {r.username: r for r in P.profile_latest_by_username(spark, odd_dir).collect()}
    assert set(got) == set(latest)
    for u, ((ts, rid, a), d) in latest.items():
        assert got[u].address == d["address"] and got[u].phone == d["phone"]
        assert got[u].received_at.replace(tzinfo=None) == ts.replace(tzinfo=None)

    want_hist = []
    for u, rows in by_user.items():
        rows.sort(key=lambda x: x[0])
        versions = []
        for order, d in rows:
            vals = (d["address"], d["email"], d["phone"])
            if not versions or versions[-1][1] != vals:
                versions.append((order[0], vals))
        for i, (start, vals) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            want_hist.append((u, start, end, *vals, end is None))
    got_hist = rows_of(P.profile_history(spark, odd_dir))
    assert got_hist == rows_of_py(want_hist)

    parent = {u: u for u in by_user}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    owners = defaultdict(set)
    for u, rows in by_user.items():
        for _, d in rows:
            if d["email"] is not None:
                owners["e:" + d["email"].strip().lower()].add(u)
            if d["phone"] is not None:
                owners["p:" + d["phone"]].add(u)
    for users in owners.values():
        users = sorted(users)
        for other in users[1:]:
            a, b = find(users[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for u in by_user:
        comps[find(u)].append(u)
    want_groups = [(u, min(m, key=lambda s: s.encode()), len(m)) for m in comps.values() for u in m]
    assert rows_of(P.profile_identity_groups(spark, odd_dir)) == sorted(want_groups, key=repr)

    country = defaultdict(int)
    for u, (_, d) in latest.items():
        country[(d["country"] if isinstance(d["country"], str) or d["country"] is None
                 else json.dumps(d["country"]), d["gender"])] += 1
    assert rows_of(P.profiles_by_country(spark, odd_dir)) == \
        sorted(((c, g, n) for (c, g), n in country.items()), key=repr)


def rows_of_py(rows):
    from helpers import norm
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def test_path_coverage_adds_up(spark, odd_dir):
    rows = P.document_path_coverage(spark, odd_dir).collect()
    assert len(rows) == 15
    totals = {r.present + r.null_leaf + r.missing for r in rows}
    assert len(totals) == 1


def test_flow_outcomes_count_emitted_records(spark, odd_dir):
    out = P.profile_flow_outcomes(spark, odd_dir)
    per_flow = defaultdict(int)
    for r in out.collect():
        per_flow[r.flow] += r.emitted
    assert per_flow["publish_profiles"] == P.publish_profiles(spark, odd_dir).count()
    assert per_flow["publish_contacts"] == P.publish_contacts(spark, odd_dir).count()
    assert per_flow["export_profiles"] == P.export_profiles(spark, odd_dir).count()


def test_fetcher_reports_match_sql(spark, odd_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("api_requests", "api_responses"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{odd_dir}/{t}.parquet'")
    for fn, sql in ((P.api_retry_outcomes, P.API_RETRY_OUTCOMES_SQL),
                    (P.response_status_daily, P.RESPONSE_STATUS_DAILY_SQL),
                    (P.response_latency_summary, P.RESPONSE_LATENCY_SUMMARY_SQL)):
        assert rows_of(fn(spark, odd_dir)) == sorted(con.execute(sql).fetchall(), key=repr)


def test_fetch_with_injected_transport(spark):
    # Made-up endpoints answered by a test double instead of the network.
    def transport(url, timeout):
        if "fail" in url:
            raise ConnectionError("refused")
        return 200, '{"results": []}'
    reqs = spark.createDataFrame([(1, "https://example.com/api"), (2, "https://fail.example.com")],
                                 "request_id long, url string")
    from eventlake.sources.http import fetch_documents
    got = {r.request_id: r for r in fetch_documents(reqs, transport=transport).collect()}
    assert got[1].status == 200 and got[1].error is None
    assert got[2].status is None and "refused" in got[2].error


def test_users_created_round_trip(spark, odd_dir):
    rows = P.users_created_decode(spark, odd_dir).collect()
    assert rows and all(r.is_object or r.first_name is None for r in rows)


def test_users_created_keeps_numbers_as_written(spark, scratch):
    # Made-up messages.
    payloads = ['{"post_code": 12.50, "phone": -1e3, "email": "a 1.50 \\" 2.0", "dob": {"y": 1.50}}',
                '{"post_code": "012.50", "phone": 7, "username": "' + "\\\\1" * 20_000 + '"}',
                "[12.50]", "12.50", "", None]
    write_log(spark, envelope_rows(payloads, topic="users_created"), f"{scratch}/event_messages.parquet")
    rows = sorted(P.users_created_decode(spark, scratch).collect(), key=lambda r: r.offset)
    assert [(r.is_object, r.post_code, r.phone) for r in rows] == [
        (True, "12.50", "-1e3"), (True, "012.50", "7")] + [(False, None, None)] * 4
    assert rows[0].email == 'a 1.50 " 2.0' and rows[0].dob == '{"y":1.5}'
    assert rows[1].username == "\\1" * 20_000


def test_profiles_are_merged_into_a_lasting_table(spark, odd_dir, small_dir, scratch):
    table = f"{scratch}/profiles"
    first = rows_of(P.profile_latest_by_username(spark, odd_dir, table=table))
    assert first == rows_of(P.profile_latest_by_username(spark, odd_dir, table=table))
    both = P.profile_latest_by_username(spark, small_dir, table=table)
    alone = P.profile_latest_by_username(spark, small_dir)
    newest = {}
    for r in [*P.latest_profiles(spark, odd_dir).collect(), *alone.collect()]:
        newest[r.username] = max(newest.get(r.username, r.received_at), r.received_at)
    assert {r.username: r.received_at for r in both.collect()} == newest
