"""More reports against plain-Python versions on the odd folder."""

from __future__ import annotations

import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from eventlake.plans import events as E
from eventlake.plans import profiles as P
from eventlake.schemas import STRICT_PROFILE_FIELDS, USER_PATHS
from helpers import rows_of


@pytest.fixture(scope="module")
def log_rows(odd_dir):
    rows = pq.read_table(f"{odd_dir}/event_messages.parquet").to_pylist()
    for r in rows:
        r["timestamp"] = r["timestamp"].replace(tzinfo=None)
    return rows


@pytest.fixture(scope="module")
def att(odd_dir):
    reqs = {r["request_id"]: r for r in pq.read_table(f"{odd_dir}/api_requests.parquet").to_pylist()}
    out = {}
    for r in pq.read_table(f"{odd_dir}/api_responses.parquet").to_pylist():
        out.setdefault((r["request_id"], r["attempt"]), r)
    return reqs, out


def _ok(r):
    return r["error"] is None and not (r["status"] is not None and 400 <= r["status"] <= 599)


def test_batch_status_per_hour(spark, odd_dir, log_rows):
    acc = defaultdict(lambda: [0, 0])
    for m in brute.distinct_messages(log_rows):
        e = acc[m["timestamp"].replace(minute=0, second=0, microsecond=0)]
        e[0] += 1
        e[1] += brute.valid(brute.decode(m["value"]))
    want = [(h, n, v, "ok") for h, (n, v) in acc.items()]
    assert rows_of(E.event_batch_status(spark, odd_dir)) == sorted(want, key=repr)


def test_users_created_decode(spark, odd_dir, log_rows):
    want = []
    for m in brute.distinct_messages(log_rows, topic="users_created"):
        obj = None if m["value"] is None else json.loads(bytes(m["value"]).decode())
        fields = [None if not isinstance(obj, dict) or obj.get(f) is None
                  else (obj[f] if isinstance(obj[f], str) else json.dumps(obj[f]))
                  for f in STRICT_PROFILE_FIELDS]
        want.append((m["partition"], m["offset"], isinstance(obj, dict), *fields))
    assert rows_of(P.users_created_decode(spark, odd_dir)) == sorted(want, key=repr)


def test_document_path_coverage(spark, odd_dir, att):
    _, rows = att
    counts = {p: [0, 0, 0] for p in USER_PATHS}
    for r in rows.values():
        if r["status"] != 200:
            continue
        doc = brute.parse_body(r["body"])
        if doc is None:
            continue
        u = brute.first_result(doc)
        if not isinstance(u, dict):
            continue
        for p in USER_PATHS:
            node, state = u, "present"
            for part in p.split("."):
                if not isinstance(node, dict) or part not in node:
                    state = "missing"
                    break
                node = node[part]
            if state == "present" and node is None:
                state = "null_leaf"
            counts[p][["present", "null_leaf", "missing"].index(state)] += 1
    want = [(p, *c) for p, c in counts.items()]
    assert rows_of(P.document_path_coverage(spark, odd_dir)) == sorted(want, key=repr)


def test_flow_outcomes(spark, odd_dir, att):
    reqs, rows = att
    emitted = {(r.request_id, r.attempt) for flow in (
        P.publish_profiles, P.publish_contacts, P.export_profiles)
        for r in flow(spark, odd_dir).select("request_id", "attempt").collect()}
    per_req = defaultdict(list)
    for key in rows:
        per_req[key[0]].append(key)
    acc = defaultdict(lambda: [0, 0, 0, 0])
    for rid, q in reqs.items():
        e = acc[(q["flow"], q["scheduled_for"])]
        e[0] += 1
        e[1] += len(per_req[rid])
        e[2] += not per_req[rid]
        e[3] += len(emitted & set(per_req[rid]))
    want = [(f, d, *e) for (f, d), e in acc.items()]
    assert rows_of(P.profile_flow_outcomes(spark, odd_dir)) == sorted(want, key=repr)


def test_contact_profile_match(spark, odd_dir, log_rows):
    profiles = [((r.request_id, r.attempt), r.asDict())
                for r in P.all_lenient_profiles(spark, odd_dir).filter("email is not null").collect()]
    want = []
    for m in brute.distinct_messages(log_rows):
        if m["value"] is None:
            continue
        obj = brute._load_object(bytes(m["value"]).decode("utf-8", errors="replace"))
        if not isinstance(obj, dict) or any(f in obj for f in ("user_id", "timestamp", "value")):
            continue
        if not any(f in obj for f in ("first_name", "last_name", "email")):
            continue
        email = obj.get("email")
        if not isinstance(email, str):
            continue
        key = email.strip().lower()
        hits = [(k, d) for k, d in profiles if d["email"].strip().lower() == key]
        want.append((m["partition"], m["offset"], email, len({k for k, _ in hits}),
                     len({d["username"] for _, d in hits if d["username"] is not None}),
                     any(d["first_name"] == obj.get("first_name") and
                         d["last_name"] == obj.get("last_name") for _, d in hits)))
    assert rows_of(P.contact_profile_match(spark, odd_dir)) == sorted(want, key=repr)
