"""The profile flows as whole jobs: what each request sends, restarts, and the profile table."""

from __future__ import annotations

import json
import os

import pytest
from eventlake.plans import profiles as P

JOBS = {"publish_profiles": (P.publish_profiles, "payload", "users_created"),
        "publish_contacts": (P.publish_contacts, "payload", "events"),
        "export_profiles": (P.export_profiles, "text", "text")}


def expected_records(spark, folder):
    """From the single flows: each request's first attempt with a record."""
    found = {}
    for flow, (job, column, target) in JOBS.items():
        for r in sorted(job(spark, folder).collect(), key=lambda r: r.attempt):
            found.setdefault(r.request_id, (flow, target, r.attempt, r.email, json.loads(r[column])))
    return found


def document(name):
    """A made-up document that the contact flow can send."""
    return json.dumps({"results": [{"name": {"first": name, "last": "x"}, "email": f"{name}@example.com"}]})


@pytest.fixture()
def scheduled(spark, scratch):
    """Twenty made-up requests, none fetched yet."""
    folder = os.path.join(scratch, "data")
    rows = [(n, "publish_contacts", f"https://example.com/{n}") for n in range(20)]
    spark.createDataFrame(rows, "request_id long, flow string, url string").write.parquet(
        f"{folder}/api_requests.parquet")
    return folder


def service():
    """Stands in for the service: every third address fails, and one sends no document."""
    documents = {n: document(f"n{n}") for n in range(20) if n % 3}
    documents[7] = "<html>"

    def transport(url, timeout):
        number = int(url.rsplit("/", 1)[1])
        if number not in documents:
            raise TimeoutError("made-up timeout")
        return 200, documents[number]
    return transport


def test_only_the_bodies_of_the_flow_are_parsed(spark, odd_dir):
    plan = P.flow_records(spark, odd_dir, "publish_contacts", P.contacts_of)._jdf.queryExecution(
        ).optimizedPlan().toString()
    assert plan.index("parseJson") < plan.index("Join LeftSemi")  # plans list the last step first
