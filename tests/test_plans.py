"""Physical plans: one parse on the event path, filters at the scan, no Python
in the reports (Python runs only in the HTTP fetcher and the row sink)."""

from __future__ import annotations

import pytest

from eventlake.sources.http import fetch_documents
from eventlake.plans import analytics as A
from eventlake.plans import blocks as B
from eventlake.plans import delivery as D
from eventlake.plans import events as E
from eventlake.plans import log as L
from eventlake.plans import profiles as P
from eventlake.plans.common import final_event_table

PYTHON_NODES = ("PythonUDF", "MapInPandas", "ArrowEvalPython", "BatchEvalPython",
                "FlatMapGroupsInPandas", "PythonMapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_final_table_parses_once_and_pushes_topic_filter(spark, odd_dir):
    plan = _plan(final_event_table(spark, odd_dir))
    assert plan.count("from_json") == 1
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,events)]" in plan


@pytest.mark.parametrize("job", [
    E.decode_event_messages, E.event_batch_status, E.event_table_preview,
    A.user_action_totals, A.daily_action_summary, A.top_users_by_value, A.user_sessions,
    A.action_transitions, A.user_rolling_value_7d, L.hot_key_report, L.payload_field_census,
    L.duplicate_log_rows, L.key_rewrite_report, D.delivery_reconciliation,
    P.document_path_coverage, P.api_retry_outcomes, P.response_latency_summary,
    B.strict_profiles, B.lenient_profiles, B.contacts, B.document_leaves,
], ids=lambda f: f.__name__)
def test_reports_stay_in_the_jvm(spark, odd_dir, job):
    plan = _plan(job(spark, odd_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_fetcher_is_the_python_step(spark, small_dir):
    assert "MapInPandas" in _plan(fetch_documents(P.requests_table(spark, small_dir)))
