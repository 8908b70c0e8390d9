"""The command line lists every job and runs one into a new folder."""

from __future__ import annotations

import os

from eventlake.__main__ import jobs, main


def test_jobs_are_listed():
    found = jobs()
    for name in ("event_ingest", "user_sessions", "publish_profiles", "stream_minute_counts"):
        assert name in found


def test_run_one_job(spark, small_dir, scratch):
    out = os.path.join(scratch, "out")
    assert main(["delivery_summary", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
