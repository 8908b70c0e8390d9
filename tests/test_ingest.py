"""The keyed event table: last-write-wins, streaming ingest, resume and replay."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventlake.operators.decode import accepted, decode_events
from eventlake.operators.latest import apply_event_writes
from eventlake.plans import events as E
from eventlake.schemas import EVENT_TABLE
from eventlake.sources.topic import stream_topic
from helpers import envelope_rows, event, log_df, rows_of, write_log

# One partition, in offset order: insert, another user at the same time,
# replace with a null name, an invalid write that changes nothing, a late insert.
SEQUENCE = [
    event(1, "ann", "click", 1.0, 1000),
    event(2, "bo", "view", 2.0, 1000),
    event(1, None, "purchase", 3.0, 1000),
    event(2, "bo", "click", None, 1000),
    event(1, "ann", "view", 0.0, 5),
]
EXPECTED = [(1, 5, "view", "ann", 0.0), (1, 1000, "purchase", None, 3.0),
            (2, 1000, "view", "bo", 2.0)]
COLS = ["user_id", "timestamp", "action", "username", "value"]


def test_batch_upsert_sequence(spark):
    empty = spark.createDataFrame([], EVENT_TABLE)
    writes = accepted(decode_events(log_df(spark, envelope_rows(SEQUENCE))))
    assert rows_of(apply_event_writes(empty, writes), COLS) == sorted(EXPECTED, key=repr)


def test_ingest_resumes_from_its_state_folder(spark, odd_dir, scratch):
    state = os.path.join(scratch, "state")
    first = rows_of(E.event_ingest(spark, odd_dir, state=state))
    again = E.event_ingest(spark, odd_dir, state=state)
    assert rows_of(again) == first == rows_of(spark.table(E.EVENT_TABLE_NAME).select(*again.columns))


def test_each_folder_has_its_own_created_table(spark, odd_dir, small_dir):
    counts = [E.create_event_table(spark, d).count() for d in (odd_dir, small_dir)]
    assert counts == [spark.read.parquet(f"{d}/stored_events.parquet").count()
                      for d in (odd_dir, small_dir)]


def test_flagship_matches_batch_form(spark, odd_dir):
    from eventlake.plans.common import final_event_table
    assert rows_of(E.event_ingest(spark, odd_dir)) == rows_of(final_event_table(spark, odd_dir))


def test_rejects_plus_accepted_equal_all_messages(spark, odd_dir):
    decoded = E.decode_event_messages(spark, odd_dir)
    rejects = E.event_rejects(spark, odd_dir)
    assert rejects.count() + decoded.filter("valid").count() == decoded.count()
    assert rows_of(rejects) == rows_of(E.event_rejects_batch(spark, odd_dir))


def test_create_table_keeps_rows(spark, odd_dir):
    from eventlake.sources.tables import read_stored_events
    once = rows_of(E.create_event_table(spark, odd_dir))
    assert once == rows_of(E.create_event_table(spark, odd_dir))
    assert once == rows_of(read_stored_events(spark, odd_dir))


def test_merge_outcomes(spark):
    stored = spark.createDataFrame(
        [(1, 1000, "click", "ann", float("nan")), (2, 1000, "view", "bo", 2.0)], EVENT_TABLE)
    msgs = [event(1, "ann", "click", float("nan"), 1000), event(2, "Bo", "view", 2.0, 1000),
            event(3, "cy", "view", 1.0, 1000), event(3, "cy", "view", 1.0, 1000)]
    writes = accepted(decode_events(log_df(spark, envelope_rows(msgs))))
    got = rows_of(E.merge_outcomes(stored, writes))
    assert got == [(1, 1000, 1, "unchanged"), (2, 1000, 1, "updated"), (3, 1000, 2, "inserted")]


def test_preview_and_timeline(spark, odd_dir):
    from eventlake.plans.common import final_event_table
    table = final_event_table(spark, odd_dir)
    first10 = sorted(rows_of(table, COLS))[:10]
    assert rows_of(E.event_table_preview(spark, odd_dir), COLS) == sorted(first10, key=repr)
    tl = E.user_timeline(spark, odd_dir).orderBy("seq").collect()
    ts = [r.timestamp for r in tl]
    assert ts == sorted(ts) and [r.seq for r in tl] == list(range(1, len(tl) + 1))
    want = sorted(r.timestamp for r in table.filter(
        "user_id = 7 AND timestamp >= 1773100800000 AND timestamp < 1773187200000").collect())
    assert ts == want


def test_published_event_table_decodes_back(spark, odd_dir):
    from eventlake.sources.tables import read_stored_events
    pub = E.publish_event_table(spark, odd_dir).collect()
    msgs = [(None, r.payload.encode(), "events", 0, i, None, 0) for i, r in enumerate(pub)]
    from helpers import log_df as to_log
    back = decode_events(to_log(spark, msgs))
    assert back.filter("NOT valid").count() == 0
    assert rows_of(back.select(*COLS)) == rows_of(read_stored_events(spark, odd_dir))


def test_messages_of_one_file_are_spread_over_tasks(spark, scratch):
    folder = write_log(spark, envelope_rows(SEQUENCE * 8), os.path.join(scratch, "log"), 1)
    tasks = []
    (stream_topic(spark, folder, "events", max_files_per_trigger=1).writeStream.trigger(availableNow=True)
     .foreachBatch(lambda batch, _: tasks.append(batch.select(F.spark_partition_id()).distinct().count()))
     .option("checkpointLocation", os.path.join(scratch, "ck")).start().awaitTermination())
    assert len(tasks) == 1 and tasks[0] > 1
