"""Writing rows to an outside store: a row that fails is reported, the others are written."""

from __future__ import annotations

import os

from eventlake.plans.events import stream_external_store
from eventlake.sinks.external import check_rows, write_rows
from eventlake.sources.topic import read_topic
from eventlake.streaming.external import StoreWriter
from helpers import envelope_rows, event, write_log


def test_failing_rows_are_reported_and_the_others_written(spark, scratch):
    class FolderStore:
        """A made-up store client that appends to one file and refuses negative values."""

        def prepare(self, statement):
            self.file = open(os.path.join(scratch, f"{os.getpid()}-{id(self)}"), "a")
            return statement

        def execute(self, prepared, values):
            if values[1] < 0:
                raise ValueError("negative")
            self.file.write(f"{prepared} {values[0]} {values[1]}\n")

        def shutdown(self):
            self.file.close()

    rows = spark.createDataFrame([(k, v) for k in range(5) for v in (3, -1, 2)], "k long, v long")
    got = write_rows(rows, FolderStore, "put", ["k", "v"], ["k"], order=["v"]).collect()
    assert sorted((r.k, r.v, r.ok, r.error) for r in got) == sorted(
        (k, v, v > 0, None if v > 0 else "ValueError: negative") for k in range(5) for v in (3, -1, 2))
    written = [line.split() for name in os.listdir(scratch) for line in open(os.path.join(scratch, name))]
    assert sorted(map(tuple, written)) == [("put", str(k), str(v)) for k in range(5) for v in (2, 3)]
    for k in range(5):
        assert [v for _, key, v in written if key == str(k)] == ["2", "3"]


def test_rows_that_a_store_would_refuse(spark):
    rows = spark.createDataFrame([("1", "2.5"), (None, "1"), ("x", None), ("2", None), ("3", "y")],
                                 "k string, v string")
    got = check_rows(rows, {"k": "int", "v": "double"}, ["k"]).collect()
    assert [(r.ok, r.error) for r in got] == [
        (True, None), (False, "k is null"), (False, "k is no int"), (True, None), (False, "v is no double")]


def folder_store(folder):
    """Makes clients of a made-up store: one file for each key, replaced by every insert."""
    def connect():
        class Store:
            def prepare(self, statement):
                return statement

            def execute(self, prepared, values):
                if values[0] == 3:
                    raise ValueError("made-up refusal")
                with open(os.path.join(folder, f"{values[0]}-{values[1]}"), "w") as file:
                    file.write(str(values[3]))

            def shutdown(self):
                pass
        return Store()
    return connect


def test_a_stream_keeps_the_store_current_and_goes_on_after_failures(spark, scratch):
    log, store = os.path.join(scratch, "event_messages.parquet"), os.path.join(scratch, "store")
    os.makedirs(store)
    sent = [event(1, "a"), event(3, "b"), "no", event(1, "c"), event(2, "d"), event(2, "e")]
    write_log(spark, envelope_rows(sent[:4]), log)

    def run():
        return stream_external_store(spark, scratch, folder_store(store), f"{scratch}/state").collect()

    assert sorted((r.user_id, r.username, r.ok, r.error) for r in run()) == [
        (1, "c", True, None), (3, "b", False, "ValueError: made-up refusal")]
    write_log(spark, envelope_rows(sent[4:], start_offset=4), log)
    assert len(run()) == len(run()) == 3
    assert {name: open(os.path.join(store, name)).read() for name in os.listdir(store)} == {
        "1-1000": "c", "2-1000": "e"}
    # The same batch again, as after a crash: its outcomes are stored, so nothing is sent.
    os.rename(store, f"{store}-moved")
    job = StoreWriter(f"{scratch}/state/outcomes", f"{scratch}/state/checkpoint", folder_store(store))
    job.process(read_topic(spark, log), 0)
    assert len(job.outcomes(spark).collect()) == 3
