"""Properties: partition counts do not change results."""

from __future__ import annotations

from eventlake.plans import analytics as A
from eventlake.plans.common import final_event_table
from helpers import rows_of


def test_results_do_not_depend_on_partition_count(spark, odd_dir):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        outs = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            outs.append((rows_of(final_event_table(spark, odd_dir)),
                         rows_of(A.user_sessions(spark, odd_dir))))
        assert outs[0] == outs[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
