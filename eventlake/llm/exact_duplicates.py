"""Exact duplicates by digest, with frequent digests taken out of the shuffle.

A text that a large share of all rows repeat would send that share to one
task. So a Misra-Gries summary per task, merged into one of at most
``counters`` digests, names every digest that can hold more than
1/``counters`` of the rows. Their true sizes and winners are then counted
exactly (combined map-side), broadcast - the table never has more than
``counters`` rows - and all other rows of these groups are settled where they
lie. What is left has no large group and goes through an ordinary shuffle.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import ascii_lower

COUNTERS = 1000


def text_digest(text: str):
    """SHA-256 (hex) of the text with A-Z lower-cased; null counts as empty."""
    return F.sha2(ascii_lower(F.coalesce(F.col(text), F.lit(""))).cast("binary"), 256)


def frequent(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` digests, among them each one of over 1/counters of the rows."""

    def summarise(batches):
        held: Counter = Counter()
        for batch in batches:
            held.update(batch.column(0).to_pylist())
            if len(held) > counters:  # lower all by the first count that has no room
                floor = sorted(held.values(), reverse=True)[counters]
                held = Counter({key: n - floor for key, n in held.items() if n > floor})
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())],
            names=["_digest", "n"])

    return (digests.mapInArrow(summarise, "_digest string, n long")
            .groupBy("_digest").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "_digest").limit(counters).select("_digest"))


def mark_copies(rows: DataFrame, digest: str, order: str,
                counters: int = COUNTERS) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to rows grouped by ``digest``.

    The row with the largest ``order`` value of each group is kept; null sorts
    lowest. Of rows that also tie on ``order``, exactly one is kept. ``rows``
    is read three times, so pass a stored table or a cheap scan. Columns of
    ``rows`` named like the added ones are replaced; an empty table gives an
    empty result.
    """
    rows = rows.drop("keep_id", "group_size", "kept")
    digests = rows.select(F.col(digest).alias("_digest"))
    winners = (rows.select(F.col(digest).alias("_digest"), F.col(order).alias("_order"))
               .join(F.broadcast(frequent(digests, counters)), "_digest")
               .groupBy("_digest").agg(F.max("_order").alias("_winner"), F.count("*").alias("_size")))
    # At most ``counters`` rows, by the limit above.
    settled = rows.join(F.broadcast(winners), F.col(digest) == F.col("_digest"), "left")
    wins = F.col(order).eqNullSafe(F.col("_winner"))
    lost = settled.filter(F.col("_size").isNotNull() & ~wins).select(
        *rows.columns, F.col("_winner").alias("keep_id"), F.col("_size").alias("group_size"),
        F.lit(False).alias("kept"))
    group = Window.partitionBy(digest)
    ranked = group.orderBy(F.col(order).desc_nulls_last())
    open_rows = settled.filter(F.col("_size").isNull() | wins).select(
        *rows.columns,
        F.first(order).over(ranked).alias("keep_id"),
        F.coalesce(F.col("_size"), F.count("*").over(group)).alias("group_size"),
        (F.row_number().over(ranked) == 1).alias("kept"))
    return lost.unionByName(open_rows)


def drop_copies(docs: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """``docs`` with one row for each distinct text (A-Z lower-cased, null as empty).

    The row with the greatest ``order`` stays; of rows that repeat it, one. Columns stay as they
    are, whatever their names, and an empty table stays empty.
    """
    names = {column: f"_{n}" for n, column in enumerate(docs.columns)}  # none that marking adds
    rows = docs.toDF(*names.values()).withColumn("_text_digest", text_digest(names[text]))
    return mark_copies(rows, "_text_digest", names[order]).filter("kept").select(
        *names.values()).toDF(*names)
