"""Even shards by histogram sort, in DataFrame operations only.

Rows are ordered by a 64-bit key and then by id. To cut that order into shards
of equal weight, each round counts the exact weight in bins between candidate
boundaries and opens only the bin in which a shard's target falls, until every
boundary is within tolerance. Rounds read narrow rows and return a few
thousand sums; only after the last one are the rows exchanged, once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 12  # each round splits an open bin into 2**BITS parts
LOWEST = -(2 ** 63)


def boundaries(rows: DataFrame, levels: list[Column], size: Column, shards: int,
               tolerance: float) -> list[tuple]:
    """Upper boundaries of the first ``shards - 1`` shards.

    ``levels`` are 64-bit integer sort keys, most significant first; a
    boundary is a tuple of one value a level, and belongs to the next shard.
    A later level is only probed inside a key too heavy to stay whole.
    """
    total = rows.agg(F.sum(size)).first()[0] or 0
    allowed = tolerance * total / shards
    # A boundary still open: its target weight, the weight below its bin, and the bin.
    found: dict[int, tuple] = {}
    bins = {s: (0, ()) for s in range(1, shards)}
    for level, key in enumerate(levels):
        starts = {s: (below, prefix, LOWEST) for s, (below, prefix) in bins.items()}
        width = 64
        while width and starts:
            span, width = 1 << width, max(0, width - BITS)
            step = 1 << width
            # Values of this level in the open bins, numbered from each bin's start.
            opened = {(prefix, low): None for _, prefix, low in starts.values()}
            inside = [(prefix, low, reduce(
                lambda a, b: a & b, [levels[i] == v for i, v in enumerate(prefix)],
                (key >= low) & (key <= low + span - 1)))
                for prefix, low in opened]
            which = reduce(lambda when, x: when.when(x[1][2], x[0]), enumerate(inside), F)
            part = F.shiftright(key, width) if width else key
            sums = (rows.select(which.alias("_bin"), part.alias("_part"), size.alias("_size"))
                    .filter("_bin is not null").groupBy("_bin", "_part")
                    .agg(F.sum("_size").alias("_size")).collect())
            weights: dict[int, list] = {n: [] for n in range(len(inside))}
            for row in sorted(sums, key=lambda r: (r["_bin"], r["_part"])):
                weights[row["_bin"]].append((row["_part"], row["_size"]))
            numbers = {(prefix, low): n for n, (prefix, low, _) in enumerate(inside)}
            narrowed = {}
            for s, (below, prefix, low) in starts.items():
                target = total * s / shards
                for number, weight in weights[numbers[prefix, low]]:
                    first = number << width
                    if below + weight > target:
                        break
                    below += weight
                else:  # nothing above the target: the boundary is the end of the bin
                    found[s] = (*prefix, first + step) if weights[numbers[prefix, low]] else (
                        *prefix, low)
                    continue
                if target - below <= allowed:
                    found[s] = (*prefix, first)
                elif below + weight - target <= allowed:
                    found[s] = (*prefix, first + step)
                else:
                    narrowed[s] = (below, prefix, first)
            starts = narrowed
        bins = {s: (below, (*prefix, low)) for s, (below, prefix, low) in starts.items()}
    for s, (_, prefix) in bins.items():  # one row outweighs the tolerance: cut before it
        found[s] = prefix
    return [found[s] for s in range(1, shards)]


def at_or_above(levels: list[Column], boundary: tuple) -> Column:
    """Whether a row's keys are at or above ``boundary`` in the sort order."""
    if boundary[0] >= 2 ** 63:
        return F.lit(False)
    above = levels[0] >= F.lit(boundary[0])
    if len(boundary) > 1:
        above = (levels[0] > F.lit(boundary[0])) | (
            (levels[0] == F.lit(boundary[0])) & at_or_above(levels[1:], boundary[1:]))
    return above


def shard_rows(rows: DataFrame, key: str, row_id: str, size: str, shards: int = 40,
               tolerance: float = 0.005, lanes: int = 64) -> DataFrame:
    """Add ``shard`` and ``slot`` so that the shards' sums of ``size`` are near equal.

    ``key`` and ``row_id`` are longs, null counting as the lowest value. Rows
    of one key share a shard unless the key weighs more than the tolerance (a
    share of a shard's weight) where a boundary falls. Slots number each
    shard's rows from 0 without gaps; rows equal in key and id take
    neighbouring slots in any order. Columns named ``shard`` or ``slot`` are
    replaced. ``rows`` is read once a round: pass a stored, narrow table.
    """
    rows = rows.drop("shard", "slot")
    levels = [F.coalesce(F.col(c), F.lit(LOWEST)) for c in (key, row_id)]
    cuts = boundaries(rows, levels, F.coalesce(F.col(size), F.lit(0)), shards, tolerance)
    shard = reduce(lambda a, b: a + b, [at_or_above(levels, cut).cast("int") for cut in cuts],
                   F.lit(0))
    # Lanes spread a shard over several tasks; a lane's first slot follows from the counts.
    lane = F.pmod(F.xxhash64(row_id, key), F.lit(lanes))
    placed = rows.withColumn("shard", shard).withColumn("_lane", lane)
    before = Window.partitionBy("shard").orderBy("_lane").rowsBetween(
        Window.unboundedPreceding, -1)
    firsts = (placed.groupBy("shard", "_lane").agg(F.count("*").alias("_n"))
              .select("shard", "_lane", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")))
    order = Window.partitionBy("shard", "_lane").orderBy(key, row_id)
    numbered = placed.withColumn("_row", F.row_number().over(order))
    # One row for each shard and lane: bounded by the two parameters.
    return (numbered.join(F.broadcast(firsts), ["shard", "_lane"])
            .withColumn("slot", F.col("_first") + F.col("_row") - 1)
            .select(*rows.columns, "shard", "slot"))


def write_shards(rows: DataFrame, path: str) -> None:
    """Write sharded rows to one folder a shard, in slot order within each file."""
    rows.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard").parquet(path)
