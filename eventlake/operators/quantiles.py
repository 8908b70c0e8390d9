"""Exact order statistics of an integer column per group, without holding a
whole group in one task.

The k-th smallest value is found in two steps. First, values are counted per
group in logarithmic bins (1,024 per doubling, each about 0.07% wide); the
bin holding rank k follows from a running total over the group's occupied
bins (at most 65,536 for 64-bit values). Second, only the values inside that
one narrow bin are counted exactly, so no task sorts a large share of a
group. Every step is an aggregation
with map-side combining, so a large group costs no more than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .stage import materialize

_BINS_PER_OCTAVE = 1024


def _bin(v) -> F.Column:
    mag = F.floor(F.log2(F.abs(v).cast("double") + F.lit(1.0)) * F.lit(_BINS_PER_OCTAVE))
    return F.when(v < 0, -mag - F.lit(1)).otherwise(mag)


def kth_smallest(df: DataFrame, group: Sequence[str], value: str,
                 ranks: dict[str, F.Column]) -> DataFrame:
    """Per group, the value at 1-based rank ``ranks[name]`` (a Column of ``n``).

    ``ranks`` maps an output column name to an expression of ``n``, the
    group's count of non-null values, e.g. ``{"median": F.ceil(F.col("n") / 2)}``.
    Group columns may be null; a null forms its own group.
    """
    group = list(group)
    # One non-null join key per group, so null group values still match.
    gkey = F.to_json(F.struct(*[F.col(c) for c in group]), {"ignoreNullFields": "false"})
    vals = materialize(df.filter(F.col(value).isNotNull()).select(
        *group, gkey.alias("_g"), F.col(value).alias("_v")))
    sizes = vals.groupBy("_g", *group).agg(F.count(F.lit(1)).alias("n"))
    wanted = sizes.select("_g", *[r.cast("long").alias(f"_k_{name}") for name, r in ranks.items()])
    binned = vals.select("_g", "_v", _bin(F.col("_v")).alias("_bin"))
    bin_counts = binned.groupBy("_g", "_bin").agg(F.count(F.lit(1)).alias("_c"))
    cum = bin_counts.withColumn(
        "_cum", F.sum("_c").over(Window.partitionBy("_g").orderBy("_bin")))
    # All requested ranks at once: one target bin per (group, rank).
    targets = None
    for name in ranks:
        k = F.col(f"_k_{name}")
        t = (cum.join(wanted.select("_g", f"_k_{name}"), "_g")
             .filter((F.col("_cum") >= k) & (F.col("_cum") - F.col("_c") < k))
             .select("_g", "_bin", F.lit(name).alias("_rank"),
                     (k - (F.col("_cum") - F.col("_c"))).alias("_r")))
        targets = t if targets is None else targets.unionByName(t)
    in_bin = (binned.join(targets, ["_g", "_bin"])
              .groupBy("_g", "_rank", "_v", "_r").agg(F.count(F.lit(1)).alias("_vc")))
    picked = (in_bin.withColumn(
                  "_vcum", F.sum("_vc").over(Window.partitionBy("_g", "_rank").orderBy("_v")))
              .filter((F.col("_vcum") >= F.col("_r"))
                      & (F.col("_vcum") - F.col("_vc") < F.col("_r")))
              .groupBy("_g").pivot("_rank", list(ranks)).agg(F.first("_v")))
    out = sizes.join(picked, "_g", "left")
    return out.drop("_g")
