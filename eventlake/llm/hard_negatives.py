"""Hard negatives from shared candidate lists of anchor clusters, exact.

Anchors that point the same way form a cluster. In each block of rows the
candidates are sorted once for a whole cluster, by the greatest inner product
that any member of it can have with them: the angle to the cluster's centre,
less the cluster's own radius. Every member walks that one list and stops as
soon as no later candidate can enter its result. Blocks and packs of anchors
are of fixed size, so a task's memory does not grow with the table.

A first walk finds each anchor's positives, a second its negatives: rows of
another label whose score is a given share of the positive's.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import map_rows, stored
from .vectors import matrix, usable, whole_steps, widest

BLOCK_ROWS = 8192     # candidates in a task, about
PACK_ANCHORS = 4096   # anchors in a task, about
CLUSTER = 64          # anchors in a cluster on average, and at most in one walk
FIRST_STEP = 1024     # candidates of the first stretch of a walk; each next one is twice as long
ANY = 2 ** 62         # beyond every score

FOUND = pa.schema([("anchor_id", pa.int64()), ("slot", pa.int32()), ("vec_id", pa.int64()),
                   ("score", pa.int64())])


def cluster_centres(vectors: np.ndarray, rounds: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Directions of about one centre for :data:`CLUSTER` vectors, and each vector's centre."""
    units = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    count = math.ceil(len(units) / CLUSTER)
    centres = units[np.linspace(0, len(units) - 1, count).astype(int)]
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-300), centres)
    return centres, (units @ centres.T).argmax(1)


def angles(vectors: np.ndarray, lengths: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ centre / np.maximum(lengths, 1e-300), -1, 1))


def walk(members: np.ndarray, lengths: np.ndarray, order: np.ndarray, bounds: np.ndarray,
         rows: np.ndarray, fits, limits: np.ndarray, floors: np.ndarray, wanted: int) -> np.ndarray:
    """Scores of the members along the list, as far as any of them has to walk it.

    ``bounds`` times a member's length caps every later score. A member is done
    when, for each of its limits, ``wanted`` fitting scores at or below it beat the cap or
    the cap is below its floor.
    """
    scores = np.full((len(members), len(order)), -ANY, np.float64)
    alive = np.arange(len(members))
    start, step = 0, FIRST_STEP
    while start < len(order) and len(alive):
        stop = min(start + step, len(order))
        scores[alive, start:stop] = members[alive] @ rows[order[start:stop]].T
        if stop == len(order):
            break
        cap = np.maximum(lengths[alive] * bounds[stop] * (1 + 1e-9), lengths[alive] * bounds[stop]) + 1e-3
        seen = np.where(fits(alive, order[:stop]), scores[alive, :stop], -ANY)
        done = np.ones(len(alive), bool)
        for limit, floor in zip(limits[alive].T, floors[alive].T):
            beating = ((seen > cap[:, None]) & (seen <= limit[:, None])).sum(1)
            done &= (beating >= wanted) | (cap < floor)
        alive, start, step = alive[~done], stop, step * 2
    return scores


def best_in_block(anchors: pa.Table, block: pa.Table, width: int, same_label: bool,
                  wanted: int) -> pa.Table:
    """Each anchor's best rows of one block for every range of scores it asks for."""
    if not anchors.num_rows or not block.num_rows:
        return FOUND.empty_table()
    ids = block["vec_id"].to_numpy()
    by_id = np.argsort(ids, kind="stable")       # so that of equal scores the smaller id is first
    ids, labels = ids[by_id], block["label"].to_numpy()[by_id]
    rows = matrix(block["x"], width)[by_id]
    lengths = np.linalg.norm(rows, axis=1)
    own_ids, own_labels = anchors["anchor_id"].to_numpy(), anchors["anchor_label"].to_numpy()
    vectors = matrix(anchors["anchor_x"], width)
    own_lengths = np.linalg.norm(vectors, axis=1)
    slots = max(1, anchors["limits"].combine_chunks().value_lengths().to_numpy().max(initial=0))
    limits = matrix(anchors["limits"], slots)
    floors = matrix(anchors["floors"], slots)
    asked = anchors["limits"].combine_chunks().value_lengths().to_numpy()
    unused = np.arange(slots) >= asked[:, None]
    limits[unused], floors[unused] = -ANY, ANY

    found: list[tuple] = []
    centres, nearest = cluster_centres(vectors)
    for number, centre in enumerate(centres):
        cluster = np.flatnonzero(nearest == number)
        if not len(cluster):
            continue
        radius = angles(vectors[cluster], own_lengths[cluster], centre).max()
        bounds = lengths * np.cos(np.maximum(angles(rows, lengths, centre) - radius, 0))
        order = np.argsort(-bounds, kind="stable")
        for first in range(0, len(cluster), CLUSTER):
            part = cluster[first:first + CLUSTER]

            def fits(which, candidates):
                equal = own_labels[part[which], None] == labels[candidates]
                return equal & (own_ids[part[which], None] != ids[candidates]) if same_label else ~equal

            scores = walk(vectors[part], own_lengths[part], order, bounds[order], rows, fits,
                          limits[part], floors[part], wanted)
            scores = np.where(fits(np.arange(len(part)), order), scores, -ANY)
            for at, line in zip(part, scores):
                for slot in range(asked[at]):
                    inside = np.flatnonzero((line <= limits[at, slot]) & (line >= floors[at, slot])
                                            & (line > -ANY))
                    if len(inside) > wanted:      # keep all ties of the last place for now
                        least = np.partition(line[inside], -wanted)[-wanted]
                        inside = inside[line[inside] >= least]
                    places = order[inside]
                    ranked = np.lexsort((places, -line[inside]))[:wanted]
                    found.append((np.full(len(ranked), own_ids[at]), np.full(len(ranked), slot),
                                  ids[places[ranked]], line[inside][ranked]))
    if not found:
        return FOUND.empty_table()
    return pa.table([pa.array(np.concatenate(column)).cast(kind) for column, kind in zip(
        zip(*found), FOUND.types)], schema=FOUND)


def best_rows(anchors: DataFrame, rows: DataFrame, width: int, same_label: bool,
              wanted: int) -> DataFrame:
    """``anchor_id``, ``slot``, ``vec_id``, ``score`` and ``rank`` of each anchor's best rows.

    ``anchors`` hold ``anchor_id``, ``anchor_label``, ``anchor_x`` and arrays ``floors`` and
    ``limits``: one range of scores for each slot. Every pack of anchors meets
    every block of rows once.
    """
    packs = max(1, math.ceil(anchors.count() / PACK_ANCHORS))
    blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    left = anchors.withColumn("_pack", F.pmod(F.xxhash64("anchor_id"), F.lit(packs))).withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))
    right = rows.withColumn("_block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
        "_pack", F.explode(F.sequence(F.lit(0), F.lit(packs - 1)).cast("array<bigint>")))

    def task(some: pa.Table, block: pa.Table) -> pa.Table:
        return best_in_block(some, block, width, same_label, wanted)

    keys = ["_pack", "_block"]
    parts = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        task, "anchor_id bigint, slot int, vec_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return parts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= wanted)


def hard_negatives(embeddings: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90) -> DataFrame:
    """Negatives of each anchor and positive, hardest first.

    ``embeddings`` hold ``vec_id`` (unique), ``label`` and ``embedding``; rows without an id
    or label, or whose vector is null or holds a null or non-finite number, take no
    part. ``is_anchor`` is a condition on ``vec_id``. A row's score is its inner product
    with the anchor after each component c became floor(256 * c). An anchor's positives are its best
    ``positives`` other rows of its label; the negatives of a positive are the best
    ``negatives`` rows of other labels that score from ``least`` to ``most`` per cent of
    it. Ties go to the smaller id. Vectors shorter than the longest are filled up with 0.
    Scores are exact up to 2^53.
    """
    rows = stored(embeddings.filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("embedding")).select(
        F.col("vec_id").cast("long"), F.col("label").cast("int"),
        whole_steps("embedding").alias("x")), "whole_vectors")
    width = widest(rows, "x")
    anchors = rows.filter(is_anchor).select(
        F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"),
        F.col("x").alias("anchor_x"))
    everything = anchors.withColumn("floors", F.array(F.lit(-ANY))).withColumn(
        "limits", F.array(F.lit(ANY)))
    best = stored(best_rows(everything, rows, width, True, positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        (F.col("rank") - 1).alias("slot")), "positives")
    # Whole scores s with least * p <= 100 * s <= most * p.
    ranges = best.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct(
        "slot", F.ceil(F.col("positive_score") * least / 100).alias("floor"),
        F.floor(F.col("positive_score") * most / 100).alias("limit")))).alias("_ranges"))
    asking = anchors.join(ranges, "anchor_id").select(
        "*", F.col("_ranges.floor").alias("floors"), F.col("_ranges.limit").alias("limits")).drop("_ranges")
    return best_rows(asking, rows, width, False, negatives).join(best, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
