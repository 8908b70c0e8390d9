"""Connected components of a bipartite graph of items and shared keys.

Items that share a key are linked, transitively. Instead of emitting every
pair of items behind a key (quadratic for a popular key), labels travel
through the keys: each key takes the smallest label of its items, each item
the smallest label of its keys. Labels are items themselves, so each round
also lets an item jump to its label's label (pointer jumping), which halves
the remaining distance along a chain: rounds grow with the logarithm of the
longest chain, not its length. Every step is an aggregation with map-side
combining or a join on the item. The label table is checkpointed each round
to the session's checkpoint folder, so lineage stays short and a lost
executor re-reads a stored round instead of recomputing all of them. The
loop ends when no label changes; it never stops with a partial answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def connected_components(nodes: DataFrame, links: DataFrame, node: str, key: str) -> DataFrame:
    """Return ``node, group_id``: the smallest node of each node's component.

    ``nodes`` holds every node once; ``links`` holds (node, key) pairs.
    """
    checkpoint_root(nodes.sparkSession)
    edges = links.select(F.col(node).alias("_n"), F.col(key).alias("_k")).distinct()
    labels = nodes.select(F.col(node).alias("_n"), F.col(node).alias("_label"))
    while True:
        key_labels = (edges.join(labels, "_n").groupBy("_k")
                      .agg(F.min("_label").alias("_klabel")))
        offered = (edges.join(key_labels, "_k").groupBy("_n")
                   .agg(F.min("_klabel").alias("_offer")))
        proposed = (labels.join(offered, "_n", "left")
                    .select("_n", "_label",
                            F.least("_label", F.coalesce("_offer", "_label")).alias("_step")))
        # Pointer jumping: also take the current label of the proposed label.
        jump = labels.select(F.col("_n").alias("_step"), F.col("_label").alias("_jump"))
        updated = (proposed.join(jump, "_step", "left")
                   .select("_n", F.least("_step", F.coalesce("_jump", "_step")).alias("_new"),
                           "_label"))
        updated = updated.checkpoint(eager=True)
        changed = updated.filter(F.col("_new") != F.col("_label")).limit(1).count()
        labels = updated.select("_n", F.col("_new").alias("_label"))
        if changed == 0:
            return labels.select(F.col("_n").alias(node), F.col("_label").alias("group_id"))
