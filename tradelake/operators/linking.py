"""Clusters of notes linked through shared trade ids (connected components).

Two notes are linked when some row of each carries the same trade id.
Instead of emitting every pair of notes that share an id, each id links its
notes to one hub (the least note carrying it), so the edge count is at most
the number of rows. Components are then found by min-label propagation with
pointer jumping: every round each note takes the least label among itself
and its neighbours, then the label of its label. Rounds repeat until no
label changes; each round's labels are checkpointed to reliable storage so
the plan does not grow with the number of rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.keys import trade_hashes

TASK_ROWS = 100_000


def note_links(silver: DataFrame) -> DataFrame:
    """Edges ``(src, dst)`` between notes that share a trade id, as star edges to a hub."""
    hashes = trade_hashes()
    trade = silver.select(*hashes).columns
    rows = silver.select(*hashes, "source_file").distinct()
    hubs = rows.groupBy(*trade).agg(
        F.min("source_file").alias("hub"), F.count(F.lit(1)).alias("_notes")
    ).where(F.col("_notes") >= 2)
    star = rows.join(hubs.select(*trade, "hub"), trade).where(
        F.col("source_file") != F.col("hub")
    )
    return star.select(F.col("source_file").alias("src"), F.col("hub").alias("dst")).distinct()


def connected_components(edges: DataFrame, checkpoint: bool = True) -> DataFrame:
    """``(node, label)`` for every node of ``edges``; label is the least node of its component.

    Labels spread to neighbours and jump along their own labels, so the number
    of rounds grows with the logarithm of the longest path. Each round is
    stored once, which also cuts its lineage, in as many files as its rows need
    and not one for every shuffle partition. Labels are joined by merging, as
    there may be too many to broadcast from the driver round after round.
    """
    # Both directions of an edge come from one row, so that the edges are worked out once.
    ways = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = edges.select(F.explode(ways).alias("way")).select("way.*")
    if checkpoint:
        both = both.checkpoint()
        tasks = max(edges.sparkSession.sparkContext.defaultParallelism, math.ceil(both.count() / TASK_ROWS))
        both = both.coalesce(tasks)
    labels = both.groupBy(F.col("src").alias("node")).agg(
        F.least(F.min("dst"), F.first("src")).alias("label")
    )
    if checkpoint:
        labels = labels.coalesce(tasks).checkpoint()
    while True:
        # Least label among the node and its neighbours.
        spread = (
            both.join(labels.select(F.col("node").alias("dst"), F.col("label").alias("nlabel")).hint("merge"), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(F.min("nlabel").alias("nlabel"))
        )
        stepped = labels.join(spread.hint("merge"), "node").select(
            "node", F.col("label").alias("before"), F.least("label", "nlabel").alias("label")
        )
        # Pointer jumping: a node adopts its label's label.
        jumps = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = stepped.join(jumps.hint("merge"), "label", "left").select(
            "node", "before", F.least("label", F.coalesce("next", "label")).alias("label")
        )
        if checkpoint:
            labels = labels.coalesce(tasks).checkpoint()
        changed = not labels.where(F.col("label") != F.col("before")).isEmpty()
        labels = labels.select("node", "label")
        if not changed:
            return labels


def linked_notes(silver: DataFrame, checkpoint: bool = True) -> DataFrame:
    """One row per note in a cluster of two or more notes, with the cluster's least note."""
    comps = connected_components(note_links(silver), checkpoint=checkpoint)
    sizes = comps.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "label").select(
        F.col("node").alias("source_file"), F.col("label").alias("cluster"), "cluster_size"
    )
