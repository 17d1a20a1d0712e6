"""Connected components of the graph between nodes and the items they share (such as contracts and devices).

Every node starts with itself as label.  In a round, an item takes the smallest
label of its nodes, a node the smallest label of its items, and every label is
replaced by the label that its own node has by then.  The last step lets labels
travel in growing leaps, so a long chain needs few rounds.  No pair of nodes is
ever generated.  The label table is written to the shared checkpoint folder each
round, so the lineage stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlog.sources.state import materialize


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, component)`` with the component's smallest node as its id.

    ``nodes``: column ``node``; ``links``: columns ``node`` and ``via`` (a
    shared item such as a device).  Nodes without links are components of
    their own.
    """
    links = materialize(links.select("node", "via").distinct(), "component-links")
    labels = materialize(nodes.select("node", F.col("node").alias("label")).distinct(), "component-labels")
    while True:
        via_label = links.join(labels, "node").groupBy("via").agg(F.min("label").alias("via_label"))
        offered = links.join(via_label, "via").groupBy("node").agg(F.min("via_label").alias("offered"))
        lowered = materialize(
            labels.join(offered, "node", "left").select("node", F.col("label").alias("old"), F.least("label", "offered").alias("label")),
            "component-offers",
        )
        ahead = lowered.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = materialize(
            lowered.join(ahead, "label", "left").select("node", "old", F.least("label", "next").alias("label")), "component-labels"
        )
        if not labels.where("label <> old").limit(1).count():
            return labels.select("node", F.col("label").alias("component"))
        labels = labels.drop("old")
