"""Connected components of a graph given as links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.tables import keep


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label) for every node of the links (a, b): the smallest node it is connected to.

    Each step gives a node the smallest label around it and then that label's own label, so
    chains shorten by half; every step is written to the shared folder.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = keep(both.filter("a <> b").distinct(), "edges")
    labels = keep(
        edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("label")),
        "labels",
    )
    while True:
        around = edges.join(labels, edges["b"] == labels["node"]).groupBy("a").agg(
            F.min("label").alias("nearby")
        )
        lower = labels.join(around, labels["node"] == around["a"]).select(
            "node", F.least("label", "nearby").alias("label"), F.col("label").alias("before")
        )
        next_hop = labels.toDF("hop", "hop_label")
        moved = keep(
            lower.join(next_hop, lower["label"] == next_hop["hop"], "left").select(
                "node", F.least("label", "hop_label").alias("label"), "before"
            ),
            "labels",
        )
        labels = moved.select("node", "label")
        if moved.filter("label <> before").isEmpty():
            return labels
