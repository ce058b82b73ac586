"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import tables


def components(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of the links ``a, b``; the label is the component's smallest node.

    Each round takes the smallest label among the neighbours and then the
    label of that label, so chains shorten by half; every round's labels are
    written to the shared folder.  No component is ever gathered in one task.
    """
    edges = tables.saved(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "edges")
    labels = tables.saved(edges.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.col("a")).alias("label")), "labels")
    while True:
        near = edges.join(labels.withColumnRenamed("node", "b"), "b") \
            .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        better = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("lower"))
        onward = labels.select(F.col("node").alias("lower"), F.col("label").alias("onward"))
        after = tables.saved(better.join(onward, "lower").select(
            "node", F.least("lower", "onward").alias("label"),
            (F.least("lower", "onward") != F.col("label")).alias("moved")), "labels")
        if not after.where("moved").limit(1).count():
            return after.select("node", "label")
        labels = after.select("node", "label")
