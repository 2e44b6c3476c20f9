"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlake.llm.scratch import written


def ends_of_chains(labels: DataFrame) -> DataFrame:
    """Where each node (``a``) gets by following labels (``label``) to one that has itself as label.

    Each step doubles the way, so a chain of n labels needs about log n steps.
    """
    labels = written(labels, "labels")
    while True:
        jump = labels.select(F.col("a").alias("label"), F.col("label").alias("further"))
        next_ = written(labels.join(jump, "label").select("a", F.col("label").alias("old"), F.col("further").alias("label")), "labels")
        labels = next_.select("a", "label")
        if next_.where("old <> label").isEmpty():
            return labels


def components(links: DataFrame) -> DataFrame:
    """The smallest member (``class_id``) of each node's component, for ``links`` (a, b).

    Each round joins every node to its smallest neighbour and all that this one
    is joined to. Only links between the classes found so far go on to the next
    round, in which each class is one node. Two rounds at least halve the nodes.
    """
    links = written(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    classes = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        labels = ends_of_chains(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")))
        if classes is None:
            classes = labels.select(F.col("a").alias("node"), F.col("label").alias("class_id"))
        else:
            joined = classes.join(labels.withColumnRenamed("a", "class_id"), "class_id", "left")
            classes = written(joined.select("node", F.coalesce("label", "class_id").alias("class_id")), "classes")
        for end in ("a", "b"):
            links = links.join(labels.select(F.col("a").alias(end), F.col("label").alias(f"class_{end}")), end)
        between = links.where("class_a <> class_b").select(F.least("class_a", "class_b").alias("a"), F.greatest("class_a", "class_b").alias("b"))
        links = written(between.distinct(), "links")
        if links.isEmpty():
            return classes
