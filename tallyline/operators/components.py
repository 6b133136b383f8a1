"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.session import stored


def components(links: DataFrame) -> DataFrame:
    """Each node of ``links`` (``a``, ``b``) with the smallest node it is connected to: ``a``, ``label``.

    Every round takes the smallest label among the neighbours and then the label
    of that label, so that long chains shrink geometrically. Each round is
    written, and the rounds end when no label changes.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).repartition("a"), "component-links")
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")), "component-labels")
    while True:
        near = (
            both.join(labels.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("label").alias("near"))
            .join(labels, "a").select("a", "label", F.least("near", "label").alias("next"))
        )
        jump = labels.select(F.col("a").alias("next"), F.col("label").alias("far"))
        step = stored(
            near.join(jump, "next", "left")
            .select("a", F.least("next", "far").alias("label"), (F.least("next", "far") < F.col("label")).alias("moved")),
            "component-labels",
        )
        labels = step.select("a", "label")
        if step.where("moved").isEmpty():
            return labels
