"""Connected components of links held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import saved


def _between(links: DataFrame) -> DataFrame:
    """Each link between two different vertices once, from the larger (a) to the smaller (b)."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _moved(links: DataFrame, labels: DataFrame) -> DataFrame:
    """The links between the labels of their ends; those within one label are gone."""
    ends = links.join(labels.toDF("a", "to_a"), "a").join(labels.toDF("b", "to_b"), "b")
    return _between(ends.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")))


def components(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The smallest vertex reachable from each linked vertex: vertex, component.

    ``links`` has the columns a and b. ``known`` is the result for earlier
    links, which these come on top of. In each turn a vertex takes the
    smallest vertex it is linked with as its label, then the label of that
    label, so long chains shorten fast. The links then move to the labels of
    their ends, so what a group has settled within itself isn't read again.
    Labels and links are written out between turns and only a count of
    changes reaches the driver.
    """
    alone = links.select(F.explode(F.array("a", "b")).alias("vertex")).distinct().withColumn("component", F.col("vertex"))
    if known is None:
        labels, links = saved(alone, "labels"), saved(_between(links), "links")
    else:
        labels = saved(known.unionByName(alone).groupBy("vertex").agg(F.min("component").alias("component")), "labels")
        links = saved(_moved(links, labels), "links")
    while True:
        nearest = links.groupBy(F.col("a").alias("vertex")).agg(F.min("b").alias("near"))
        closer = labels.join(nearest, "vertex", "left").select(
            "vertex", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jumps = labels.select(F.col("vertex").alias("component"), F.col("component").alias("further"))
        changed = saved(closer.join(jumps, "component", "left").select(
            "vertex", "old", F.least("component", "further").alias("component")), "labels")
        labels = changed.select("vertex", "component")
        if not changed.where("component < old").limit(1).count():
            return labels
        links = saved(_moved(links, labels), "links")
