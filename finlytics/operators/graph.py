"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlytics.workspace import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of the links ``a``, ``b``.

    In each round every node points to its smallest neighbour if that is smaller than itself,
    pointers are followed twice, and links are redrawn between the nodes pointed to. Only nodes
    smaller than all their neighbours stay, so their number halves at least. A node's smallest
    neighbour is found by partial sums, whatever its number of links.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a <> b").distinct(), "links")
    labels = None
    while True:
        points = stored(links.groupBy("a").agg(F.min("b").alias("to")), "pointers")
        further = points.select(F.col("a").alias("to"), F.col("to").alias("next"))
        points = stored(points.join(further, "to", "left").select("a", F.coalesce("next", "to").alias("to")),
                       "pointers")
        if labels is None:
            nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
            labels = nodes.withColumn("component", F.col("node"))
        labels = stored(_moved(labels, "component", points), "labels")
        links = stored(_moved(_moved(links, "a", points), "b", points)
                      .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .where("a <> b").distinct(), "links")
        if links.isEmpty():
            return labels


def _moved(table: DataFrame, column: str, points: DataFrame) -> DataFrame:
    """``table`` with the nodes in ``column`` replaced by those that they point to."""
    to = points.select(F.col("a").alias(column), F.col("to").alias("moved_to"))
    return (table.join(to, column, "left")
            .withColumn(column, F.coalesce("moved_to", column)).select(table.columns))
