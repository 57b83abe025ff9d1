"""Connected components of a link table, as Spark joins.

Nodes are ordered by a hash.  In each round every node follows its first
neighbour, if that comes before it, and links are rewritten to the nodes
followed.  A star is gone after two rounds and a chain shrinks by a constant
share, so the rounds grow with the logarithm of the largest component, and no
component is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgate.session import checkpoint_root


def _draw(column: str) -> Column:
    return F.xxhash64(column)


def components(links: DataFrame) -> DataFrame:
    """``links`` (a, b: long) to ``node, root``, one row per linked node.

    All nodes of a component share one root, itself a node of the component.
    Direction, repeats and links of a node to itself make no difference; rows
    with a null end are ignored.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select("a", "b").filter("a <> b").distinct().checkpoint()
    roots = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min_by("b", _draw("b")).alias("b"))
        follow = lowest.select(
            F.col("a").alias("node"), F.when(_draw("b") < _draw("a"), F.col("b")).otherwise(F.col("a")).alias("to")
        ).checkpoint()
        edges = (
            edges.join(follow.toDF("a", "a_to"), "a")
            .join(follow.toDF("b", "b_to"), "b")
            .select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
            .filter("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
            .checkpoint()
        )
        roots = (
            roots.join(follow.toDF("root", "to"), "root", "left")
            .select("node", F.coalesce("to", "root").alias("root"))
            .checkpoint()
        )
    return roots
