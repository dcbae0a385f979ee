"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewkit.llm.stored import stored


def _point_at_least(links: DataFrame, upwards: bool) -> DataFrame:
    """Join each node's neighbours to the least node around it.

    With ``upwards`` only neighbours above the node move (every node keeps its
    own links to lower ones elsewhere); otherwise those below it and the node.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if upwards else both.filter(F.col("b") < F.col("a"))
    least = around.groupBy("a").agg(F.min("b").alias("least"))
    least = least.withColumn("least", F.least("least", "a"))
    moved = around.join(least, "a").select(
        F.col("b").alias("x"), F.col("least").alias("y"), F.col("a").alias("centre")
    )
    if upwards:
        pairs = moved.filter(F.col("x") > F.col("centre")).select("x", "y")
    else:
        centres = least.select(F.col("a").alias("x"), F.col("least").alias("y"))
        pairs = moved.select("x", "y").unionByName(centres)
    ordered = pairs.filter(F.col("x") != F.col("y"))
    return ordered.select(F.col("y").alias("a"), F.col("x").alias("b"))


def _only_stars(links: DataFrame) -> bool:
    """Whether every node is either a centre or the upper end of a single link."""
    ends = F.array(
        F.struct(F.col("a").alias("node"), F.lit(0).alias("upper")),
        F.struct(F.col("b").alias("node"), F.lit(1).alias("upper")),
    )
    nodes = links.select(F.inline(ends)).groupBy("node").agg(F.max("upper").alias("upper"), F.count(F.lit(1)).alias("n"))
    return nodes.filter("upper = 1 and n > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its least node.

    Each pass links neighbours to the least node around them, which at least
    halves the distance to it, so the number of passes grows with the logarithm
    of a component's length. Nulls and self-links are ignored.
    """
    current = links.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    current = stored(current, "links")
    while not _only_stars(current):
        # Stored in between: each half reads its links several times, and one plan of both would multiply them.
        upper = stored(_point_at_least(current, True), "links")
        current = stored(_point_at_least(upper, False).distinct(), "links")
    stars = current.select(F.col("b").alias("node"), F.col("a").alias("component"))
    centres = current.select(F.col("a").alias("node"), F.col("a").alias("component"))
    return stars.unionByName(centres.distinct())
