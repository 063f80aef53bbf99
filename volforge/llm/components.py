"""Connected components of an undirected graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volforge.llm.tables import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable from it, for every id in the links ``a``, ``b``.

    Each round replaces every id by its smallest neighbour (or itself) and drops the links that then join an id to
    itself; a path shrinks by more than half a round. The replacements are then followed back from the last round.
    Only one count per round reaches the driver. Links with a null end are ignored.
    """
    steps = []
    links = stored(links.select("a", "b").where("a != b").distinct(), "links")
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to")).select(F.col("a").alias("id"), "to"), "step")
        steps.append(step)
        moved = links.join(step.select(F.col("id").alias("a"), F.col("to").alias("a_to")), "a")
        moved = moved.join(step.select(F.col("id").alias("b"), F.col("to").alias("b_to")), "b")
        links = stored(
            moved.select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).where("a != b").distinct(), "links"
        )
    if not steps:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = steps.pop().withColumnRenamed("to", "component")
    while steps:
        later = found.select(F.col("id").alias("to"), F.col("component").alias("later"))
        found = steps.pop().join(later, "to", "left").select("id", F.coalesce("later", "to").alias("component"))
    return found
