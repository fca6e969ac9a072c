"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); a component is named by its smallest node.

    Each round points every node's larger neighbours at the smallest node around it,
    then does the same with its smaller ones, which halves distances, so the number of
    rounds grows with the logarithm of the longest path.  Links are kept once each and
    checkpointed per round.  Self-links and repeated links do no harm; links with a
    null end are left out.
    """
    links = _ordered(links.where(F.col("a").isNotNull() & F.col("b").isNotNull())).checkpoint()
    nodes = links.select(F.col("high").alias("node")).union(links.select("low")).distinct()
    seen = None
    while True:
        # Larger neighbours of each node point at the smallest node around it.
        around = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
            links.select("low", "high")
        )
        least = around.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        wide = around.where("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        links = _ordered(wide)
        # Smaller neighbours of each node, and the node itself, point at the smallest of them.
        least = links.groupBy("high").agg(F.min("low").alias("least"))
        near = links.join(least, "high")
        links = _ordered(
            near.select(F.col("low").alias("a"), F.col("least").alias("b")).unionAll(near.select("high", "least"))
        ).checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return nodes.join(links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, as (high, low), without self-links."""
    return links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
