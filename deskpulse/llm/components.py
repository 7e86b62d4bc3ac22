"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.storage import saved


def _hook(links: DataFrame, to_larger: bool) -> DataFrame:
    """Point the neighbours of each node (only larger or only smaller ones) to its smallest neighbour."""
    if to_larger:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    roots = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("root", F.least("a", "least")).drop("least")
    near = links.join(roots, "a")
    moved = near.filter("b > a") if to_larger else near
    hooked = moved.select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not to_larger:
        hooked = hooked.union(roots.select("a", F.col("root").alias("b")))
    return hooked.filter("a <> b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)`` that isn't the smallest of its component.

    Each round points nodes to the smallest neighbour, first among larger ones,
    then among smaller ones, until every component is a star around its
    smallest node. The number of rounds grows with the logarithm of a
    component's size. Nothing but a checksum reaches the driver.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = saved(links, "components"), None
    while True:
        check = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if check == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = check
        links = saved(_hook(_hook(links, True), False), "components")
