"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import materialise


def _nearest(links: DataFrame) -> DataFrame:
    """The smallest node next to each node; pre-aggregated, then written for a splittable join."""
    return materialise(links.groupBy("u").agg(F.min("v").alias("m")), "component-minima")


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node it knows."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = F.least("u", "m")
    return both.where("v > u").join(_nearest(both), "u").select(F.col("v").alias("u"), lowest.alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang the smaller neighbours of a node, and the node, on the smallest of them."""
    lowest = _nearest(links)
    moved = links.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label each linked node with the smallest node that it reaches.

    ``links`` holds undirected links in columns ``a`` and ``b``; loops, repeated
    links and links with a NULL end say nothing.  Returns node and component_id,
    one row per node with a link to another node; an empty table gives none.
    Each step pre-aggregates per node and writes its links to the shared folder,
    so a node with very many links is never gathered in one task.
    """
    links = materialise(links.where(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "component-links")
    state = _state(links)
    while state[0]:
        links = materialise(_small_star(materialise(_large_star(links), "component-links")), "component-links")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component_id")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component_id")).unionByName(roots)
