"""Connected components of an edge list that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.llm.text import materialize


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``: long) with the smallest node it reaches.

    Returns ``node``, ``root``; the roots themselves have no row. Alternates the large-star and
    small-star steps: each re-hangs neighbours on the smallest node seen, so the edge list never
    grows beyond its first size and a hub's neighbours are only ever reduced by a minimum, never
    gathered. Rounds grow with the logarithm of the longest path. An empty edge list gives no rows.
    """
    links = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while seen != (seen := _signature(links)):
        links = materialize(_small_star(_large_star(links)))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _signature(links: DataFrame) -> tuple:
    """One row that tells two edge lists apart."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest node of its neighbourhood."""
    both = links.union(links.select("b", "a"))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    rest = links.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return low.select("a", F.col("low").alias("b")).union(rest).distinct()
