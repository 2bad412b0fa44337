"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.frames import stored


def components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (columns ``a``, ``b``) that has a link: ``node`` and the smallest node it reaches, ``component``.

    Each round hangs the neighbours of a node on the smallest of them, first for larger neighbours, then
    for smaller ones, until every component is a star around its smallest node.  That takes a number
    of rounds logarithmic in the longest chain.  Minima are taken before joining, so a node with very many
    links costs its tasks no more than others; every round is stored, so none is repeated.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        lowest = links.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("m"))
        links = links.join(lowest, "v", "left").select("u", F.coalesce("m", "v").alias("v")).distinct()
        lowest = links.groupBy("u").agg(F.min("v").alias("m"))
        moved = links.join(lowest, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        links = stored(moved.select("e.u", F.col("e.m").alias("v")).filter("u > v").distinct(), "links")
