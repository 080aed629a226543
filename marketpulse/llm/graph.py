"""Connected components of an undirected graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.common import stored


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it."""
    if larger_only:
        around = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = around.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
        links = edges.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            smallest)
    return links.where("u > v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` but the smallest ones.

    Larger and then smaller neighbours are linked to the smallest one around them
    until nothing changes, which takes a number of passes logarithmic in the longest
    chain. Each pass is written to the shared folder.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    current = stored(
        edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "components")
    state = None
    while True:
        now = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
        if now == state or not now[0]:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
        current = stored(_to_smallest(_to_smallest(current, True), False), "components")
