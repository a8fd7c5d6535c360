"""Connected components of a graph held in a DataFrame.

Large-star and small-star steps alternate: each node links its larger neighbours, then its smaller
ones, to the least node it knows, until every component is a star around its least node. Nothing
but a count of rows reaches the driver, and each step works on distinct links that a checkpoint
in the cluster's shared folder has saved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node ``u`` to the least of them and itself."""
    if larger:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
        joined = both.where("v > u").join(least.select(F.col("u").alias("node"), "least"), F.col("u") == F.col("node"))
        return joined.select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    joined = links.join(least.select(F.col("u").alias("node"), "least"), F.col("u") == F.col("node"))
    return joined.select(F.col("v").alias("u"), F.col("least").alias("v")).where("u <> v").union(least.select("u", "least")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is the least node reachable.

    Links may point either way and repeat. Links with a null end or from a node to itself are ignored.
    """
    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("a is not null and b is not null and a <> b").distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = _star(_star(links, larger=True), larger=False).checkpoint()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(links.select("v", "v")).distinct()
