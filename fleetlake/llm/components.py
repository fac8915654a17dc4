"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.sources.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (columns ``a``, ``b``).

    Returns ``node``, ``component``, one row per node that has a link to
    another node. Alternates two star steps until the links no longer change:
    each node's larger neighbours move to its smallest neighbour, then each
    node's smaller neighbours do. A chain of n links takes about log n passes.
    """
    high, low = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")
    links = stored(links.where("a <> b").select(high, low).distinct(), "components")
    seen = None
    while True:
        both = links.union(links.select("to", "node"))
        smallest = both.groupBy("node").agg(F.least(F.min("to"), "node").alias("least"))
        large = both.where("to > node").join(smallest, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        large = large.where("node <> to").distinct()
        smallest = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(smallest, "node")
        small = small.select(F.when(F.col("to") == F.col("least"), F.col("node")).otherwise(F.col("to")).alias("node"), F.col("least").alias("to"))
        links = stored(small.where("node <> to").distinct(), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select("node", F.col("to").alias("component"))
        seen = state
