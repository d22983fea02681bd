"""Connected components of a graph too large for one machine, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from beatwise.sources.tables import stored


def _are_stars(pairs: DataFrame) -> bool:
    """Whether every u of `pairs` (u, v) has one v only, and none of these is a u itself."""
    roles = pairs.select(F.col("u").alias("id"), F.lit(1).alias("from"), F.lit(0).alias("to")).unionAll(
        pairs.select("v", F.lit(0), F.lit(1)))
    nodes = roles.groupBy("id").agg(F.sum("from").alias("from"), F.max("to").alias("to"))
    return nodes.agg(F.count_if(F.col("from") + F.col("to") > 1)).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in `links` (src, dst); the component is its smallest id.

    Alternates two steps until every node hangs on the smallest one of its
    component: every node hands its larger neighbours to its smallest one, then
    does the same with its smaller neighbours. The number of rounds grows with
    the logarithm of the longest path, not with its length. Minima are combined
    before each shuffle, so a node with very many links is no burden. Links to
    null are ignored; a link to itself only makes the id appear.
    """
    links = links.select("src", "dst").dropna()
    pairs = links.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct()
    pairs = stored(pairs, "links")
    while not _are_stars(pairs.filter("u <> v")):
        both = pairs.unionAll(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (
            pairs.select(F.col("v").alias("u"), F.col("u").alias("v")).join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        moved = larger.join(least, "u")
        pairs = stored(
            moved.select(F.greatest("v", "m").alias("u"), F.col("m").alias("v"))
            .unionAll(least.select("u", F.col("m").alias("v")))
            .distinct(), "links")
    return (
        pairs.unionAll(pairs.select(F.col("v").alias("u"), F.col("v")))
        .groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component"))
    )
