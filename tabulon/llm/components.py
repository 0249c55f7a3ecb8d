"""Connected components of a graph of links, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.tables import look_up, written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``links`` (``a``, ``b``).

    Each round gives a node the smallest label among its neighbours and then the label of that
    label, so the distance covered about doubles per round. Minima are combined before the
    shuffle and labels are looked up salted, so a node with very many links is no hot key.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        table = labels.select(F.col("node").alias("of"), F.col("component").alias("label"))
        seen = look_up(both, table, {"b": "of"}, F.col("a"), how="inner").select(F.col("a").alias("node"), "label", F.lit(None).cast("bigint").alias("old"))
        own = labels.select("node", F.col("component").alias("label"), F.col("component").alias("old"))
        least = seen.union(own).groupBy("node").agg(F.min("label").alias("near"), F.max("old").alias("old"))
        jumped = look_up(least, table, {"near": "of"}, F.col("node"), how="inner")
        following = written(jumped.select("node", F.least("near", "label").alias("component"), "old"), "labels")
        labels = following.select("node", "component")
        if following.where("component != old").isEmpty():
            return labels
