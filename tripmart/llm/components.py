"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.common import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, component).

    `links` has two columns of comparable values. Each round links all neighbours of a node to the
    smallest of them, first the larger ones, then the smaller ones, so that paths shrink until every
    component is a star around its smallest node. The minima are aggregated before the shuffle and
    joined back, so a node with very many links is no task of its own.
    """
    a, b = (F.col(c) for c in links.columns)
    links = cut_lineage(
        links.filter(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = state
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        larger = (
            both.join(least, "high")
            .filter("low > high")
            .select(F.col("low").alias("high"), F.least("high", "least").alias("low"))
            .distinct()
        )
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high")
        links = cut_lineage(
            smaller.select("high", F.col("least").alias("low"))
            .unionByName(smaller.filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low")))
            .distinct()
        )
