"""Connected components of links held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from inkwell.llm.staging import staged


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for each node but the
    smallest of its component.

    ``links`` has two long columns, ``a`` and ``b``, linked either way; nulls and loops link
    nothing. Each round points the neighbours of a node at the smallest of them, first the
    larger neighbours, then the smaller ones, until every component is a star. Both steps are
    minima and joins, so a node with very many links is combined before the shuffle and split
    by Spark's handling of skewed joins. The number of rounds grows with the logarithm of the
    longest chain.
    """
    now = staged(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                 .filter("a is not null and b is not null and high > low").distinct(), "links")
    seen = _sum(now)
    while seen[0]:
        both = now.union(now.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
        stars = (both.join(least, "high").filter("low > high")
                 .select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .union(least.filter("least < high").select("high", F.col("least").alias("low")))
                 .distinct())
        lowest = stars.groupBy("high").agg(F.min("low").alias("least"))
        now = staged(stars.join(lowest, "high")
                     .select(F.explode(F.array("high", "low")).alias("high"), "least")
                     .filter("high > least").select("high", F.col("least").alias("low"))
                     .distinct(), "links")
        last, seen = seen, _sum(now)
        if seen == last:
            break
    return now.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _sum(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return row[0], row[1]
