"""Joining facts to a table with one row per key, where some keys hold very many facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT_SHARE = 0.001


def frequent_keys(facts: DataFrame, key: str, share: float = FREQUENT_SHARE) -> list:
    """The keys that hold more than ``share`` of the rows each: 1 / ``share`` keys at most."""
    counts = facts.filter(F.col(key).isNotNull()).groupBy(key).count()
    least = facts.agg(F.count(F.lit(1)) * share).scalar()
    return [row[0] for row in counts.filter(F.col("count") > least).select(key).collect()]


def join_by_key(facts: DataFrame, table: DataFrame, key: str, how: str = "left",
                share: float = FREQUENT_SHARE) -> DataFrame:
    """``facts`` joined to ``table`` by ``key`` (``inner`` or ``left``), without a task that holds all facts of a frequent key.

    The rows of ``table`` for frequent keys are few, so they go to all tasks and their facts stay where they are,
    as do facts without a key. Only the others are dealt by key. ``table`` has one row per key.
    """
    keys = frequent_keys(facts, key, share)
    # Facts without a key stay too: dealt by key, they would all meet in one task.
    apart = F.col(key).isNull() | F.col(key).isin(keys)
    few = table.filter(F.col(key).isin(keys))
    return (facts.filter(apart).join(F.broadcast(few), key, how)
            .unionByName(facts.filter(~apart).join(table, key, how)))
