"""Joins that treat frequent keys apart give the plain join's rows, and no task holds a frequent key."""

import pytest
from pyspark.sql import functions as F

from inkwell.operators.joins import frequent_keys, join_by_key


@pytest.fixture(scope="module")
def facts(spark):
    """Half of the facts belong to one customer, a tenth to none."""
    return spark.range(20_000).select("id", F.when(F.col("id") % 2 == 0, "hot").when(F.col("id") % 10 == 1, None)
                                      .otherwise(F.concat(F.lit("c"), F.col("id") % 3000)).alias("CustomerID"))


@pytest.fixture(scope="module")
def customers(spark):
    return spark.range(0, 3000, 3).select(F.concat(F.lit("c"), "id").alias("CustomerID"), F.col("id").alias("n")).union(
        spark.sql("select 'hot', -1 union all select null, -2"))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_same_rows_as_a_plain_join(facts, customers, how):
    got, want = join_by_key(facts, customers, "CustomerID", how), facts.join(customers, "CustomerID", how)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_frequent_keys_are_few(facts):
    assert frequent_keys(facts, "CustomerID") == ["hot"]
    assert frequent_keys(facts.limit(0), "CustomerID") == []


def test_facts_of_a_frequent_key_stay_spread(spark, facts, customers):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = join_by_key(facts.repartition(8), customers, "CustomerID")
        sizes = joined.filter("CustomerID = 'hot'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert max(r["count"] for r in sizes) < 10_000 / 4
