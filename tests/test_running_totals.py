"""Running totals per group, with the group's attributes, deal the rows once."""

from pyspark.sql import functions as F

from inkwell.operators import analytics
from inkwell.operators.windows import running_by_group

ORDERS = "OrderID string, OrderDate date, CustomerID string, BookID string, TotalAmount double"


def test_attributes_reach_each_group_split_over_ranges(spark):
    # "a" fills several ranges, "b" has no attributes and some rows have no group.
    df = spark.range(60).selectExpr("element_at(array('a', 'a', 'a', 'b', null), int(id % 5) + 1) g", "id", "1.0D v")
    about = spark.createDataFrame([("a", "first"), ("c", "unused"), (None, "nobody's")], "g string, label string")
    got = running_by_group(df, ["g"], [F.col("id")], {"total": "v"}, "seq", 6, about).orderBy("id").collect()
    seen = {}
    for r in got:
        seen[r.g] = seen.get(r.g, 0) + 1
        assert (r.seq, r.total, r.label) == (seen[r.g], seen[r.g], "first" if r.g == "a" else None)
    assert seen == {"a": 36, "b": 12, None: 12}


def test_order_lines_are_dealt_once_for_totals_and_customers(spark):
    orders = spark.range(50).selectExpr("string(id) OrderID", "date'2025-01-01' OrderDate", "string(id % 7) CustomerID",
                                        "'B' BookID", "1.0D TotalAmount")
    books = spark.createDataFrame([("B", "x", "x", "x", "x")], "BookID string, Genre string, SubGenre string, ImprintName string, Format string")
    customers = spark.createDataFrame([("1", "x", "x", "x")], "CustomerID string, CustomerType string, Region string, Country string")
    lifetime = spark.createDataFrame([("1", "Gold")], "CustomerID string, value_segment string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        fact = analytics.sales_fact(orders, F.broadcast(books), customers, lifetime)
        plan = fact._jdf.queryExecution().executedPlan()
        dealt = [x for x in plan.toString().splitlines() if "Exchange hashpartitioning" in x]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len([r for r in fact.collect() if r.value_segment == "Gold"]) == 7
    assert len(dealt) == 6  # the lines, their slices' totals (twice, then with the lines), customers and lifetime values
