"""Running totals with NULL keys, return rates, and the health of stored tables."""

import pytest
from pyspark.sql import functions as F

from inkwell import jobs
from inkwell.operators import measures, quality
from inkwell.operators.windows import running_by_group


@pytest.mark.parametrize("partitions", [1, 8, 50])
def test_running_totals_of_null_groups(spark, partitions):
    rows = [(k, None if k % 3 == 0 else "a", None if k % 7 == 0 else float(k)) for k in range(200)]
    df = spark.createDataFrame(rows, "id int, g string, v double")
    got = running_by_group(df, ["g"], [F.col("id")], {"total": "v"}, "seq", partitions).collect()
    assert len(got) == 200
    for r in got:
        own = [v for k, g, v in rows if g == r.g and k <= r.id]
        some = [v for v in own if v is not None]
        assert r.seq == len(own) and r.total == (sum(some) if some else None)


def test_return_measures_have_one_row_per_book(spark):
    returns = spark.createDataFrame(
        [("A", 2, 5.0, "Good"), ("A", 2, 5.0, "damaged"), ("B", 3, 1.0, "Good"), (None, 1, 1.0, None)],
        "BookID string, Quantity long, RefundAmount double, Condition string")
    orders = spark.createDataFrame([("A", 8), ("C", 1), (None, 4)], "BookID string, Quantity long")
    got = {r.BookID: (r.total_returns, r.sold_units, r.return_rate, r.damaged_returns, r.damage_rate)
           for r in measures.return_measures(returns, orders).collect()}
    assert got == {"A": (4, 8, 0.5, 2, 0.5), "B": (3, None, None, 0, 0.0),
                   "C": (None, 1, None, None, None), None: (1, 4, 0.25, 0, 0.0)}


def test_health_of_missing_empty_and_partial_tables(spark):
    full, empty = spark.range(3), spark.range(0)
    got = quality.table_health(spark, {
        ("dim", "A"): (full, ["ID"]), ("dim", "B"): (empty, ["id", "z", "b"]), ("fact", "C"): (None, ["id"])})
    assert [tuple(r) for r in got.orderBy("table_name").collect()] == [
        ("dim", "A", "OK", 3, "OK", ""), ("dim", "B", "EMPTY", 0, "PARTIAL", "b, z"),
        ("fact", "C", "MISSING", None, "MISSING", None)]


def test_earlier_results_stay_readable(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    first = jobs.clean_returns(spark, folder)
    n = first.count()
    jobs.clean_returns(spark, folder)
    assert first.count() == n
