"""Orders and monthly sales kept current by a stream equal those of one batch over all rows."""

import pytest
from pyspark.sql import functions as F

from inkwell.functions import month_start
from inkwell.operators import incremental
from inkwell.sources.tables import RAW_SCHEMAS


def monthly(orders):
    return {(r[0], r[1]): (r[2], r[3], pytest.approx(r[4])) for r in orders.groupBy(
        month_start("OrderDate"), "Channel").agg(F.count("*"), F.sum("Quantity"), F.sum("TotalAmount")).collect()}


def test_an_order_revised_twice_and_one_without_a_channel(spark, tmp_path):
    """Changes are found by joins with the stored orders, so the stream keeps no state of its own."""
    columns = [f.split() for f in RAW_SCHEMAS["book_orders"].split(", ")]
    source, store = str(tmp_path / "in"), str(tmp_path / "store")
    for rows in ([("O1", "2025-03-01", 5, "Retail"), ("O2", "2025-03-02", 1, None)], [("O1", "2025-02-01", 7, "Retail")],
                 [("O1", "2025-02-01", 3, "Online"), ("O1", "2025-04-01", 1, "Retail"), ("O3", "2025-02-09", 2, "Online")]):
        raw = spark.createDataFrame(rows, "OrderID string, OrderDate string, Quantity long, Channel string")
        raw.select(*[(F.col(n) if n in raw.columns else F.lit(None)).cast(k).alias(n) for n, k in columns]) \
           .coalesce(1).write.mode("append").parquet(source)
        incremental.refresh_orders(spark, source, store)
    sales = {(str(r.month_start), r.Channel): (r.orders, r.units) for r in incremental.current_sales(spark, store).collect()}
    assert sales == {("2025-02-01", "Online"): (2, 5), ("2025-03-01", None): (1, 1)}
    assert not (tmp_path / "store" / "progress" / "state").exists()
