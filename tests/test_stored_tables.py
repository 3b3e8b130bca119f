"""Cleaned tables are made once for each state of their input, and counted while they are written."""

import pytest
from pyspark.sql import functions as F

from inkwell import jobs
from inkwell.sources.catalog import Sources
from inkwell.sources.tables import RAW_SCHEMAS, output_dir, table_path, versions

# Order rows made up for this test: id, customer, book, quantity, price, discount, total.
ORDERS = [("O1", "C1", "B1", 2, 5.0, 0.0, 10.0), ("O1", "C1", "B1", 2, 5.0, 0.0, 10.0), ("O2", None, "B1", 1, 5.0, 0.5, 9.0),
          ("O3", "C2", None, 3, 2.0, None, 6.0)]


@pytest.fixture
def folder(spark, tmp_path):
    """Every raw table, all empty but for orders and one landed file."""
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(str(tmp_path), name))
    write_orders(spark, tmp_path, ORDERS)
    content = "AccountID,AccountName,AccountType\n1,Sales,Revenue\n1,Sales,Revenue\n,,\n2,Rent\n3,,Expense\n"
    (spark.createDataFrame([("landing/finance/DimAccounts.csv", content, "text/csv")], "path string, content string, content_type string")
     .withColumn("landed_at", F.lit(None).cast("timestamp")).write.mode("overwrite").parquet(table_path(str(tmp_path), "landing_files")))
    return str(tmp_path)


def write_orders(spark, folder, rows):
    names = ["OrderID", "CustomerID", "BookID", "Quantity", "UnitPrice", "Discount", "TotalAmount"]
    given = spark.createDataFrame(rows, "OrderID string, CustomerID string, BookID string, Quantity long, UnitPrice double, "
                                        "Discount double, TotalAmount double")
    other = [f for f in RAW_SCHEMAS["book_orders"].split(", ") if f.split()[0] not in names]
    (given.select("*", *[F.lit(None).cast(f.split()[1]).alias(f.split()[0]) for f in other])
     .write.mode("overwrite").parquet(table_path(str(folder), "book_orders")))


def test_unchanged_input_is_cleaned_once(spark, folder):
    place = f"{output_dir(spark, folder)}/clean/clean_orders"
    assert Sources(spark, folder).orders.count() == 3
    first = versions(spark, place)
    assert Sources(spark, folder).orders.inputFiles() == Sources(spark, folder).orders.inputFiles()
    jobs.top5_book_trend(spark, folder).count()
    assert versions(spark, place) == first and len(first) == 1

    write_orders(spark, folder, ORDERS + [("O4", "C1", "B1", 1, 1.0, 0.0, 1.0)])
    assert Sources(spark, folder).orders.count() == 4
    assert len(versions(spark, place)) == 2


def test_stored_tables_are_read_by_the_columns_needed(spark, folder):
    plan = jobs.top5_book_trend(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<" in plan
    read = {name for part in plan.split("ReadSchema: struct<")[1:] for name in part.split(">")[0].replace(",", ":").split(":")[::2]}
    assert read <= {"OrderDate", "BookID", "TotalAmount"}


def test_quality_report_counts(spark, folder):
    got = {r.table_name: tuple(r)[1:] for r in jobs.quality_report(spark, folder).collect()}
    assert len(got) == 17
    # raw, corrupt, repeated, clean, NULLs in required columns, wrong amounts, share dropped
    assert got["clean_orders"] == (4, 0, 1, 3, 5, 1, 25.0)
    assert got["clean_accounts"] == (5, 1, 1, 2, 1, 0, 60.0)
    assert got["clean_books"] == (0, 0, 0, 0, 0, 0, 0.0)
    nulls = {(r.table_name, r.column_name): r.null_count for r in jobs.required_column_nulls(spark, folder).collect()}
    assert nulls["clean_orders", "CustomerID"] == 1 and nulls["clean_orders", "OrderDate"] == 3


def test_forecasts_are_fitted_once_and_stamped(spark, data_dir):
    folder = str(data_dir / "odd")
    first = jobs.current(jobs.forecast_sales, spark, folder)
    again = jobs.current(jobs.forecast_sales, spark, folder)
    assert first.inputFiles() == again.inputFiles()
    assert first.select("generated_at").distinct().count() == 1
    assert jobs.forecast_sales(spark, folder).inputFiles() != first.inputFiles()


def test_health_of_an_empty_store(spark, folder):
    got = jobs.table_health(spark, folder).collect()
    assert len(got) == 23 and {(r.health, r.schema_status) for r in got} == {("MISSING", "MISSING")}
