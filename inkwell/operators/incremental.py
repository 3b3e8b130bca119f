"""Cleaned orders and monthly channel sales kept current while order rows arrive.

The version of each order that cleaning would keep is stored as a table of changes. When new rows
bring an order a smaller version, it is written with ``change`` 1 and the one it replaces with -1. A
batch cleans, compares and sums up its own rows only; of the orders stored before, it looks up those
that it has new rows of. No row is too late to correct an earlier month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions import month_start
from inkwell.operators.cleaning import clean_orders, dedupe_keep_smallest
from inkwell.sources.tables import RAW_SCHEMAS, stream_table

MONEY = "decimal(38,8)"  # sums of changes cancel exactly in decimals


def _changes(new: DataFrame, stored: DataFrame | None) -> DataFrame:
    """What the orders ``new``, one row each, change in the ``stored`` versions, of which an order may have several."""
    if stored is None:
        return new.withColumn("change", F.lit(1))
    columns = new.columns
    same = F.col("id").eqNullSafe(F.col("OrderID"))
    ids = new.select(F.col("OrderID").alias("id"))
    old = dedupe_keep_smallest(stored.select(*columns).join(ids, same, "left_semi"), ["OrderID"])
    pairs = new.select(F.col("OrderID").alias("id"), F.struct(*columns).alias("new")).join(
        old.select("OrderID", F.struct(*columns).alias("old")), same, "left")
    revised = pairs.filter(F.col("old").isNull() | (F.col("new") < F.col("old")))
    versions = F.array(F.struct(F.col("new").alias("row"), F.lit(1).alias("change")),
                       F.struct(F.col("old").alias("row"), F.lit(-1).alias("change")))
    return revised.select(F.inline(versions)).filter("row is not null").select("row.*", "change")


def refresh_orders(spark: SparkSession, source: str, store: str, files_per_batch: int | None = None) -> None:
    """Take in the order rows that ``source`` has gained since the last call.

    ``store`` holds the changes, the monthly sums of each batch and the stream's progress. A batch
    that was stopped runs again under its number and replaces what it had written.
    """
    def write(batch: DataFrame, number: int) -> None:
        session, at = batch.sparkSession, f"{store}/changes/batch={number}"
        stored = session.read.parquet(f"{store}/changes").filter(
            (F.col("batch") < number) & (F.col("change") == 1)) if number else None
        _changes(clean_orders(batch), stored).write.mode("overwrite").parquet(at)
        sign = F.col("change")
        (session.read.parquet(at)
         .groupBy(month_start("OrderDate").alias("month_start"), "Channel")
         .agg(F.sum(sign).alias("orders"), F.sum(sign * F.col("Quantity")).alias("units"),
              F.sum(sign * F.col("TotalAmount").cast(MONEY)).cast(MONEY).alias("revenue"))
         .write.mode("overwrite").parquet(f"{store}/sales/batch={number}"))

    rows = stream_table(spark, source, RAW_SCHEMAS["book_orders"], files_per_batch)
    (rows.writeStream.foreachBatch(write)
     .option("checkpointLocation", f"{store}/progress").trigger(availableNow=True).start().awaitTermination())


def current_orders(spark: SparkSession, store: str) -> DataFrame:
    """The cleaned orders as of the last refresh, one row per order."""
    changes = spark.read.parquet(f"{store}/changes").filter("change = 1").drop("change", "batch")
    return dedupe_keep_smallest(changes, ["OrderID"])


def current_sales(spark: SparkSession, store: str) -> DataFrame:
    """Orders, units and revenue per month and channel as of the last refresh."""
    return (spark.read.parquet(f"{store}/sales").groupBy("month_start", "Channel")
            .agg(F.sum("orders").alias("orders"), F.sum("units").alias("units"),
                 F.sum("revenue").cast("double").alias("revenue")).filter("orders > 0"))
