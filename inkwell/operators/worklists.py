"""Lists to act on: stock to reorder, and returns that don't agree with their order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions import round_half_up
from inkwell.operators.joins import join_by_key


def reorder_list(inventory: DataFrame, orders: DataFrame) -> DataFrame:
    """Books at or below their reorder point in a warehouse, with what to order, its cost and spare stock elsewhere.

    Stock is that of the book's latest snapshot in the warehouse, less what was ordered there since and not cancelled.
    Orders are summed per book, warehouse and day before they meet the snapshots. ``order_quantity`` is the
    smallest multiple of the reorder quantity that lifts the stock above the reorder point. ``spare_elsewhere`` is
    the stock above their reorder points in the book's other warehouses.
    """
    place = ["BookID", "WarehouseID"]
    kept = ["SnapshotDate", "QuantityAvailable", "ReorderPoint", "ReorderQuantity", "UnitCost"]
    latest = (inventory.filter("BookID is not null and WarehouseID is not null and SnapshotDate is not null")
              .groupBy(*place).agg(F.max_by(F.struct(*kept), F.struct("SnapshotDate", "InventoryID")).alias("last"))
              .select(*place, "last.*"))
    cancelled = F.coalesce(F.lower("OrderStatus") == "cancelled", F.lit(False))
    daily = orders.filter(~cancelled).groupBy(*place, "OrderDate").agg(F.sum("Quantity").alias("ordered"))
    since = (latest.select(*place, "SnapshotDate").join(daily, place).filter(F.col("OrderDate") > F.col("SnapshotDate"))
             .groupBy(*place).agg(F.sum("ordered").alias("ordered_since")))
    spare = F.greatest(F.col("available") - F.col("ReorderPoint"), F.lit(0))
    stock = (latest.join(since, place, "left").withColumn("ordered_since", F.coalesce("ordered_since", F.lit(0)).cast("long"))
             .withColumn("available", F.col("QuantityAvailable") - F.col("ordered_since"))
             # A book has one row per warehouse here. A row that is listed has no spare stock itself.
             .withColumn("spare_elsewhere", F.coalesce(F.sum(spare).over(Window.partitionBy("BookID")), F.lit(0)).cast("long")))
    missing = F.col("ReorderPoint") - F.col("available")
    lots = F.floor(missing / F.nullif(F.col("ReorderQuantity"), F.lit(0))) + 1
    return (stock.filter(missing >= 0).withColumn("order_quantity", (lots * F.col("ReorderQuantity")).cast("long"))
            .select(*place, "SnapshotDate", "ordered_since", "available", "ReorderPoint", "order_quantity",
                    (F.col("order_quantity") * F.col("UnitCost")).alias("cost"), "spare_elsewhere"))


def verify_returns(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Every return beside its order: whether book, customer and date agree, and the units and refunds beyond what was bought.

    The returns of one order are added up by date and then id; rejected ones add nothing. ``status`` is OK if the order
    exists, nothing disagrees and nothing exceeds it, else MISMATCH.
    """
    bought = orders.select("OrderID", F.lit(True).alias("found"), *[F.col(c).alias(f"order {c}") for c in (
        "BookID", "CustomerID", "OrderDate", "Quantity", "TotalAmount")])
    found = F.coalesce("found", F.lit(False))
    # Returns without an order are no group: each stays by itself.
    together = Window.partitionBy(F.when(found, F.col("OrderID")).otherwise(F.col("ReturnID")), found).orderBy(
        F.col("ReturnDate").asc_nulls_first(), F.col("ReturnID").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    counts = ~F.coalesce(F.lower("ReturnStatus") == "rejected", F.lit(False))

    def excess(value: str, limit: str) -> F.Column:
        over = F.sum(F.when(counts, F.col(value))).over(together) - F.col(limit)
        return F.coalesce(F.greatest(over, F.lit(0)), F.lit(0))

    checked = join_by_key(returns, bought, "OrderID").select(
        "ReturnID", "OrderID", found.alias("order_found"),
        (F.col("BookID") == F.col("order BookID")).alias("same_book"),
        (F.col("CustomerID") == F.col("order CustomerID")).alias("same_customer"),
        (F.col("ReturnDate") < F.col("order OrderDate")).alias("before_order"),
        F.when(found, excess("Quantity", "order Quantity").cast("long")).alias("excess_units"),
        F.when(found, round_half_up(excess("RefundAmount", "order TotalAmount").cast("double"), 2)).alias("excess_refund"))
    agrees = (F.col("order_found") & F.coalesce("same_book", F.lit(True)) & F.coalesce("same_customer", F.lit(True))
              & ~F.coalesce("before_order", F.lit(False)) & (F.col("excess_units") == 0) & (F.col("excess_refund") == 0))
    return checked.withColumn("status", F.when(agrees, "OK").otherwise("MISMATCH"))
