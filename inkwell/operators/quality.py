"""Data-quality checks returned as DataFrames: reconciliation, required-column NULLs,
orphan keys and the per-table quality report.

Each check is one aggregate per table (``count_if`` columns in a single pass) rather than
a ``count()`` job per column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions import round_half_up


def expected_amount() -> Column:
    return F.col("Quantity") * F.col("UnitPrice") * (1 - F.coalesce("Discount", F.lit(0.0)))


def amounts_agree(tolerance: float = 0.01) -> Column:
    """Whether an order's total is positive and quantity x price after discount is within
    ``tolerance`` of it (bounds included)."""
    total = F.col("TotalAmount")
    return F.coalesce((total > 0) & (F.abs(expected_amount() - total) <= tolerance * total), F.lit(False))


def reconcile_order_amounts(orders: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Each order's total and expected amount, with OK where they agree and MISMATCH elsewhere."""
    return orders.select("OrderID", "TotalAmount", expected_amount().alias("expected_amount"),
                         F.when(amounts_agree(tolerance), "OK").otherwise("MISMATCH").alias("status"))


def orphan_checks(orders: DataFrame, books: DataFrame, customers: DataFrame,
                  calendar: DataFrame) -> DataFrame:
    """Order lines whose book or customer is unknown, and order date keys missing from the
    calendar. A NULL key is an orphan."""
    def orphans(key: str, parent: DataFrame, name: str) -> DataFrame:
        known = parent.select(F.col(key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
        # Lines are counted per key first, so a key with very many lines is one row in the join.
        lines = orders.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_lines"))
        flagged = lines.join(known.withColumn("_hit", F.lit(True)), "_k", "left")
        zero = F.lit(0).cast("long")
        return flagged.agg(
            F.coalesce(F.sum("_lines"), zero).alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_lines"))), zero).alias(
                "orphan_count")).select(F.lit(name).alias("check_name"), "child_rows", "orphan_count")

    keys = orders.select(F.col("OrderDateKey").alias("_k")).distinct()
    cal = calendar.select(F.col("date_key").alias("_k"), F.lit(True).alias("_hit"))
    dates = keys.join(F.broadcast(cal), "_k", "left").agg(  # calendar is bounded by its range
        F.count(F.lit(1)).alias("child_rows"),
        F.count_if(F.col("_hit").isNull()).alias("orphan_count")).select(
        F.lit("orders_dates").alias("check_name"), "child_rows", "orphan_count")
    return (orphans("BookID", books, "orders_books")
            .unionByName(orphans("CustomerID", customers, "orders_customers"))
            .unionByName(dates))


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


OBSERVED = "table_name string, measure string, value long"


def observed_checks(name: str, required: list[str]) -> list[Column]:
    """What to count in a cleaned table while it is written: its rows, NULLs in each required
    column and, for orders, amounts that don't agree."""
    checks = [F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"null {c}") for c in required]]
    return checks + ([F.count_if(~amounts_agree()).alias("mismatches")] if name == "clean_orders" else [])


def observed_nulls(observed: DataFrame) -> DataFrame:
    """The NULL counts among what was observed, one row per required column."""
    return observed.filter(F.col("measure").startswith("null ")).select(
        "table_name", F.substring("measure", 6, 1000).alias("column_name"), F.col("value").alias("null_count"))


def table_counts(raws: Mapping[str, DataFrame], csv_kinds: DataFrame, observed: DataFrame) -> DataFrame:
    """Raw, corrupt, empty and clean rows, NULL violations and mismatches of each table.

    ``raws`` maps a table to its raw input; for Parquet files, Spark takes the number of rows from their footers.
    ``csv_kinds`` has the ``raw_rows, corrupt_rows, empty_rows`` of tables that come from landed
    files, and ``observed`` what was counted while the cleaned tables were written.
    """
    zero = F.lit(0).cast("long")
    counted = [df.agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("raw_rows"), zero.alias("corrupt_rows"),
                      zero.alias("empty_rows")) for n, df in raws.items()]
    kinds = csv_kinds.select("table_name", "raw_rows", "corrupt_rows", "empty_rows")
    found = observed.groupBy("table_name").agg(
        F.max(F.when(F.col("measure") == "rows", F.col("value"))).alias("clean_rows"),
        F.coalesce(F.sum(F.when(F.col("measure").startswith("null "), F.col("value"))), zero).alias("null_violations"),
        F.coalesce(F.max(F.when(F.col("measure") == "mismatches", F.col("value"))), zero).alias("mismatches"))
    return found.join(_stack([kinds, *counted]), "table_name", "left").fillna(0)


def quality_report(counts: DataFrame) -> DataFrame:
    """Per cleaned table: raw, corrupt, repeated, clean rows, NULL violations, mismatches and
    the drop rate, from :func:`table_counts`."""
    raw, clean = F.col("raw_rows"), F.col("clean_rows")
    return counts.select(
        "table_name", "raw_rows", "corrupt_rows",
        (raw - clean - F.col("corrupt_rows") - F.col("empty_rows")).alias("duplicate_rows"),
        "clean_rows", "null_violations", "mismatches",
        round_half_up(100.0 * (raw - clean) / F.greatest(raw, F.lit(1)), 2).alias("drop_rate_pct"))


def table_health(spark: SparkSession, tables: Mapping[tuple[str, str], tuple[DataFrame | None, list[str]]],
                 ) -> DataFrame:
    """Presence, row count and missing columns of each required table.

    ``tables`` maps (schema, table) to the stored table, or None where it is absent, and the
    columns that it must have. All present tables are counted in one job.
    """
    parts = []
    for (schema, name), (df, declared) in tables.items():
        have = None if df is None else {c.lower() for c in df.columns}
        absent = None if df is None else sorted(c for c in declared if c.lower() not in have)
        status = "MISSING" if df is None else "PARTIAL" if absent else "OK"
        rows = (df.agg(F.count(F.lit(1)).alias("rows")) if df is not None else
                spark.range(1).select(F.lit(None).cast("long").alias("rows")))
        parts.append(rows.select(
            F.lit(schema).alias("schema_name"), F.lit(name).alias("table_name"),
            F.when(F.col("rows").isNull(), "MISSING").when(F.col("rows") == 0, "EMPTY")
            .otherwise("OK").alias("health"), "rows", F.lit(status).alias("schema_status"),
            F.lit(None if absent is None else ", ".join(absent)).cast("string")
            .alias("missing_columns")))
    return _stack(parts)
