"""Curated analytics: per-book, per-customer and per-employee profiles, trends and facts.

Facts are aggregated to the grain of the result before any join (aggregate-then-join),
so joins never fan out fact rows and hot keys (one customer with a large share of all
orders) are combined map-side by partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions import bands, date_key, month_start, pct, round_half_up
from inkwell.operators.windows import dense_rank_by, in_ranges, ntile_by, running_by_group, running_in_ranges

DEFAULT_AS_OF = dt.date(2026, 6, 30)


# ---- products -----------------------------------------------------------------------------

def product_analytics(books: DataFrame, orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Per catalogue book: sales, customers, returns, return rate and a revenue rank and tier."""
    sales = orders.groupBy("BookID").agg(
        F.sum("Quantity").alias("units"), F.sum("TotalAmount").alias("revenue"),
        F.count_distinct("CustomerID").alias("customers"),
        F.count("OrderID").alias("orders"),  # cleaned orders have one row per id
        F.avg("Discount").alias("avg_discount"), F.avg("Quantity").alias("avg_quantity"),
        F.min("OrderDate").alias("first_order"), F.max("OrderDate").alias("last_order"),
    )
    rets = returns.groupBy("BookID").agg(
        F.sum("Quantity").alias("returned_units"), F.sum("RefundAmount").alias("refunds"),
        F.count(F.lit(1)).alias("return_count"),
    )
    base = books.select("BookID", "Title", "Genre").join(sales, "BookID", "left").join(
        rets, "BookID", "left")
    zero_l = F.lit(0).cast("long")
    units = F.coalesce("units", zero_l)
    revenue = F.coalesce("revenue", F.lit(0.0))
    prof = base.select(
        "BookID", "Title", "Genre",
        units.alias("units"), round_half_up(revenue, 2).alias("revenue"),
        F.coalesce("customers", zero_l).alias("customers"),
        F.coalesce("orders", zero_l).alias("orders"),
        "avg_discount", "avg_quantity", "first_order", "last_order",
        F.coalesce("returned_units", zero_l).alias("returned_units"),
        round_half_up(F.coalesce("refunds", F.lit(0.0)), 2).alias("refunds"),
        F.coalesce("return_count", zero_l).alias("return_count"),
        pct(F.coalesce("returned_units", zero_l), units).alias("return_rate"),
        F.when(units > 0, round_half_up(revenue / units, 2)).otherwise(F.lit(0.0)).alias(
            "revenue_per_unit"),
    )
    ranked = dense_rank_by(prof, "revenue", "sales_rank").withColumn(
        "sales_rank", F.col("sales_rank").cast("int"))
    ranked = ranked.withColumn("tier", bands("sales_rank", [
        ("<=", 5, "Top 5"), ("<=", 15, "Top 15"), ("<=", 30, "Mid-tier")], "Long Tail"))
    return ranked.select(*prof.columns, "sales_rank", "tier")


# ---- customers ----------------------------------------------------------------------------

def customer_lifetime(customers: DataFrame, orders: DataFrame, returns: DataFrame,
                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per customer: lifetime revenue, orders, refunds, recency, value segment and status."""
    sales = orders.groupBy("CustomerID").agg(
        F.sum("TotalAmount").alias("revenue"), F.count("OrderID").alias("orders"),
        F.sum("Quantity").alias("units"), F.count_distinct("BookID").alias("titles"),
        F.size(F.collect_set("Channel")).cast("long").alias("channels"), F.avg("TotalAmount").alias("avg_order"),
        F.min("OrderDate").alias("first_order"), F.max("OrderDate").alias("last_order"),
    )
    rets = returns.groupBy("CustomerID").agg(
        F.sum("RefundAmount").alias("refunds"), F.count(F.lit(1)).alias("return_count"))
    j = customers.select("CustomerID", "CustomerName").join(sales, "CustomerID", "left").join(
        rets, "CustomerID", "left")
    zero_l = F.lit(0).cast("long")
    has_orders = F.col("orders").isNotNull()
    revenue = F.coalesce("revenue", F.lit(0.0))
    refunds = F.coalesce("refunds", F.lit(0.0))
    orders_n = F.coalesce("orders", zero_l)
    recency = F.coalesce(F.datediff(F.lit(as_of), F.col("last_order")), F.lit(999))
    out = j.select(
        "CustomerID", "CustomerName", revenue.alias("revenue"), orders_n.alias("orders"),
        F.coalesce("units", zero_l).alias("units"), F.coalesce("titles", zero_l).alias("titles"),
        F.when(has_orders, F.col("channels")).alias("channels"), "avg_order", "first_order",
        "last_order", refunds.alias("refunds"),
        F.coalesce("return_count", zero_l).alias("return_count"),
        (revenue - refunds).alias("net_revenue"),
        pct(F.coalesce("return_count", zero_l), orders_n).alias("return_rate"),
        F.datediff("last_order", "first_order").alias("tenure_days"),
        recency.cast("int").alias("recency_days"),
    )
    return out.withColumns({
        "value_segment": bands("net_revenue", [
            (">=", 50000, "Platinum"), (">=", 20000, "Gold"), (">=", 5000, "Silver")], "Bronze"),
        "status": bands("recency_days", [
            ("<=", 90, "Active"), ("<=", 180, "At Risk"), ("<=", 365, "Dormant")], "Churned"),
    })


def rfm_segments(lifetime: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintiles (1-5) and a named segment per customer."""
    base = lifetime.select("CustomerID", "recency_days", "orders", "net_revenue")
    cid = F.col("CustomerID").asc()
    r = ntile_by(base, [F.col("recency_days").desc(), cid], 5, "r")
    r = r.withColumn("r", F.when(F.col("recency_days") == 999, F.lit(1)).otherwise(F.col("r")))
    f = ntile_by(base.select("CustomerID", "orders"),
                 [F.col("orders").asc(), cid], 5, "f").select("CustomerID", "f")
    m = ntile_by(base.select("CustomerID", "net_revenue"),
                 [F.col("net_revenue").asc_nulls_first(), cid], 5, "m").select("CustomerID", "m")
    j = r.join(f, "CustomerID").join(m, "CustomerID")
    rr, ff, mm = F.col("r"), F.col("f"), F.col("m")
    segment = (
        F.when((rr >= 4) & (ff >= 4) & (mm >= 4), "Champion")
        .when((rr >= 4) & (ff >= 3), "Loyal")
        .when((rr >= 4) & (ff <= 2), "New Customer")
        .when((rr >= 3) & (mm >= 4), "Big Spender")
        .when((rr <= 2) & (ff >= 3), "At Risk Loyal")
        .when((rr <= 2) & (mm >= 3), "Cant Lose")
        .when((rr <= 2) & (ff <= 2), "Lost")
        .otherwise("Potential")
    )
    return j.select(
        "CustomerID", "recency_days", "orders", "net_revenue", rr.cast("int").alias("r"),
        ff.cast("int").alias("f"), mm.cast("int").alias("m"),
        (100 * rr + 10 * ff + mm).cast("int").alias("rfm_score"), segment.alias("segment"))


# ---- employees ----------------------------------------------------------------------------

def tenure_years(hire: str, as_of: dt.date) -> F.Column:
    """Years from hire to ``as_of`` by calendar months, one decimal; 0 when unknown."""
    months = F.months_between(F.lit(as_of), F.col(hire), False)
    return F.coalesce(round_half_up(months / 12.0, 1), F.lit(0.0))


def employee_analytics(employees: DataFrame, payroll: DataFrame,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per employee: pay totals and ratios plus tenure in years and a tenure band."""
    pay = payroll.groupBy("EmployeeID").agg(
        F.sum("BaseSalary").alias("total_base"), F.sum("Bonus").alias("total_bonus"),
        F.sum("Overtime").alias("total_overtime"), F.sum("NetPay").alias("total_net"),
        F.count(F.lit(1)).alias("pay_periods"), F.avg("BaseSalary").alias("avg_base"),
        F.avg("Deductions").alias("avg_deductions"),
    )
    j = employees.select("EmployeeID", "DepartmentID", "HireDate").join(pay, "EmployeeID", "left")
    z = F.lit(0.0)
    out = j.select(
        "EmployeeID", "DepartmentID",
        *[F.coalesce(c, z).alias(c) for c in ("total_base", "total_bonus", "total_overtime",
                                              "total_net")],
        F.coalesce("pay_periods", F.lit(0).cast("long")).alias("pay_periods"),
        "avg_base", "avg_deductions",
        pct(F.coalesce("total_bonus", z), F.coalesce("total_base", z)).alias("bonus_ratio"),
        tenure_years("HireDate", as_of).alias("tenure_years"),
    )
    return out.withColumn("tenure_band", bands("tenure_years", [
        (">=", 10, "10+ years"), (">=", 5, "5-10 years"), (">=", 2, "2-5 years"),
        (">=", 1, "1-2 years")], "< 1 year"))


def employee_performance(employees: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per employee: review score statistics, the latest rating and a performance tier."""
    rev = reviews.groupBy("EmployeeID").agg(
        F.avg("OverallScore").alias("avg_score"), F.max("OverallScore").alias("max_score"),
        F.min("OverallScore").alias("min_score"), F.count(F.lit(1)).alias("review_count"),
        F.max_by("PerformanceRating", F.struct("ReviewDate", "ReviewID")).alias("latest_rating"),
    )
    j = employees.select("EmployeeID").join(rev, "EmployeeID", "left")
    return j.select(
        "EmployeeID", "avg_score", "max_score", "min_score",
        F.coalesce("review_count", F.lit(0).cast("long")).alias("review_count"),
        "latest_rating",
        bands("avg_score", [(">=", 90, "Star Performer"), (">=", 70, "Strong"),
                            (">=", 50, "Developing")], "Needs Improvement").alias("tier"),
    )


# ---- monthly sales and stock trends -------------------------------------------------------

def monthly_sales_summary(orders: DataFrame) -> DataFrame:
    """Per month, channel and book: counts, revenue, fulfilment, status rates and growth."""
    lines = orders.filter(F.col("OrderDate").isNotNull()).withColumn(
        "month_start", month_start("OrderDate"))
    agg = lines.groupBy("month_start", "Channel", "BookID").agg(
        F.count("OrderID").alias("orders"), F.sum("Quantity").alias("quantity"),
        F.sum("TotalAmount").alias("revenue"), F.count_distinct("CustomerID").alias("customers"),
        F.avg("Discount").alias("avg_discount"), F.avg("TotalAmount").alias("avg_order_value"),
        F.avg("FulfillmentDays").alias("avg_fulfillment_days"),
        F.avg("DeliveryDays").alias("avg_delivery_days"),
        F.count_if(F.col("OrderStatus") == "Delivered").alias("delivered"),
        F.count_if(F.col("OrderStatus") == "Cancelled").alias("cancelled"),
        F.count(F.lit(1)).alias("_lines"),
    )
    w = Window.partitionBy("Channel", "BookID").orderBy("month_start")
    prev = F.lag("revenue").over(w)
    return agg.select(
        "month_start", "Channel", "BookID", "orders", "quantity", "revenue", "customers",
        "avg_discount", "avg_order_value", "avg_fulfillment_days", "avg_delivery_days",
        "delivered", "cancelled",
        pct("delivered", "_lines").alias("delivered_rate"),
        pct("cancelled", "_lines").alias("cancel_rate"),
        date_key("month_start").alias("date_key"),
        F.when(prev > 0, _decimal_growth_pct(F.col("revenue"), prev)).alias("revenue_growth_pct"),
    )


def _decimal_growth_pct(value: F.Column, prev: F.Column) -> F.Column:
    """round(100 * (value - prev) / prev, 2), half up, worked in decimals from the shortest
    decimal form of each sum, so a growth of exactly x.xx5 rounds up rather than falling
    either side of it with the binary error of the division."""
    # decimal(24,8) operands leave the quotient nine decimal places (decimal(38,9)), so
    # rounding it to six places first cannot carry a value such as x.xx4999997 over x.xx5.
    v, p = value.cast("decimal(24,8)"), prev.cast("decimal(24,8)")
    return F.round((v - p) * F.lit(100).cast("decimal(3,0)") / p, 2).cast("double")


def inventory_trend(inventory: DataFrame) -> DataFrame:
    """Per snapshot: change from the previous snapshot of the book and warehouse, and bands."""
    w = Window.partitionBy("BookID", "WarehouseID").orderBy(
        F.col("SnapshotDate").asc_nulls_first(), F.col("InventoryID").asc_nulls_first())
    prev_q = F.lag("QuantityOnHand").over(w)
    prev_d = F.lag("DaysOfSupply").over(w)
    first = F.row_number().over(w) == 1
    df = inventory.select(
        "InventoryID", "BookID", "WarehouseID", "SnapshotDate", "QuantityOnHand", "DaysOfSupply",
        F.when(first, F.lit(0).cast("long")).otherwise(F.col("QuantityOnHand") - prev_q).alias(
            "quantity_change"),
        F.when(first, "Initial").when(F.col("DaysOfSupply") > prev_d, "Improving")
        .when(F.col("DaysOfSupply") < prev_d, "Declining").otherwise("Stable").alias(
            "supply_trend"),
    )
    return df.withColumns({
        "risk": bands("DaysOfSupply", [("<=", 15, "Critical"), ("<=", 30, "Low"),
                                       ("<=", 60, "Adequate")], "Surplus"),
        "movement": bands("quantity_change", [("<", -1000, "Fast Moving"), ("<", 0, "Normal"),
                                              ("==", 0, "Slow Moving")], "Restocked"),
    })


# ---- facts with running totals ------------------------------------------------------------

def sales_fact(orders: DataFrame, books: DataFrame, customers: DataFrame,
               lifetime: DataFrame) -> DataFrame:
    """Order lines with book and customer attributes and each customer's running total."""
    lines = orders.select("OrderID", "OrderDate", "CustomerID", "BookID", "TotalAmount")
    b = books.select("BookID", "Genre", "SubGenre", "ImprintName", "Format")
    c = customers.select("CustomerID", "CustomerType", "Region", "Country").join(
        lifetime.select("CustomerID", "value_segment"), "CustomerID", "left")
    j = running_by_group(
        lines, ["CustomerID"],
        [F.col("OrderDate").asc_nulls_first(), F.col("OrderID").asc_nulls_first()],
        {"running_total": "TotalAmount"}, seq_name="order_sequence", about=c).join(b, "BookID", "left")
    return j.select(
        "OrderID", "OrderDate", "CustomerID", "BookID", "TotalAmount", "Genre", "SubGenre",
        "ImprintName", "Format", "CustomerType", "Region", "Country", "value_segment",
        "order_sequence", "running_total", (F.col("order_sequence") > 1).alias("is_repeat"))


def finance_fact(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ledger postings with account attributes and year- and quarter-to-date sums."""
    order = [F.col("TransactionDate").asc_nulls_first(), F.col("TransactionID").asc_nulls_first()]
    base = ledger.select("TransactionID", "TransactionDate", "AccountID", "Amount", "FiscalYear",
                         "FiscalQuarter")
    year = ["AccountID", "FiscalYear"]
    ytd = running_in_ranges(in_ranges(base, year, order), year, order, {"ytd_amount": "Amount"})
    both = running_in_ranges(ytd, [*year, "FiscalQuarter"], order, {"qtd_amount": "Amount"})
    acc = accounts.select("AccountID", F.col("AccountName").alias("account_name"),
                          F.col("AccountType").alias("pl_category"),
                          F.col("AccountCategory").alias("pl_sub_category"))
    j = both.join(acc, "AccountID", "left")
    return j.select(
        "TransactionID", "TransactionDate", "AccountID", "Amount", "FiscalYear", "FiscalQuarter",
        "account_name", "pl_category", "pl_sub_category", F.abs("Amount").alias("abs_amount"),
        "ytd_amount", "qtd_amount")


# ---- cohorts and anomalies ----------------------------------------------------------------

def cohort_retention(orders: DataFrame) -> DataFrame:
    """Monthly acquisition cohorts with active customers, revenue and retention by month index.

    Lines are first reduced to one row per customer and month, so a customer with a huge
    share of the orders contributes one row per month to every later step.
    """
    lines = orders.filter(F.col("OrderDate").isNotNull() & F.col("CustomerID").isNotNull())
    cm = lines.groupBy("CustomerID", month_start("OrderDate").alias("m")).agg(
        F.sum("TotalAmount").alias("rev"), F.count("OrderID").alias("n"))
    first = cm.groupBy("CustomerID").agg(F.min("m").alias("cohort_month"))
    cells = cm.join(first, "CustomerID").withColumn(
        "month_index", F.months_between("m", "cohort_month").cast("int"))
    agg = cells.groupBy("cohort_month", "month_index").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("rev").alias("revenue"),
        F.sum("n").alias("orders"))
    size = agg.filter(F.col("month_index") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size"))
    return agg.join(size, "cohort_month", "left").select(
        "cohort_month", "month_index", "active_customers", "revenue", "orders",
        round_half_up(F.col("revenue") / F.col("orders"), 2).alias("avg_order"),
        "cohort_size", pct("active_customers", "cohort_size").alias("retention_pct"),
        date_key("cohort_month").alias("cohort_key"))


def daily_revenue(orders: DataFrame) -> DataFrame:
    lines = orders.filter(F.col("OrderDate").isNotNull())
    return lines.groupBy(F.col("OrderDate").alias("order_date")).agg(
        F.sum("TotalAmount").alias("revenue"), F.count("OrderID").alias("orders"),
        F.count_distinct("CustomerID").alias("customers"),
        F.count_distinct("BookID").alias("titles"))


def daily_revenue_anomalies(orders: DataFrame, window_rows: int = 30) -> DataFrame:
    """Daily revenue with a rolling mean and deviation over existing days, z score and labels.

    The rolling window runs over the daily series, one row per calendar day, which is
    bounded by the calendar rather than by the data volume.
    """
    daily = daily_revenue(orders)
    w = Window.orderBy("order_date").rowsBetween(-(window_rows - 1), 0)
    stats = daily.withColumns({
        "rolling_mean": F.avg("revenue").over(w), "rolling_sd": F.stddev_samp("revenue").over(w)})
    z = F.when(F.col("rolling_sd") > 0, round_half_up(
        (F.col("revenue") - F.col("rolling_mean")) / F.col("rolling_sd"), 3)).otherwise(F.lit(0.0))
    out = stats.withColumn("z", z)
    return out.select(
        "order_date", "revenue", "orders", "customers", "titles", "rolling_mean", "rolling_sd",
        "z",
        F.when(F.abs("z") > 3, "Extreme").when(F.abs("z") > 2, "Unusual").otherwise("Normal")
        .alias("anomaly"),
        F.when(F.col("z") > 2, "Spike").when(F.col("z") < -2, "Drop").otherwise("Normal").alias(
            "direction"),
        F.when(F.col("rolling_mean") == 0, F.lit(0.0)).otherwise(round_half_up(
            100.0 * (F.col("revenue") - F.col("rolling_mean")) / F.col("rolling_mean"), 2)).alias(
            "deviation_pct"),
    )


# ---- channel trends and projection --------------------------------------------------------

def monthly_channel_trends(orders: DataFrame) -> DataFrame:
    """Monthly revenue per channel with moving averages, growth and a seasonality index."""
    lines = orders.filter(F.col("OrderDate").isNotNull())
    m = lines.groupBy(month_start("OrderDate").alias("month_start"), "Channel").agg(
        F.sum("TotalAmount").alias("revenue"), F.count(F.lit(1)).alias("orders"),
        F.count_distinct("CustomerID").alias("customers"))
    w = Window.partitionBy("Channel").orderBy("month_start")
    last3 = w.rowsBetween(-2, 0)
    v = F.col("revenue")
    p1, p2 = F.lag("revenue", 1).over(w), F.lag("revenue", 2).over(w)
    df = m.withColumns({
        "month_idx": F.row_number().over(w).cast("int"),
        "total_months": F.count(F.lit(1)).over(Window.partitionBy("Channel")).cast("int"),
        "prev_revenue": p1,
        "sma_3": F.avg("revenue").over(last3),
        "wma_3": F.when(p2.isNotNull(), round_half_up((3 * v + 2 * p1 + p2) / 6.0, 2))
        .otherwise(v),
        "mom_growth": F.when(p1 > 0, (v - p1) / p1).otherwise(F.lit(0.0)),
        "_year_total": F.sum("revenue").over(
            Window.partitionBy("Channel", F.year("month_start"))),
    })
    df = df.withColumn("avg_growth_3", F.avg("mom_growth").over(last3))
    df = df.withColumn("seasonality", F.when(F.col("_year_total") > 0, round_half_up(
        12.0 * v / F.col("_year_total"), 3)).otherwise(F.lit(1.0)))
    return df.select("month_start", "Channel", "revenue", "orders", "customers", "month_idx",
                     "total_months", "prev_revenue", "sma_3", "wma_3", "mom_growth",
                     "avg_growth_3", "seasonality")


def growth_projection(trends: DataFrame, horizon: int = 3) -> DataFrame:
    """Actual trend rows plus ``horizon`` projected months per channel from its own last month."""
    actual = trends.select(
        "month_start", "Channel", F.lit("Actual").alias("row_type"),
        F.lit(0).alias("months_ahead"), "revenue", "wma_3",
        round_half_up("avg_growth_3", 4).alias("growth"),
        F.lit(None).cast("double").alias("projected_revenue"))
    last = trends.groupBy("Channel").agg(F.max_by(
        F.struct("month_start", "wma_3", "avg_growth_3"), "month_start").alias("l"))
    proj = last.select("Channel", "l.*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias(
        "h"))
    g = F.col("avg_growth_3")
    projected = proj.select(
        F.add_months("month_start", F.col("h")).alias("month_start"), "Channel",
        F.lit("Projected").alias("row_type"), F.col("h").cast("int").alias("months_ahead"),
        F.lit(None).cast("double").alias("revenue"), F.lit(None).cast("double").alias("wma_3"),
        round_half_up(g, 4).alias("growth"),
        round_half_up(F.col("wma_3") * F.pow(1 + g, F.col("h")), 2).alias("projected_revenue"))
    return actual.unionByName(projected)
