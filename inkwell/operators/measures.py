"""Business measures at a chosen grain.

A measure family is a plain function of the tables it reads that returns one column per
measure. A family spanning several facts aggregates each fact on its own and then joins
the small results, never fact row to fact row. Account types and categories compare in
lower case. Ratios divide with ``try_divide``: a 0 or NULL divisor gives NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions import lower_eq, month_start, safe_div

COGS = "cost of goods sold"
HOME_COUNTRY = "United States"


def ledger_with_accounts(ledger: DataFrame, accounts: DataFrame,
                         how: str = "inner") -> DataFrame:
    """Postings with lower-case account type and category; unknown accounts drop out, or have
    neither with ``how="left"``."""
    acc = accounts.select("AccountID", F.lower("AccountType").alias("_type"),
                          F.lower("AccountCategory").alias("_cat"))
    return ledger.join(acc, "AccountID", how)


def _sum_if(cond, value="Amount"):
    return F.sum(F.when(cond, F.col(value)))


def finance_measures(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Revenue, cost and profit measures per fiscal year with postings; postings to unknown
    accounts count in none of them."""
    lg = ledger_with_accounts(ledger, accounts, "left")
    t, c = F.col("_type"), F.col("_cat")
    a = F.when(t.isNotNull(), F.col("AccountID"))
    agg = lg.groupBy("FiscalYear").agg(
        _sum_if(t == "revenue").alias("total_revenue"),
        _sum_if(a == 1001).alias("book_sales"),
        _sum_if(a == 1002).alias("ebook_sales"),
        _sum_if(a == 1003).alias("audiobook_sales"),
        _sum_if(c == "licensing").alias("licensing"),
        F.abs(_sum_if(c == COGS)).alias("cogs"),
        F.abs(_sum_if(c == "royalties")).alias("royalties"),
        F.abs(_sum_if(c == "marketing")).alias("marketing"),
        F.abs(_sum_if(c == "distribution")).alias("distribution"),
        F.abs(_sum_if(t == "expense")).alias("operating_expenses"),
    )
    z = F.lit(0.0)
    rev = F.col("total_revenue")
    gross = F.coalesce(rev, z) - F.coalesce("cogs", z)
    oper = F.coalesce(rev, z) - F.coalesce("operating_expenses", z)
    return agg.select(
        "FiscalYear", "total_revenue", "book_sales", "ebook_sales", "audiobook_sales",
        "licensing",
        safe_div(F.coalesce("ebook_sales", z) + F.coalesce("audiobook_sales", z), rev).alias(
            "digital_share"),
        "cogs", "royalties", "marketing", "distribution", "operating_expenses",
        gross.alias("gross_profit"), oper.alias("operating_profit"),
        safe_div(gross, rev).alias("gross_margin"), safe_div(oper, rev).alias("operating_margin"))


def revenue_growth(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly revenue with the prior-year and three-months-earlier values and growth.

    Prior values come from a self-join on shifted months over a gap-free month spine, so
    a missing month is a NULL rather than a shifted neighbour.
    """
    lg = ledger_with_accounts(ledger, accounts).filter(
        (F.col("_type") == "revenue") & F.col("TransactionDate").isNotNull())
    monthly = lg.groupBy(month_start("TransactionDate").alias("month_start")).agg(
        F.sum("Amount").alias("revenue"))
    bounds = monthly.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias(
        "month_start"))
    series = spine.join(monthly, "month_start", "left")
    py = series.select(F.add_months("month_start", 12).alias("month_start"),
                       F.col("revenue").alias("revenue_py"))
    q3 = series.select(F.add_months("month_start", 3).alias("month_start"),
                       F.col("revenue").alias("revenue_3m_ago"))
    j = series.join(py, "month_start", "left").join(q3, "month_start", "left")
    cur = F.coalesce("revenue", F.lit(0.0))

    def growth(prior: str) -> F.Column:
        p = F.col(prior)
        return F.when(p.isNotNull() & (p != 0), (cur - p) / F.abs(p))

    return j.select("month_start", "revenue", "revenue_py", "revenue_3m_ago",
                    growth("revenue_py").alias("yoy_growth"),
                    growth("revenue_3m_ago").alias("qoq_growth"))


def budget_measures(budget: DataFrame) -> DataFrame:
    """Budget, actual and variance totals with variance % and attainment per fiscal quarter."""
    agg = budget.groupBy("FiscalYear", "FiscalQuarter").agg(
        F.sum("BudgetAmount").alias("budget_amount"), F.sum("ActualAmount").alias("actual_amount"),
        F.sum("Variance").alias("budget_variance"))
    return agg.select("FiscalYear", "FiscalQuarter", "budget_amount", "actual_amount",
                      "budget_variance",
                      safe_div("budget_variance", F.abs("budget_amount")).alias("variance_pct"),
                      safe_div("actual_amount", "budget_amount").alias("attainment"))


def order_channel_measures(orders: DataFrame) -> DataFrame:
    """Order counts, units, revenue, averages and revenue per channel, per calendar year."""
    ch = F.lower("Channel")
    agg = orders.groupBy(F.year("OrderDate").alias("year")).agg(
        F.count("OrderID").alias("total_orders"), F.sum("Quantity").alias("units"),
        F.sum("TotalAmount").alias("order_revenue"), F.avg("Discount").alias("avg_discount"),
        _sum_if(ch == "online", "TotalAmount").alias("online_revenue"),
        _sum_if(ch == "retail", "TotalAmount").alias("retail_revenue"),
        _sum_if(ch == "digital", "TotalAmount").alias("digital_revenue"),
        _sum_if(ch == "international", "TotalAmount").alias("international_revenue"))
    return agg.select(
        "year", "total_orders", "units", "order_revenue",
        safe_div("order_revenue", "total_orders").alias("avg_order_value"), "avg_discount",
        safe_div("order_revenue", "units").alias("avg_selling_price"), "online_revenue",
        "retail_revenue", "digital_revenue", "international_revenue",
        safe_div("online_revenue", "order_revenue").alias("online_share"))


def customer_measures(orders: DataFrame) -> DataFrame:
    """Active and new customers and revenue per customer per month.

    Lines are reduced to one row per customer and month first; a customer's first-ever
    month comes from that small table, so no step holds a customer's lines together.
    """
    lines = orders.filter(F.col("OrderDate").isNotNull() & F.col("CustomerID").isNotNull())
    cm = lines.groupBy("CustomerID", month_start("OrderDate").alias("month_start")).agg(
        F.sum("TotalAmount").alias("rev"))
    first = cm.groupBy("CustomerID").agg(F.min("month_start").alias("_first"))
    j = cm.join(first, "CustomerID")
    agg = j.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("_first") == F.col("month_start")).alias("new_customers"),
        F.sum("rev").alias("_rev"))
    return agg.select("month_start", "active_customers", "new_customers",
                      safe_div("_rev", "active_customers").alias("revenue_per_customer"))


def fulfillment_measures(orders: DataFrame, on_time_days: int = 7) -> DataFrame:
    """Average ship and delivery days from the order date and the on-time rate per month."""
    lines = orders.filter(F.col("OrderDate").isNotNull())
    deliver = F.datediff("DeliveryDate", "OrderDate")
    agg = lines.groupBy(month_start("OrderDate").alias("month_start")).agg(
        F.avg(F.datediff("ShipDate", "OrderDate")).alias("avg_ship_days"),
        F.avg(deliver).alias("avg_delivery_days"),
        F.count_if((deliver <= on_time_days) | F.col("DeliveryDate").isNull()).alias("_on_time"),
        F.count(F.lit(1)).alias("_lines"))
    return agg.select("month_start", "avg_ship_days", "avg_delivery_days",
                      safe_div("_on_time", "_lines").alias("on_time_rate"))


def geographic_measures(customers: DataFrame, geography: DataFrame, orders: DataFrame,
                        home: str = HOME_COUNTRY) -> DataFrame:
    """Domestic and international customers and revenue, countries and continents served. A place
    without a country is not at home: its customers are international."""
    place = customers.select("CustomerID", "GeoID").join(
        geography.select("GeoID", "Country", "Continent"), "GeoID")
    rev = orders.groupBy("CustomerID").agg(F.sum("TotalAmount").alias("_rev"))
    j = place.join(rev, "CustomerID", "left")
    dom = F.col("Country") == home
    intl = ~dom | F.col("Country").isNull()
    agg = j.agg(
        F.count_if(intl).alias("international_customers"),
        F.count_if(dom).alias("domestic_customers"),
        _sum_if(intl, "_rev").alias("intl_revenue"), _sum_if(dom, "_rev").alias(
            "domestic_revenue"),
        F.count_distinct("Country").alias("countries_served"),
        F.count_distinct("Continent").alias("continents_served"))
    z = F.lit(0.0)
    total = F.coalesce("intl_revenue", z) + F.coalesce("domestic_revenue", z)
    return agg.select(
        "international_customers", "domestic_customers", "intl_revenue", "domestic_revenue",
        safe_div(F.col("intl_revenue"), total).alias("intl_revenue_pct"), "countries_served",
        "continents_served", safe_div(total, F.col("countries_served")).alias(
            "revenue_per_country"))


def employee_locations(employees: DataFrame, geography: DataFrame) -> DataFrame:
    """Distinct cities that have an employee, per country."""
    j = employees.select("EmployeeID", "GeoID").join(
        geography.select("GeoID", "City", "Country"), "GeoID")
    return j.groupBy("Country").agg(F.count_distinct("City").alias("employee_locations"),
                                    F.count(F.lit(1)).alias("employees"))


def inventory_measures(inventory: DataFrame, ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Stock measures on each warehouse's latest snapshot date, with inventory turnover."""
    per_day = inventory.groupBy("WarehouseID", "SnapshotDate").agg(
        F.sum("TotalInventoryValue").alias("current_value"),
        F.sum("QuantityOnHand").alias("units_on_hand"),
        F.avg("DaysOfSupply").alias("avg_days_of_supply"),
        F.count_distinct(F.when(F.lower("Status").isin("low stock", "critical"),
                                F.col("BookID"))).alias("low_stock_items"))
    latest = per_day.groupBy("WarehouseID").agg(
        F.max_by(F.struct("SnapshotDate", "current_value", "units_on_hand", "avg_days_of_supply",
                          "low_stock_items"), "SnapshotDate").alias("l"))
    cogs = ledger_with_accounts(ledger, accounts).filter(F.col("_cat") == COGS).agg(
        F.abs(F.sum("Amount")))
    j = latest.withColumn("_cogs", cogs.scalar())
    return j.select(
        "WarehouseID", F.col("l.SnapshotDate").alias("latest_date"),
        F.col("l.current_value").alias("current_value"),
        F.col("l.units_on_hand").alias("units_on_hand"),
        F.col("l.avg_days_of_supply").alias("avg_days_of_supply"),
        F.col("l.low_stock_items").alias("low_stock_items"),
        safe_div("_cogs", "l.current_value").alias("turnover"))


def return_measures(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Returned units, refunds, return rate and damage rate per book. Rows without a book form
    one row, and a book without damaged returns has a damage rate of 0."""
    r = returns.groupBy("BookID").agg(
        F.sum("Quantity").alias("total_returns"), F.sum("RefundAmount").alias("total_refunds"),
        _sum_if(lower_eq("Condition", "Damaged"), "Quantity").alias("damaged_returns"))
    s = orders.groupBy("BookID").agg(F.sum("Quantity").alias("sold_units"))
    j = r.unionByName(s, allowMissingColumns=True).groupBy("BookID").agg(
        *[F.max(c).alias(c) for c in ("total_returns", "total_refunds", "damaged_returns",
                                      "sold_units")])
    damaged = F.when(F.col("total_returns").isNotNull(),
                     F.coalesce("damaged_returns", F.lit(0).cast("long")))
    return j.withColumn("damaged_returns", damaged).select(
        "BookID", "total_returns", "total_refunds", "sold_units",
        safe_div("total_returns", "sold_units").alias("return_rate"), "damaged_returns",
        safe_div("damaged_returns", "total_returns").alias("damage_rate"))


def revenue_total(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row: summed Amount of all postings to revenue-type accounts."""
    return ledger_with_accounts(ledger, accounts).filter(F.col("_type") == "revenue").agg(
        F.sum("Amount").alias("_revenue"))


def workforce_measures(employees: DataFrame, ledger: DataFrame, accounts: DataFrame,
                       as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Active headcount by employment type, average tenure and revenue per employee."""
    et = F.lower("EmploymentType")
    active = employees.filter(F.col("IsActive"))
    agg = active.groupBy("DepartmentID").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count_if(et == "full-time").alias("full_time"),
        F.count_if(et.isin("part-time", "contract")).alias("part_time_contract"),
        F.avg(F.lit(as_of.year) - F.year("HireDate")).alias("avg_tenure_years"))
    j = agg.withColumn("_revenue", revenue_total(ledger, accounts).scalar())
    return j.select("DepartmentID", "headcount", "full_time", "part_time_contract",
                    F.col("avg_tenure_years").cast("double"),
                    safe_div("_revenue", "headcount").alias("revenue_per_employee"))


def payroll_measures(payroll: DataFrame, ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Payroll cost and pay components per pay year, with cost per revenue dollar. Pay without a date is a
    row of its own, whose cost is compared with no revenue."""
    agg = payroll.groupBy(F.year("PayDate").alias("year")).agg(
        F.sum("NetPay").alias("total_payroll"), F.sum("BaseSalary").alias("total_base"),
        F.sum("Bonus").alias("total_bonus"), F.sum("Overtime").alias("total_overtime"),
        F.count_distinct("EmployeeID").alias("_paid"))
    rev = ledger_with_accounts(ledger, accounts).filter(F.col("_type") == "revenue").groupBy(
        F.year("TransactionDate").alias("year")).agg(F.sum("Amount").alias("_revenue"))
    j = agg.join(rev, "year", "left")
    return j.select("year", "total_payroll", "total_base", "total_bonus", "total_overtime",
                    safe_div("total_base", "_paid").alias("avg_salary"),
                    safe_div("total_bonus", "total_base").alias("bonus_pct_of_base"),
                    safe_div("total_payroll", "_revenue").alias("cost_per_revenue_dollar"))


def review_measures(reviews: DataFrame) -> DataFrame:
    """Average score, top performers and their rate per review year."""
    top = F.lower("PerformanceRating").isin("exceeds expectations", "outstanding")
    agg = reviews.groupBy(F.year("ReviewDate").alias("year")).agg(
        F.avg("OverallScore").alias("avg_score"), F.count_if(top).alias("top_performers"),
        F.count(F.lit(1)).alias("_rows"))
    return agg.select("year", "avg_score", "top_performers",
                      safe_div("top_performers", "_rows").alias("top_performer_rate"))


def recruitment_measures(recruitment: DataFrame, ledger: DataFrame,
                         fee_account: int = 1050) -> DataFrame:
    """Open positions, time to fill, offer acceptance, interview rate and cost per hire."""
    st = F.lower("Status")
    agg = recruitment.groupBy("DepartmentID").agg(
        F.count_if(st == "open").alias("open_positions"),
        F.count_if(st == "filled").alias("filled"),
        F.avg(F.when(st == "filled", F.col("TimeToFillDays"))).alias("avg_time_to_fill"),
        F.sum("OfferAccepted").alias("_acc"), F.sum("OffersExtended").alias("_ext"),
        F.sum("Interviewed").alias("_int"), F.sum("ApplicationsReceived").alias("_app"))
    fees = ledger.filter(F.col("AccountID") == fee_account).agg(F.abs(F.sum("Amount")))
    j = agg.withColumn("_fees", fees.scalar())
    return j.select("DepartmentID", "open_positions", "filled", "avg_time_to_fill",
                    safe_div("_acc", "_ext").alias("offer_acceptance_rate"),
                    safe_div("_int", "_app").alias("interview_rate"),
                    safe_div("_fees", "filled").alias("cost_per_hire"))
