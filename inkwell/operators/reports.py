"""Tables behind the report pages: top-k lists, waterfalls, subtotal matrices, funnels,
distributions and row-level filters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions import month_start, round_half_up, safe_div, year_quarter
from inkwell.operators.joins import join_by_key
from inkwell.operators.measures import COGS, HOME_COUNTRY, ledger_with_accounts
from inkwell.operators.views import full_name
from inkwell.operators.windows import running_by_group


def book_revenue(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("BookID").isNotNull()).groupBy("BookID").agg(
        F.sum("TotalAmount").alias("revenue"), F.sum("Quantity").alias("units"))


def top_books(orders: DataFrame, books: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` books with the highest order revenue (ties by BookID), with rank and title.

    A distributed top-k: ``orderBy().limit()`` keeps k rows per task and merges them.
    """
    top = book_revenue(orders).orderBy(F.col("revenue").desc(), F.col("BookID").asc()).limit(k)
    w = Window.orderBy(F.col("revenue").desc(), F.col("BookID").asc())  # k rows only
    ranked = top.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.join(books.select("BookID", "Title"), "BookID", "left").select(
        "rank", "BookID", "Title", "revenue", "units")


def top5_book_trend(orders: DataFrame, k: int = 5) -> DataFrame:
    """Monthly revenue of the ``k`` books with the highest overall revenue."""
    all_rev = orders.filter(F.col("BookID").isNotNull()).groupBy("BookID").agg(
        F.sum("TotalAmount").alias("revenue"))
    top = all_rev.orderBy(F.col("revenue").desc(), F.col("BookID").asc()).limit(k).select(
        "BookID")
    lines = orders.filter(F.col("OrderDate").isNotNull()).join(F.broadcast(top), "BookID",
                                                              "left_semi")
    return lines.groupBy("BookID", month_start("OrderDate").alias("month_start")).agg(
        F.sum("TotalAmount").alias("revenue"))


def _step(step: int, label: str, amount) -> F.Column:
    return F.struct(F.lit(step).alias("step"), F.lit(label).alias("label"),
                    amount.alias("amount"))


def profit_waterfall(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Revenue, cost of goods, gross profit, other expenses and operating profit, in order."""
    lg = ledger_with_accounts(ledger, accounts)
    t, c = F.col("_type"), F.col("_cat")
    sums = lg.agg(
        F.sum(F.when(t == "revenue", F.col("Amount"))).alias("rev"),
        F.sum(F.when(c == COGS, F.col("Amount"))).alias("cogs"),
        F.sum(F.when((t == "expense") & (c != COGS), F.col("Amount"))).alias("other"))
    z = F.lit(0.0)
    rev = F.coalesce("rev", z)
    cogs = -F.abs(F.coalesce("cogs", z))
    other = -F.abs(F.coalesce("other", z))
    steps = sums.select(F.inline(F.array(
        _step(1, "Revenue", rev),
        _step(2, "COGS", cogs),
        _step(3, "Gross Profit", rev + cogs),
        _step(4, "Other Expenses", other),
        _step(5, "Operating Profit", rev + cogs + other),
    )))
    return steps.select(F.col("step").cast("int"), "label", "amount")


def subtotal_matrix(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Amounts by account category and account across fiscal quarters, with category
    subtotals and grand totals per quarter (a rollup)."""
    j = ledger.join(accounts.select("AccountID", "AccountCategory", "AccountName"), "AccountID")
    # Rollup over (quarter, category, name): grouping id 0 is an account row, 1 a category
    # subtotal, 3 a quarter total; 7 (no quarter) is not reported.
    rolled = j.rollup("FiscalQuarter", "AccountCategory", "AccountName").agg(
        F.sum("Amount").alias("amount"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "account").when(F.col("_gid") == 1, "category").when(
        F.col("_gid") == 3, "total")
    out = rolled.withColumn("level", level).filter(F.col("level").isNotNull())
    return out.select("level", "AccountCategory", "AccountName", "FiscalQuarter", "amount")


def salary_distribution(payroll: DataFrame, employees: DataFrame,
                        departments: DataFrame) -> DataFrame:
    """Minimum, quartiles (linear interpolation) and maximum of base salary per department."""
    dept = employees.select("EmployeeID", "DepartmentID").join(
        departments.filter(F.col("DepartmentName").isNotNull()).select(
            "DepartmentID", "DepartmentName"), "DepartmentID")
    j = payroll.select("EmployeeID", "BaseSalary").join(dept, "EmployeeID")
    # Lines are counted per salary, and the counts summed up in order of salary over all tasks: a
    # quartile is the first salary whose running count reaches its position.
    counts = j.groupBy("DepartmentName", "BaseSalary").agg(F.count(F.lit(1)).alias("_lines")).withColumn(
        "_paid", F.when(F.col("BaseSalary").isNotNull(), F.col("_lines")))
    upto = running_by_group(counts, ["DepartmentName"], [F.col("BaseSalary")], {"_upto": "_paid"}, "_place")
    sizes = upto.groupBy("DepartmentName").agg(
        F.sum("_lines").alias("pay_lines"), F.sum("_paid").alias("_size"),
        F.min("BaseSalary").alias("min_salary"), F.max("BaseSalary").alias("max_salary"))
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}

    def at(place: F.Column) -> F.Column:
        return F.min(F.when(F.col("_upto") > place, F.col("BaseSalary")))
    found = upto.join(sizes.select("DepartmentName", "_size"), "DepartmentName").groupBy("DepartmentName").agg(
        *[f((F.col("_size") - 1) * q).alias(f"{name}{end}") for name, q in quartiles.items()
          for end, f in (("_low", lambda p: at(F.floor(p))), ("_high", lambda p: at(F.ceil(p))))])
    both = sizes.join(found, "DepartmentName")
    part = {name: F.pmod((F.col("_size") - 1) * q, F.lit(1.0)) for name, q in quartiles.items()}
    return both.select("DepartmentName", "pay_lines", "min_salary", *[
        (F.col(f"{name}_low") * (1 - part[name]) + F.col(f"{name}_high") * part[name]).alias(name)
        for name in quartiles], "max_salary")


def _stage(order: int, stage: str, count, prev) -> F.Column:
    return F.struct(F.lit(order).alias("stage_order"), F.lit(stage).alias("stage"),
                    count.alias("count"), prev.alias("prev"))


def recruitment_funnel(recruitment: DataFrame) -> DataFrame:
    """Applications, interviews, offers and acceptances with conversion between stages."""
    sums = recruitment.agg(
        F.sum("ApplicationsReceived").alias("a"), F.sum("Interviewed").alias("i"),
        F.sum("OffersExtended").alias("o"), F.sum("OfferAccepted").alias("c"))
    stages = sums.select(F.inline(F.array(
        _stage(1, "Applications", F.col("a"), F.lit(None).cast("long")),
        _stage(2, "Interviews", F.col("i"), F.col("a")),
        _stage(3, "Offers", F.col("o"), F.col("i")),
        _stage(4, "Acceptances", F.col("c"), F.col("o")),
    )))
    return stages.select(
        F.col("stage_order").cast("int"), "stage", F.col("count").cast("long"),
        F.when(F.col("prev") > 0, round_half_up(100.0 * F.col("count") / F.col("prev"), 2))
        .alias("conversion_pct"))


def org_breakdown(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Each employee under department and manager, with both headcounts."""
    j = employees.join(departments.select("DepartmentID", "DepartmentName"), "DepartmentID",
                       "left")
    # Counts are aggregated and joined back, so no task holds a whole department. NULL keys
    # count as one department or manager.
    teams = j.groupBy(F.col("DepartmentName").alias("_d"), F.col("ManagerID").alias("_m")).agg(
        F.count(F.lit(1)).alias("manager_headcount"))
    names = teams.groupBy(F.col("_d").alias("_name")).agg(
        F.sum("manager_headcount").alias("department_headcount"))
    heads = teams.join(names, F.col("_d").eqNullSafe(F.col("_name")))
    return j.join(heads, F.col("DepartmentName").eqNullSafe(F.col("_d"))
                  & F.col("ManagerID").eqNullSafe(F.col("_m"))).select(
        "DepartmentName", "ManagerID", "EmployeeID", full_name().alias("employee_name"),
        "department_headcount", "manager_headcount")


def salary_ranges(recruitment: DataFrame) -> DataFrame:
    """Lowest and highest advertised salary per job title."""
    return recruitment.groupBy("JobTitle").agg(
        F.count(F.lit(1)).alias("requisitions"), F.min("SalaryRangeMin").alias("lowest"),
        F.max("SalaryRangeMax").alias("highest"))


def open_requisitions(recruitment: DataFrame, departments: DataFrame,
                      as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Open requisitions with department name, applications and days open."""
    j = recruitment.filter(F.col("Status") == "Open").join(
        departments.select("DepartmentID", "DepartmentName"), "DepartmentID", "left")
    return j.select("RequisitionID", "DepartmentName", "JobTitle", "OpenDate",
                    "ApplicationsReceived",
                    F.datediff(F.lit(as_of), F.col("OpenDate")).alias("days_open"))


def revenue_by_quarter_genre(orders: DataFrame, books: DataFrame) -> DataFrame:
    """Order revenue, units and orders by calendar quarter and book genre."""
    per_book = orders.filter(F.col("OrderDate").isNotNull()).groupBy(
        year_quarter("OrderDate").alias("year_quarter"), "BookID").agg(
        F.sum("TotalAmount").alias("revenue"), F.sum("Quantity").alias("units"),
        F.count("OrderID").alias("orders"))
    j = per_book.join(books.select("BookID", "Genre"), "BookID", "left")
    return j.groupBy("year_quarter", "Genre").agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units"),
        F.sum("orders").alias("orders"))


def latest_quarter_revenue(orders: DataFrame, books: DataFrame) -> DataFrame:
    """Revenue and units by genre in the calendar quarter of the latest order date."""
    dated = orders.filter(F.col("OrderDate").isNotNull())
    latest = dated.agg(F.trunc(F.max("OrderDate"), "quarter").alias("_q"))
    lines = dated.withColumn("_q", F.trunc("OrderDate", "quarter")).join(
        F.broadcast(latest), "_q", "left_semi")  # one row
    per_book = lines.groupBy("_q", "BookID").agg(
        F.sum("TotalAmount").alias("revenue"), F.sum("Quantity").alias("units"))
    j = per_book.join(books.select("BookID", "Genre"), "BookID", "left")
    return j.groupBy(year_quarter("_q").alias("year_quarter"), "Genre").agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units"))


def department_row_filter(payroll: DataFrame, employees: DataFrame,
                          email: str | F.Column) -> DataFrame:
    """Pay lines of the department(s) of the employee(s) with the given e-mail address
    (trimmed, any case); a Column may give the address, such as a scalar subquery."""
    wanted = F.lower(F.trim(email if isinstance(email, F.Column) else F.lit(email)))
    allowed = employees.filter(F.lower(F.col("Email")) == wanted).select(
        "DepartmentID").distinct()
    staff = employees.select("EmployeeID", "DepartmentID").join(allowed, "DepartmentID",
                                                                "left_semi")
    j = payroll.join(staff, "EmployeeID")
    return j.select("PayrollID", "EmployeeID", "DepartmentID", "PayDate", "BaseSalary", "NetPay")


def region_row_filter(orders: DataFrame, customers: DataFrame,
                      regions: Sequence[str]) -> DataFrame:
    """Order lines of customers whose region is in ``regions`` (trimmed, any case)."""
    wanted = [r.strip().lower() for r in regions]
    cust = customers.select("CustomerID", "Region").filter(
        F.lower(F.trim("Region")).isin(*wanted) if wanted else F.lit(False))
    j = join_by_key(orders, cust, "CustomerID", "inner")
    return j.select("OrderID", "CustomerID", "Region", "OrderDate", "TotalAmount")


def return_reason_matrix(returns: DataFrame, orders: DataFrame, books: DataFrame) -> DataFrame:
    """Returned units, refunds and return rate by book and return reason, with a subtotal
    row per book and a grand total (a rollup).

    The rate is returned units over the units sold of the book (of all books on the total
    row); sold units are aggregated per book before they are joined, so no fact row meets
    another.
    """
    rolled = returns.rollup("BookID", "Reason").agg(
        F.sum("Quantity").alias("return_units"), F.sum("RefundAmount").alias("refunds"),
        F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "reason").when(F.col("_gid") == 1, "book").otherwise(
        "total")
    sold = orders.groupBy("BookID").agg(F.sum("Quantity").alias("_sold"))
    # A NULL BookID on a detail or book row is a book of its own; the total row takes all.
    per_book = rolled.filter(F.col("_gid") != 3).join(
        sold, rolled["BookID"].eqNullSafe(sold["BookID"]), "left").drop(sold["BookID"])
    total = rolled.filter(F.col("_gid") == 3).withColumn("_sold", orders.agg(
        F.sum("Quantity")).scalar())
    out = per_book.unionByName(total).join(books.select("BookID", "Title"), "BookID", "left")
    return out.select(
        level.alias("level"), "BookID", "Title", "Reason", "return_units", "refunds",
        safe_div(F.col("return_units"), F.col("_sold")).alias("return_rate"))


def top_customers(orders: DataFrame, customers: DataFrame, geography: DataFrame,
                  k: int = 10, home: str = HOME_COUNTRY) -> DataFrame:
    """The ``k`` customers with the highest order revenue overall (scope ``all``) and among
    customers whose place is outside ``home`` (scope ``international``), with rank.

    Revenue, distinct orders and the unweighted mean discount are aggregated per customer
    first; each list is a distributed top-k (``orderBy().limit()``) over those rows, ties
    broken by CustomerID.
    """
    per_customer = orders.filter(F.col("CustomerID").isNotNull()).groupBy("CustomerID").agg(
        F.sum("TotalAmount").alias("revenue"), F.count("OrderID").alias("orders"),
        F.avg("Discount").alias("avg_discount"))
    place = customers.select("CustomerID", "CustomerName", "CustomerType", "Region",
                             "GeoID").join(
        geography.select("GeoID", F.col("Country").alias("place_country")), "GeoID", "left")
    j = per_customer.join(place.drop("GeoID"), "CustomerID", "left")
    order = [F.col("revenue").desc(), F.col("CustomerID").asc()]
    intl = F.col("place_country").isNotNull() & (F.col("place_country") != home)
    top_all = j.orderBy(*order).limit(k).withColumn("scope", F.lit("all"))
    top_intl = j.filter(intl).orderBy(*order).limit(k).withColumn("scope", F.lit("international"))
    w = Window.partitionBy("scope").orderBy(*order)  # at most k rows per scope
    ranked = top_all.unionByName(top_intl).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select("scope", "rank", "CustomerID", "CustomerName", "CustomerType", "Region",
                         F.col("place_country").alias("Country"), "orders", "revenue",
                         "avg_discount")


def _orders_per_customer(orders: DataFrame, *keys: F.Column) -> DataFrame:
    """Revenue and number of orders per customer and ``keys``, so that a customer with very many orders is
    a few rows when it meets the customer table. Cleaned orders have one row per id."""
    return orders.filter(F.col("CustomerID").isNotNull()).groupBy("CustomerID", *keys).agg(
        F.sum("TotalAmount").alias("_revenue"), F.count("OrderID").alias("_orders"))


def customer_type_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order revenue, distinct orders and distinct ordering customers by customer type and
    order month: the customer page's stacked bar and order-volume trend.

    Lines without a date or customer are left out; a customer missing from the customer
    table, or without a type, counts under ``Unknown``.
    """
    per_customer = _orders_per_customer(
        orders.filter(F.col("OrderDate").isNotNull()),
        month_start("OrderDate").alias("month_start"))
    typed = per_customer.join(customers.select("CustomerID", "CustomerType"), "CustomerID", "left")
    ctype = F.coalesce(F.col("CustomerType"), F.lit("Unknown")).alias("CustomerType")
    return typed.groupBy(ctype, "month_start").agg(
        F.sum("_revenue").alias("revenue"), F.sum("_orders").alias("orders"),
        F.count_distinct("CustomerID").alias("customers"))


def continent_revenue(orders: DataFrame, customers: DataFrame,
                      geography: DataFrame) -> DataFrame:
    """Order revenue, distinct orders and distinct ordering customers per continent,
    country and customer type of the customer's place, with the revenue of the continent
    and type across its countries and the row's share of it.

    A customer without a known place counts under continent and country ``Unknown``; a
    customer without a type under type ``Unknown``.
    """
    per_customer = _orders_per_customer(orders)
    place = customers.select("CustomerID", "CustomerType", "GeoID").join(
        geography.select("GeoID", "Continent", "Country"), "GeoID", "left").drop("GeoID")
    j = per_customer.join(place, "CustomerID", "left")
    unknown = F.lit("Unknown")
    keys = [F.coalesce(F.col(c), unknown).alias(c)
            for c in ("Continent", "Country", "CustomerType")]
    by_country = j.groupBy(*keys).agg(
        F.sum("_revenue").alias("revenue"), F.sum("_orders").alias("orders"),
        F.count_distinct("CustomerID").alias("customers"))
    w = Window.partitionBy("Continent", "CustomerType")  # one row per country in the frame
    return by_country.withColumn("continent_type_revenue", F.sum("revenue").over(w)).withColumn(
        "share_of_continent_type", safe_div(F.col("revenue"), F.col("continent_type_revenue")))


def latest_snapshot(inventory: DataFrame) -> DataFrame:
    """Stock rows of each warehouse's latest snapshot date.

    The latest dates are one row per warehouse; the join is left to the planner, which
    broadcasts that side only when its measured size is under the broadcast threshold.
    """
    dated = inventory.filter(F.col("SnapshotDate").isNotNull())
    latest = dated.groupBy("WarehouseID").agg(F.max("SnapshotDate").alias("SnapshotDate"))
    return dated.join(latest, ["WarehouseID", "SnapshotDate"], "left_semi")


def inventory_status(inventory: DataFrame) -> DataFrame:
    """Books, units on hand, available units and value by warehouse and stock status on
    each warehouse's latest snapshot, with each status's share of the warehouse's value."""
    cur = latest_snapshot(inventory)
    by_status = cur.groupBy("WarehouseID", "SnapshotDate", "Status").agg(
        F.count_distinct("BookID").alias("books"), F.sum("QuantityOnHand").alias("units_on_hand"),
        F.sum("QuantityAvailable").alias("units_available"),
        F.sum("TotalInventoryValue").alias("inventory_value"))
    w = Window.partitionBy("WarehouseID")  # a handful of statuses per warehouse
    return by_status.select(
        "WarehouseID", F.col("SnapshotDate").alias("latest_date"), "Status", "books",
        "units_on_hand", "units_available", "inventory_value",
        safe_div(F.col("inventory_value"), F.sum("inventory_value").over(w)).alias("value_share"))


# Days-of-supply bands of the stock page: under 30 days is red, under 60 yellow, else green.
SUPPLY_BANDS = ((30, "Red"), (60, "Yellow"))


def days_of_supply_by_book(inventory: DataFrame, books: DataFrame) -> DataFrame:
    """Mean days of supply per book over the warehouses' latest snapshots, with its band."""
    per_book = latest_snapshot(inventory).groupBy("BookID").agg(
        F.avg("DaysOfSupply").alias("avg_days_of_supply"),
        F.sum("QuantityOnHand").alias("units_on_hand"))
    d = F.col("avg_days_of_supply")
    band = F.when(d.isNull(), F.lit(None).cast("string"))
    for limit, name in SUPPLY_BANDS:
        band = band.when(d < limit, name)
    band = band.otherwise("Green")
    j = per_book.join(books.select("BookID", "Title"), "BookID", "left")
    return j.select("BookID", "Title", "avg_days_of_supply", "units_on_hand",
                    band.alias("supply_band"))


def staff_by_location(employees: DataFrame) -> DataFrame:
    """Active headcount by location and employment type, with each location's total."""
    active = employees.filter(F.col("IsActive"))
    per = active.groupBy("Location", "EmploymentType").agg(F.count(F.lit(1)).alias("headcount"))
    w = Window.partitionBy("Location")  # a few employment types per location
    return per.select("Location", "EmploymentType", "headcount",
                      F.sum("headcount").over(w).alias("location_headcount"))


def reviews_by_rating(reviews: DataFrame) -> DataFrame:
    """Review counts and mean overall score by performance rating and review year, with
    the rating's share of the year's reviews."""
    per = reviews.groupBy(F.year("ReviewDate").alias("review_year"), "PerformanceRating").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("OverallScore").alias("avg_score"),
        F.count_distinct("EmployeeID").alias("employees"))
    w = Window.partitionBy("review_year")  # a few ratings per year
    return per.select("review_year", "PerformanceRating", "reviews", "avg_score", "employees",
                      safe_div(F.col("reviews"), F.sum("reviews").over(w)).alias("share"))
