"""Reporting views over the cleaned star schema.

Each view aggregates its fact to the view's grain first and then joins the (smaller)
dimensions, so dimension joins never multiply fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions import bands, safe_div


def full_name(first: str = "FirstName", last: str = "LastName") -> F.Column:
    """First and last name with a space; NULL when either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def book_sales_performance(books: DataFrame, authors: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivered sales per book with the author's name."""
    sales = orders.filter(F.col("OrderStatus") == "Delivered").groupBy("BookID").agg(
        F.sum("Quantity").alias("units"), F.sum("TotalAmount").alias("revenue"),
        F.avg("Discount").alias("avg_discount"), F.count_distinct("CustomerID").alias("customers"))
    auth = authors.select("AuthorID", full_name().alias("author_name"))
    b = books.select("BookID", "Title", "AuthorID", "Genre", "ImprintName", "ListPrice",
                     "PrintRunSize")
    j = sales.join(b, "BookID").join(auth, "AuthorID", "left")
    return j.select("BookID", "Title", "author_name", "Genre", "ImprintName", "ListPrice",
                    "PrintRunSize", "units", "revenue", "avg_discount", "customers",
                    safe_div("revenue", "units").alias("revenue_per_unit"))


def monthly_financial_summary(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ledger sums and counts by fiscal period and account type, category and name."""
    by_acct = ledger.groupBy("FiscalYear", "FiscalQuarter", "FiscalMonth", "AccountID").agg(
        F.sum("Amount").alias("total_amount"), F.count(F.lit(1)).alias("transaction_count"))
    acc = accounts.select("AccountID", "AccountType", "AccountCategory", "AccountName")
    j = by_acct.join(acc, "AccountID")
    return j.groupBy("FiscalYear", "FiscalQuarter", "FiscalMonth", "AccountType",
                     "AccountCategory", "AccountName").agg(
        F.sum("total_amount").alias("total_amount"),
        F.sum("transaction_count").alias("transaction_count"))


def employee_cost_analysis(employees: DataFrame, departments: DataFrame,
                           payroll: DataFrame) -> DataFrame:
    """Pay totals per employee with department, name, title and hire date."""
    pay = payroll.groupBy("EmployeeID").agg(
        F.sum("BaseSalary").alias("total_base"), F.sum("Bonus").alias("total_bonus"),
        F.sum("Overtime").alias("total_overtime"), F.sum("NetPay").alias("total_net"),
        F.count(F.lit(1)).alias("pay_periods"))
    e = employees.join(departments.select("DepartmentID", "DepartmentName"), "DepartmentID")
    j = e.join(pay, "EmployeeID", "left")
    return j.select("DepartmentName", "EmployeeID", full_name().alias("employee_name"),
                    "JobTitle", "HireDate", "total_base", "total_bonus", "total_overtime",
                    "total_net",
                    F.coalesce("pay_periods", F.lit(1).cast("long")).alias("pay_periods"))


def inventory_health(inventory: DataFrame, books: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Snapshots of known books and warehouses with names and a supply status band."""
    j = inventory.join(books.select("BookID", "Title", "Genre"), "BookID").join(
        warehouses.select("WarehouseID", "WarehouseName"), "WarehouseID")
    return j.select(
        "InventoryID", "BookID", "Title", "Genre", "WarehouseID", "WarehouseName", "SnapshotDate",
        "QuantityOnHand", "QuantityAvailable", "ReorderPoint", "DaysOfSupply",
        "TotalInventoryValue", "Status",
        bands("DaysOfSupply", [("<", 20, "Critical"), ("<", 50, "Low"), ("<", 100, "Adequate")],
              "Surplus").alias("supply_status"))


def customer_order_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer with distinct orders and titles, units, revenue and order dates."""
    agg = orders.groupBy("CustomerID").agg(
        F.count("OrderID").alias("orders"), F.sum("Quantity").alias("units"),
        F.sum("TotalAmount").alias("revenue"), F.avg("Discount").alias("avg_discount"),
        F.min("OrderDate").alias("first_order"), F.max("OrderDate").alias("last_order"),
        F.count_distinct("BookID").alias("titles"))
    j = customers.select("CustomerID", "CustomerName", "CustomerType", "Region").join(
        agg, "CustomerID", "left")
    zero = F.lit(0).cast("long")
    return j.select("CustomerID", "CustomerName", "CustomerType", "Region",
                    F.coalesce("orders", zero).alias("orders"), "units", "revenue",
                    "avg_discount", "first_order", "last_order",
                    F.coalesce("titles", zero).alias("titles"))


def return_analysis(returns: DataFrame, books: DataFrame, customers: DataFrame) -> DataFrame:
    """Returned units and refunds by book, customer name and type, reason and condition."""
    by_cust = returns.groupBy("BookID", "CustomerID", "Reason", "Condition").agg(
        F.sum("Quantity").alias("returned_units"), F.sum("RefundAmount").alias("refunded"))
    j = by_cust.join(books.select("BookID", "Title", "Genre"), "BookID").join(
        customers.select("CustomerID", "CustomerName", "CustomerType"), "CustomerID")
    return j.groupBy("BookID", "Title", "Genre", "CustomerName", "CustomerType", "Reason",
                     "Condition").agg(F.sum("returned_units").alias("returned_units"),
                                      F.sum("refunded").alias("refunded")).select(
        "BookID", "Title", "Genre", "CustomerName", "CustomerType", "Reason", "Condition",
        "returned_units", "refunded")


def geographic_sales(geography: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, units and revenue by place and customer, keeping customers without orders."""
    per_cust = orders.groupBy("CustomerID").agg(
        F.sum("Quantity").alias("units"),
        F.sum("TotalAmount").alias("revenue"), F.count("OrderID").alias("_lines"))
    places = customers.select("CustomerID", "CustomerName", "CustomerType", "GeoID").join(
        geography.select("GeoID", "Country", "Continent", "Region", "City", "Latitude",
                         "Longitude"), "GeoID")
    keys = ["Country", "Continent", "Region", "City", "Latitude", "Longitude", "CustomerName",
            "CustomerType"]
    # Order ids are unique per line, so distinct orders of merged customers add up.
    j = places.join(per_cust, "CustomerID", "left")
    return j.groupBy(*keys).agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("orders"),
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))


def sales_by_region(geography: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivered or shipped sales by continent, region and country of the customer's place.

    Lines are summed per customer before the join, so a customer with a large share of the
    lines is one row when it meets the customer and place tables.
    """
    lines = orders.filter(F.col("OrderStatus").isin("Delivered", "Shipped"))
    per_cust = lines.groupBy("CustomerID").agg(
        F.count("OrderID").alias("_orders"), F.sum("TotalAmount").alias("_revenue"),
        F.sum("Quantity").alias("_units"), F.sum("Discount").alias("_disc_sum"),
        F.count("Discount").alias("_disc_n"))
    place = customers.select("CustomerID", "GeoID").join(
        geography.select("GeoID", "Continent", "Region", "Country"), "GeoID")
    j = per_cust.join(place, "CustomerID")
    return j.groupBy("Continent", "Region", "Country").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_orders").alias("orders"),
        F.sum("_revenue").alias("revenue"), F.sum("_units").alias("units"),
        safe_div(F.sum("_disc_sum"), F.sum("_disc_n")).alias("avg_discount"))
