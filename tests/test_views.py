"""The eight reporting views on small made-up tables, against values worked out by hand. The tables hold
NULLs, unknown keys, customers without orders and two customers who share a name and place."""

import datetime as dt

import pytest

from inkwell.operators import views

D = dt.date


@pytest.fixture(scope="module")
def tables(spark):
    def table(columns, *rows):
        return spark.createDataFrame(list(rows), columns)
    return {
        "orders": table(
            "OrderID string, CustomerID string, BookID string, OrderDate date, Quantity bigint, TotalAmount double, "
            "Discount double, OrderStatus string",
            ("O1", "C1", "B1", D(2024, 1, 5), 2, 20.0, 0.1, "Delivered"),
            ("O2", "C1", "B2", D(2024, 2, 10), 1, 30.0, 0.3, "Delivered"),
            ("O3", "C2", "B1", D(2024, 1, 20), 3, 30.0, 0.0, "Shipped"),
            ("O4", None, "B1", D(2024, 3, 1), 5, 50.0, None, "Delivered"),
            ("O5", "C2", "B1", None, 0, 0.0, 0.2, "Cancelled"),
            ("O6", "C3", "B9", D(2024, 2, 1), 1, 7.0, 0.0, "Delivered"),
            ("O7", "C3", "B3", D(2024, 2, 1), 0, 0.0, 0.0, "Delivered")),
        "books": table(
            "BookID string, Title string, AuthorID string, Genre string, ImprintName string, ListPrice double, "
            "PrintRunSize bigint",
            ("B1", "First", "A1", "Fiction", "Oak", 12.0, 1000), ("B2", "Second", "A9", None, None, None, None),
            ("B3", "Third", "A2", "Fiction", "Oak", 9.0, 10), ("B4", "Unsold", "A1", "Fiction", "Oak", 9.0, 10)),
        "authors": table("AuthorID string, FirstName string, LastName string", ("A1", "Ann", "Lee"), ("A2", "Mo", None)),
        "customers": table(
            "CustomerID string, CustomerName string, CustomerType string, Region string, GeoID string",
            ("C1", "Ann", "Retail", "West", "G1"), ("C2", "Bo", "Library", "East", "G2"),
            ("C3", "Cy", "Retail", None, "G9"), ("C4", "Di", "Retail", "East", "G2"), ("C5", "Bo", "Library", "East", "G2")),
        "geography": table(
            "GeoID string, Country string, Continent string, Region string, City string, Latitude double, Longitude double",
            ("G1", "United States", "North America", "West", "Reno", 1.0, 2.0),
            ("G2", "Canada", "North America", None, "Ottawa", 3.0, 4.0)),
    }


def rows_of(df) -> set[tuple]:
    """All rows as tuples, doubles rounded so that the order of summation doesn't matter."""
    rows = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_book_sales_performance(tables):
    assert rows_of(views.book_sales_performance(tables["books"], tables["authors"], tables["orders"])) == {
        ("B1", "First", "Ann Lee", "Fiction", "Oak", 12.0, 1000, 7, 70.0, 0.1, 1, 10.0),
        ("B2", "Second", None, None, None, None, None, 1, 30.0, 0.3, 1, 30.0),
        ("B3", "Third", None, "Fiction", "Oak", 9.0, 10, 0, 0.0, 0.0, 1, None)}


def test_customer_order_summary(tables):
    assert rows_of(views.customer_order_summary(tables["customers"], tables["orders"])) == {
        ("C1", "Ann", "Retail", "West", 2, 3, 50.0, 0.2, D(2024, 1, 5), D(2024, 2, 10), 2),
        ("C2", "Bo", "Library", "East", 2, 3, 30.0, 0.1, D(2024, 1, 20), D(2024, 1, 20), 1),
        ("C3", "Cy", "Retail", None, 2, 1, 7.0, 0.0, D(2024, 2, 1), D(2024, 2, 1), 2),
        ("C4", "Di", "Retail", "East", 0, None, None, None, None, None, 0),
        ("C5", "Bo", "Library", "East", 0, None, None, None, None, None, 0)}


def test_geographic_sales_merges_customers_alike(tables):
    ottawa = ("Canada", "North America", None, "Ottawa", 3.0, 4.0)
    assert rows_of(views.geographic_sales(tables["geography"], tables["customers"], tables["orders"])) == {
        ("United States", "North America", "West", "Reno", 1.0, 2.0, "Ann", "Retail", 2, 3, 50.0),
        (*ottawa, "Bo", "Library", 2, 3, 30.0), (*ottawa, "Di", "Retail", 0, None, None)}


def test_sales_by_region(tables):
    assert rows_of(views.sales_by_region(tables["geography"], tables["customers"], tables["orders"])) == {
        ("North America", "West", "United States", 1, 2, 50.0, 3, 0.2),
        ("North America", None, "Canada", 1, 1, 30.0, 3, 0.0)}


def test_return_analysis(spark, tables):
    returns = spark.createDataFrame(
        [("B1", "C2", "Damaged", "Used", 1, 5.0), ("B1", "C5", "Damaged", "Used", 2, 6.0), ("B1", "C2", None, "Used", 1, 1.0),
         ("B9", "C1", "Damaged", "Used", 1, 2.0), ("B1", None, "Damaged", "Used", 1, 2.0)],
        "BookID string, CustomerID string, Reason string, Condition string, Quantity bigint, RefundAmount double")
    assert rows_of(views.return_analysis(returns, tables["books"], tables["customers"])) == {
        ("B1", "First", "Fiction", "Bo", "Library", "Damaged", "Used", 3, 11.0),
        ("B1", "First", "Fiction", "Bo", "Library", None, "Used", 1, 1.0)}


def test_monthly_financial_summary_merges_accounts_alike(spark):
    ledger = spark.createDataFrame(
        [("FY24", "Q1", 1, "A1", 10.0), ("FY24", "Q1", 1, "A2", 5.0), (None, None, None, "A1", -3.0), ("FY24", "Q1", 1, "A9", 99.0)],
        "FiscalYear string, FiscalQuarter string, FiscalMonth bigint, AccountID string, Amount double")
    accounts = spark.createDataFrame(
        [("A1", "Revenue", None, "Sales"), ("A2", "Revenue", None, "Sales")],
        "AccountID string, AccountType string, AccountCategory string, AccountName string")
    assert rows_of(views.monthly_financial_summary(ledger, accounts)) == {
        ("FY24", "Q1", 1, "Revenue", None, "Sales", 15.0, 2), (None, None, None, "Revenue", None, "Sales", -3.0, 1)}


def test_employee_cost_analysis(spark):
    hired = D(2020, 5, 1)
    employees = spark.createDataFrame(
        [("E1", "Al", "Ray", "Clerk", hired, "D1"), ("E2", "Bea", None, "Editor", hired, "D1"), ("E3", "Cy", "Orr", "Clerk", hired, "D9")],
        "EmployeeID string, FirstName string, LastName string, JobTitle string, HireDate date, DepartmentID string")
    departments = spark.createDataFrame([("D1", "Sales")], "DepartmentID string, DepartmentName string")
    payroll = spark.createDataFrame(
        [("E1", 100.0, 10.0, None, 90.0), ("E1", 100.0, None, None, 80.0), ("E3", 1.0, 1.0, 1.0, 1.0)],
        "EmployeeID string, BaseSalary double, Bonus double, Overtime double, NetPay double")
    assert rows_of(views.employee_cost_analysis(employees, departments, payroll)) == {
        ("Sales", "E1", "Al Ray", "Clerk", hired, 200.0, 10.0, None, 170.0, 2),
        ("Sales", "E2", None, "Editor", hired, None, None, None, None, 1)}


def test_inventory_health_bands(spark, tables):
    days = {"I1": 19, "I2": 20, "I3": 49, "I4": 50, "I5": 99, "I6": 100}
    stock = spark.createDataFrame(
        [(i, "B1", "W1", D(2024, 1, 1), 5, 4, 3, n, 60.0, "OK") for i, n in days.items()]
        + [("I7", "B9", "W1", None, 1, 1, 1, 1, 1.0, None), ("I8", "B1", "W9", None, 1, 1, 1, 1, 1.0, None)],
        "InventoryID string, BookID string, WarehouseID string, SnapshotDate date, QuantityOnHand bigint, "
        "QuantityAvailable bigint, ReorderPoint bigint, DaysOfSupply bigint, TotalInventoryValue double, Status string")
    warehouses = spark.createDataFrame([("W1", "North")], "WarehouseID string, WarehouseName string")
    got = {r.InventoryID: r for r in views.inventory_health(stock, tables["books"], warehouses).collect()}
    assert {i: r.supply_status for i, r in got.items()} == {
        "I1": "Critical", "I2": "Low", "I3": "Low", "I4": "Adequate", "I5": "Adequate", "I6": "Surplus"}
    assert (got["I1"].Title, got["I1"].Genre, got["I1"].WarehouseName, got["I1"].QuantityOnHand) == ("First", "Fiction", "North", 5)
