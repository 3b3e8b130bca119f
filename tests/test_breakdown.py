"""Measures by chosen attributes, royalties, book profits, audit columns and salary quartiles,
on small made-up rows with NULLs, ties and unknown keys."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from inkwell.operators import breakdown, quality, reports

D = dt.date


@pytest.fixture(scope="module")
def tables(spark):
    make = spark.createDataFrame
    return {
        "orders": make([("O1", D(2025, 1, 5), "C1", "B1", 2, 20.0), ("O2", D(2025, 2, 5), "C1", "B1", 1, 10.0),
                        ("O3", D(2024, 1, 5), "C2", "B2", 4, 8.0), ("O4", D(2025, 3, 1), None, "B9", 1, 5.0),
                        ("O5", None, "C2", None, 1, 1.0)],
                       "OrderID string, OrderDate date, CustomerID string, BookID string, Quantity long, "
                       "TotalAmount double"),
        "returns": make([("B1", "C1", D(2025, 4, 1), 1, 9.0), ("B2", "C1", D(2025, 4, 1), 2, 3.0),
                         (None, None, None, 1, 1.0)],
                        "BookID string, CustomerID string, ReturnDate date, Quantity long, RefundAmount double"),
        "books": make([("B1", "One", "A1", "Crime", "Paperback", "Ink", 12.0),
                       ("B2", "Two", "A1", None, "E-Book", "Ink", 2.0), ("B3", "Three", None, "Crime", None, None, 1.0)],
                      "BookID string, Title string, AuthorID string, Genre string, Format string, "
                      "ImprintName string, ListPrice double"),
        "customers": make([("C1", "Retailer", "West", "Canada"), ("C2", None, "East", "Canada")],
                          "CustomerID string, CustomerType string, Region string, Country string"),
        "authors": make([("A1", "Ann", "Lee", 0.1, 5.0), ("A2", "Bo", None, None, 0.0)],
                        "AuthorID string, FirstName string, LastName string, RoyaltyRate double, AdvanceAmount double"),
        "ledger": make([(1, "B1", 100.0), (2, "B1", -40.0), (3, "B2", -6.0), (1, None, 7.0), (9, "B1", 5.0)],
                       "AccountID long, BookID string, Amount double"),
        "accounts": make([(1, "Revenue", "Sales"), (2, "Expense", "Cost Of Goods Sold"), (3, "Expense", "Royalties")],
                         "AccountID long, AccountType string, AccountCategory string"),
    }


def broken_down(t, by, filters=None):
    return breakdown.measure_breakdown(t["orders"], t["returns"], t["books"], t["customers"], by, filters)


def test_measures_by_genre_and_region_of_one_year(tables):
    got = {(r.Genre, r.Region): tuple(r)[2:] for r in broken_down(tables, ["Genre", "Region"], {"year": [2025]}).collect()}
    assert got == {("Crime", "West"): (2, 3, 30.0, 1, 9.0, 1 / 3),
                   (None, "West"): (0, 0, 0.0, 2, 3.0, None), (None, None): (1, 1, 5.0, 0, 0.0, 0.0)}


@pytest.mark.parametrize("filters", [{}, {"Region": ["WEST"]}, {"Genre": ["crime"], "month": [1, 2]}, {"Country": []}])
def test_parts_add_up_to_the_total_row(tables, filters):
    total, = broken_down(tables, [], filters).collect()
    for by in (["year"], ["Format", "month"], ["CustomerType", "ImprintName", "Country"]):
        rows = broken_down(tables, by, filters).collect()
        for name in ("orders", "units", "revenue", "returned_units", "refunds"):
            assert sum(r[name] for r in rows) == total[name]


def test_unknown_attribute_is_refused(tables):
    with pytest.raises(ValueError, match="Colour"):
        broken_down(tables, ["Colour"])


def test_royalties_of_authors(tables):
    t = tables
    got = breakdown.author_royalties(t["authors"], t["books"], t["orders"], t["returns"], t["ledger"], t["accounts"])
    one, two = sorted(map(tuple, got.collect()))
    assert one[:5] == ("A1", "Ann Lee", 2, 26.0, 0.1) and one[5:8] == pytest.approx((2.6, 6.0, -3.4)) and one[8] == 5.0
    assert two == ("A2", None, 0, 0.0, None, None, 0.0, None, 0.0)


def test_profit_of_books(tables):
    t = tables
    got = breakdown.book_profitability(t["books"], t["authors"], t["orders"], t["returns"], t["ledger"], t["accounts"])
    assert sorted(map(tuple, got.collect())) == [
        ("B1", "One", "Ann Lee", "Crime", "Ink", 12.0, 3, 30.0, 1 / 3, 100.0, 40.0, 60.0, 0.6),
        ("B2", "Two", "Ann Lee", None, "Ink", 2.0, 4, 8.0, 0.5, 0.0, 0.0, 0.0, None),
        ("B3", "Three", None, "Crime", None, 1.0, 0, 0.0, None, 0.0, 0.0, 0.0, None)]


def test_salary_quartiles_match_exact_percentiles(spark):
    salaries = [(f"E{k % 3}", float((k * 37) % 11)) for k in range(50)] + [("E3", 4.0), ("E0", None)]
    pay = spark.createDataFrame(salaries, "EmployeeID string, BaseSalary double")
    staff = spark.createDataFrame([("E0", "D1"), ("E1", "D1"), ("E2", "D2"), ("E3", "D3"), ("E4", None)],
                                  "EmployeeID string, DepartmentID string")
    names = spark.createDataFrame([("D1", "Sales"), ("D2", "Art"), ("D3", "Press")],
                                  "DepartmentID string, DepartmentName string")
    got = reports.salary_distribution(pay, staff, names).collect()
    want = pay.join(staff, "EmployeeID").join(names, "DepartmentID").groupBy("DepartmentName").agg(
        F.count("*"), F.min("BaseSalary"), *[F.percentile("BaseSalary", q) for q in (0.25, 0.5, 0.75)],
        F.max("BaseSalary")).collect()
    assert len(got) == 3
    for a, b in zip(sorted(map(tuple, got)), sorted(map(tuple, want))):
        assert a[0] == b[0] and a[1:] == pytest.approx(b[1:])


def test_orphans_count_every_line(spark, tables):
    orders = tables["orders"].withColumn("OrderDateKey", F.date_format("OrderDate", "yyyyMMdd").cast("int"))
    calendar = spark.createDataFrame([(20250105,), (20250205,)], "date_key int")
    got = quality.orphan_checks(orders, tables["books"], tables["customers"], calendar)
    assert {r.check_name: (r.child_rows, r.orphan_count) for r in got.collect()} == {
        "orders_books": (5, 2), "orders_customers": (5, 1), "orders_dates": (5, 3)}
