"""Measures of several facts by free attributes, against sums over plain lists."""

import datetime as dt
import itertools

import pytest

from inkwell.operators.star import company_breakdown

D = dt.date
ACCOUNTS = [(1, "Revenue", "Sales"), (2, "expense", "Cost Of Goods Sold"), (3, "Expense", "Rent")]
LEDGER = [(1, "A", D(2025, 1, 5), 100.0), (1, "B", D(2025, 2, 5), 50.0), (2, "A", D(2025, 1, 9), -30.0), (3, "A", D(2025, 1, 9), -7.0),
          (1, None, D(2025, 3, 1), 11.0), (1, "X", D(2024, 3, 1), 5.0), (9, "C", D(2025, 3, 1), 99.0), (1, "A", None, 1000.0),
          (None, "A", D(2025, 1, 1), 3.0)]
STOCK = [("A", "W1", D(2025, 1, 1), 10.0), ("A", "W1", D(2025, 2, 1), 20.0), ("A", "W2", D(2025, 2, 1), None), ("B", "W1", D(2025, 1, 1), 7.0),
         ("A", "W2", D(2024, 5, 1), 100.0), (None, None, None, 4.0)]
PAY = [("E1", D(2025, 1, 31), 10.0), ("E1", D(2024, 1, 31), 9.0), ("E2", D(2025, 1, 31), 20.0), ("E9", D(2025, 2, 28), 1.0), ("E1", None, 5.0)]
STAFF = [("E1", "D1", "Full-Time", True), ("E2", "D2", "Contract", False), ("E3", "D1", None, True), ("E4", None, "Intern", None)]
BOOKS = [("A", "Fiction", "I1"), ("B", "Poetry", "I1"), ("C", None, "I2")]


@pytest.fixture(scope="module")
def tables(spark):
    return [spark.createDataFrame(rows, schema) for rows, schema in [
        (LEDGER, "AccountID long, BookID string, TransactionDate date, Amount double"),
        (ACCOUNTS, "AccountID long, AccountType string, AccountCategory string"),
        (STOCK, "BookID string, WarehouseID string, SnapshotDate date, TotalInventoryValue double"),
        (PAY, "EmployeeID string, PayDate date, NetPay double"),
        (STAFF, "EmployeeID string, DepartmentID string, EmploymentType string, IsActive boolean"),
        (BOOKS, "BookID string, Genre string, ImprintName string")]]


def facts():
    """Each fact's rows as a dictionary of the attributes that reach it, a date and values."""
    books = {b: {"Genre": g, "ImprintName": i} for b, g, i in BOOKS}
    staff = {e: {"DepartmentID": d, "EmploymentType": t} for e, d, t, _ in STAFF}
    no_book, no_staff = {"Genre": None, "ImprintName": None}, {"DepartmentID": None, "EmploymentType": None}
    day = lambda d: {"year": d and d.year, "month": d and d.month}
    kinds = {a: (t.lower(), c.lower()) for a, t, c in ACCOUNTS}
    return {
        "ledger": [(day(d) | books.get(b, no_book), d, kinds.get(a, ("", "")), v) for a, b, d, v in LEDGER],
        "stock": [(day(d) | {"WarehouseID": w} | books.get(b, no_book), d, None, v) for b, w, d, v in STOCK],
        "pay": [(day(d) | staff.get(e, no_staff), d, None, v) for e, d, v in PAY],
        "staff": [(staff[e], None, None, bool(active)) for e, _, _, active in STAFF]}


def expected(by, filters):
    kept = {name: [r for r in rows if all(str(r[0][a]).lower() in [str(v).lower() for v in values] and r[0][a] is not None
                                          for a, values in filters.items() if a in r[0])] for name, rows in facts().items()}
    reach = {name: set(rows[0][0]) for name, rows in facts().items()}
    keys = {tuple(r[0][a] for a in by) for name, rows in kept.items() if set(by) <= reach[name] for r in rows} if by else {()}
    out = {}
    for key in keys:
        own = {name: [r for r in rows if all(r[0][a] == v for a, v in zip(by, key) if a in r[0])] for name, rows in kept.items()}
        revenue = sum(v for _, _, (kind, _), v in own["ledger"] if kind == "revenue")
        cogs = abs(sum(v for _, _, (_, category), v in own["ledger"] if category == "cost of goods sold"))
        last = max((d for _, d, _, _ in own["stock"] if d), default=None)
        stock = sum(v or 0 for _, d, _, v in own["stock"] if d and d == last)
        out[key] = (revenue, cogs, (revenue - cogs) / revenue if revenue else None, stock, sum(v for *_, v in own["pay"]),
                    sum(v for *_, v in own["staff"]))
    return out


BY = [(), ("Genre",), ("year",), ("WarehouseID",), ("DepartmentID",), ("Genre", "year"), ("year", "month", "ImprintName"), ("year", "DepartmentID"),
      ("Genre", "WarehouseID"), ("EmploymentType", "month")]
FILTERS = [{}, {"year": [2025]}, {"Genre": ["fiction"], "DepartmentID": ["D1"]}, {"WarehouseID": ["W2"], "year": [2025, 2024]}]


@pytest.mark.parametrize("by, filters", list(itertools.product(BY, FILTERS)))
def test_all_measures(tables, by, filters):
    got = {tuple(r)[:len(by)]: tuple(r)[len(by):] for r in company_breakdown(*tables, by=by, filters=filters).collect()}
    want = expected(by, filters)
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values), key


def test_unrelated_and_unknown_attributes(tables):
    assert company_breakdown(*tables, by=("Genre", "DepartmentID")).count() == 0
    with pytest.raises(ValueError, match="Colour"):
        company_breakdown(*tables, by=("Colour",))
