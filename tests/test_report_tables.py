"""Report tables for returns, customers, stock, staff and reviews, checked against counts
worked out by hand on small rows with NULLs, ties and repeated keys."""

import datetime as dt

import pytest

from inkwell.operators import reports

D = dt.date


def test_return_reason_matrix(spark):
    returns = spark.createDataFrame(
        [("B1", "Damaged", 2, 10.0), ("B1", "Damaged", 1, 5.0), ("B1", "Wrong Item", 3, 6.0),
         ("B2", None, 4, 8.0), (None, "Damaged", 1, 1.0)],
        "BookID string, Reason string, Quantity bigint, RefundAmount double")
    orders = spark.createDataFrame(
        [("B1", 10), ("B1", 10), ("B2", 0), (None, 5), ("B3", 5)], "BookID string, Quantity bigint")
    books = spark.createDataFrame([("B1", "First"), ("B2", "Second")], "BookID string, Title string")
    rows = {(r.level, r.BookID, r.Reason): r for r in
            reports.return_reason_matrix(returns, orders, books).collect()}
    assert set(rows) == {("reason", "B1", "Damaged"), ("reason", "B1", "Wrong Item"),
                         ("reason", "B2", None), ("reason", None, "Damaged"),
                         ("book", "B1", None), ("book", "B2", None), ("book", None, None),
                         ("total", None, None)}
    assert rows[("reason", "B1", "Damaged")].return_units == 3
    assert rows[("reason", "B1", "Damaged")].return_rate == pytest.approx(3 / 20)
    assert rows[("book", "B1", None)].return_units == 6
    assert rows[("book", "B1", None)].refunds == pytest.approx(21.0)
    assert rows[("book", "B1", None)].Title == "First"
    assert rows[("book", "B2", None)].return_rate is None  # no units sold
    assert rows[("book", None, None)].return_rate == pytest.approx(1 / 5)
    assert rows[("total", None, None)].return_units == 11
    assert rows[("total", None, None)].return_rate == pytest.approx(11 / 30)


def test_top_customers_scopes_and_ties(spark):
    orders = spark.createDataFrame(
        [("O1", "C1", 100.0, 0.1), ("O2", "C1", 50.0, 0.3), ("O3", "C2", 150.0, 0.0),
         ("O4", "C3", 150.0, 0.0), ("O5", "C4", 90.0, 0.2), ("O6", None, 999.0, 0.0),
         ("O7", "C5", 10.0, 0.0)],
        "OrderID string, CustomerID string, TotalAmount double, Discount double")
    customers = spark.createDataFrame(
        [("C1", "Ann", "Retail", "West", "G1"), ("C2", "Bo", "Library", "East", "G2"),
         ("C3", "Cy", "Retail", "East", "G3"), ("C4", "Di", "Retail", None, None),
         ("C5", "Ed", "Retail", "East", "G2")],
        "CustomerID string, CustomerName string, CustomerType string, Region string, GeoID string")
    geography = spark.createDataFrame(
        [("G1", "United States"), ("G2", "Canada"), ("G3", None)], "GeoID string, Country string")
    got = reports.top_customers(orders, customers, geography, k=3).collect()
    top = [(r.scope, r.rank, r.CustomerID) for r in sorted(got, key=lambda r: (r.scope, r.rank))]
    # C1, C2 and C3 all have 150; ties go to the smaller id. Only Canada counts as abroad:
    # C3's place has no country and C4 has no place.
    assert top == [("all", 1, "C1"), ("all", 2, "C2"), ("all", 3, "C3"),
                   ("international", 1, "C2"), ("international", 2, "C5")]
    c1 = next(r for r in got if r.CustomerID == "C1")
    assert c1.orders == 2 and c1.avg_discount == pytest.approx(0.2) and c1.Country == "United States"


def test_inventory_status_uses_each_warehouse_latest_date(spark):
    inv = spark.createDataFrame(
        [("W1", D(2026, 1, 1), "B1", "In Stock", 10, 8, 100.0, 40),
         ("W1", D(2026, 2, 1), "B1", "Low Stock", 2, 2, 20.0, 10),
         ("W1", D(2026, 2, 1), "B2", "Low Stock", 3, 1, 30.0, 50),
         ("W1", D(2026, 2, 1), "B3", "In Stock", 5, 5, 50.0, 90),
         ("W2", D(2026, 1, 15), "B1", "In Stock", 7, 7, 70.0, None),
         ("W2", None, "B9", "Critical", 1, 1, 1.0, 1)],
        "WarehouseID string, SnapshotDate date, BookID string, Status string, "
        "QuantityOnHand bigint, QuantityAvailable bigint, TotalInventoryValue double, "
        "DaysOfSupply bigint")
    rows = {(r.WarehouseID, r.Status): r for r in reports.inventory_status(inv).collect()}
    assert set(rows) == {("W1", "Low Stock"), ("W1", "In Stock"), ("W2", "In Stock")}
    low = rows[("W1", "Low Stock")]
    assert (low.books, low.units_on_hand, low.units_available) == (2, 5, 3)
    assert low.latest_date == D(2026, 2, 1) and low.value_share == pytest.approx(0.5)
    assert rows[("W2", "In Stock")].value_share == pytest.approx(1.0)

    books = spark.createDataFrame([("B1", "One")], "BookID string, Title string")
    bands = {r.BookID: r for r in reports.days_of_supply_by_book(inv, books).collect()}
    assert bands["B1"].avg_days_of_supply == pytest.approx(10.0)  # W2's value is NULL
    assert bands["B1"].supply_band == "Red" and bands["B1"].Title == "One"
    assert bands["B2"].supply_band == "Yellow" and bands["B3"].supply_band == "Green"
    assert "B9" not in bands


def test_staff_by_location_counts_active_staff(spark):
    emp = spark.createDataFrame(
        [("E1", "London", "Full-Time", True), ("E2", "London", "Full-Time", True),
         ("E3", "London", "Contract", True), ("E4", "London", "Contract", False),
         ("E5", None, "Full-Time", True)],
        "EmployeeID string, Location string, EmploymentType string, IsActive boolean")
    rows = {(r.Location, r.EmploymentType): r for r in reports.staff_by_location(emp).collect()}
    assert rows[("London", "Full-Time")].headcount == 2
    assert rows[("London", "Contract")].headcount == 1
    assert rows[("London", "Contract")].location_headcount == 3
    assert rows[(None, "Full-Time")].location_headcount == 1


def test_reviews_by_rating(spark):
    rev = spark.createDataFrame(
        [("E1", D(2025, 3, 1), "Outstanding", 90.0), ("E2", D(2025, 6, 1), "Outstanding", 80.0),
         ("E2", D(2025, 9, 1), "Meets Expectations", None), ("E3", D(2024, 1, 1), None, 50.0),
         ("E4", None, "Outstanding", 70.0)],
        "EmployeeID string, ReviewDate date, PerformanceRating string, OverallScore double")
    rows = {(r.review_year, r.PerformanceRating): r for r in reports.reviews_by_rating(rev).collect()}
    top = rows[(2025, "Outstanding")]
    assert (top.reviews, top.employees) == (2, 2)
    assert top.avg_score == pytest.approx(85.0) and top.share == pytest.approx(2 / 3)
    assert rows[(2025, "Meets Expectations")].avg_score is None
    assert rows[(2024, None)].share == pytest.approx(1.0)
    assert rows[(None, "Outstanding")].reviews == 1


def _brute_grouped(lines, key_of):
    """Revenue, distinct orders and distinct customers per key, by plain Python."""
    out = {}
    for ln in lines:
        key = key_of(ln)
        if key is None:
            continue
        rev, orders, custs = out.get(key, (0.0, set(), set()))
        if ln["OrderID"] is not None:
            orders = orders | {ln["OrderID"]}
        out[key] = (rev + ln["TotalAmount"], orders, custs | {ln["CustomerID"]})
    return {k: (v[0], len(v[1]), len(v[2])) for k, v in out.items()}


ORDER_LINES = [  # cleaned orders: one row per id; a NULL customer, a NULL date, a NULL order id
    ("O1", D(2024, 1, 5), "C1", 10.0), ("O8", D(2024, 1, 5), "C1", 5.0),
    ("O2", D(2024, 1, 9), "C2", 7.0), ("O3", D(2024, 2, 1), "C1", 3.0),
    ("O4", D(2024, 2, 3), "C3", 4.0), ("O5", None, "C2", 100.0),
    ("O6", D(2024, 2, 3), None, 50.0), (None, D(2024, 2, 4), "C4", 2.0),
    ("O7", D(2024, 1, 30), "C9", 1.5)]
CUSTOMERS = [("C1", "Retail", "G1"), ("C2", "Library", "G2"), ("C3", "Retail", "G3"),
             ("C4", None, None)]
GEO = {"G1": ("North America", "United States"), "G2": ("North America", "Canada"),
       "G3": ("Europe", "France")}


def _order_frames(spark):
    orders = spark.createDataFrame(
        ORDER_LINES, "OrderID string, OrderDate date, CustomerID string, TotalAmount double")
    customers = spark.createDataFrame(CUSTOMERS,
                                      "CustomerID string, CustomerType string, GeoID string")
    geography = spark.createDataFrame([(g, c, n) for g, (c, n) in GEO.items()],
                                      "GeoID string, Continent string, Country string")
    return orders, customers, geography


def _lines():
    return [dict(zip(("OrderID", "OrderDate", "CustomerID", "TotalAmount"), r))
            for r in ORDER_LINES]


def test_customer_type_revenue_matches_brute_force(spark):
    orders, customers, _ = _order_frames(spark)
    ctype = {c: t for c, t, _ in CUSTOMERS}

    def key(ln):
        if ln["OrderDate"] is None or ln["CustomerID"] is None:
            return None
        return ctype.get(ln["CustomerID"]) or "Unknown", ln["OrderDate"].replace(day=1)

    want = _brute_grouped(_lines(), key)
    got = {(r.CustomerType, r.month_start): (r.revenue, r.orders, r.customers)
           for r in reports.customer_type_revenue(orders, customers).collect()}
    assert got == want
    assert got[("Retail", D(2024, 1, 1))] == (15.0, 2, 1)
    assert got[("Unknown", D(2024, 1, 1))] == (1.5, 1, 1)  # customer not in the table


def test_continent_revenue_matches_brute_force(spark):
    orders, customers, geography = _order_frames(spark)
    place = {c: (GEO.get(g, ("Unknown", "Unknown")), t or "Unknown") for c, t, g in CUSTOMERS}

    def key(ln):
        if ln["CustomerID"] is None:
            return None
        (cont, country), ctype = place.get(ln["CustomerID"], (("Unknown", "Unknown"), "Unknown"))
        return cont, country, ctype

    want = _brute_grouped(_lines(), key)
    rows = reports.continent_revenue(orders, customers, geography).collect()
    got = {(r.Continent, r.Country, r.CustomerType): (r.revenue, r.orders, r.customers)
           for r in rows}
    assert got == want
    by = {(r.Continent, r.Country, r.CustomerType): r for r in rows}
    na_retail = by[("North America", "United States", "Retail")]
    assert na_retail.revenue == pytest.approx(18.0)
    assert na_retail.continent_type_revenue == pytest.approx(18.0)
    assert na_retail.share_of_continent_type == pytest.approx(1.0)
    totals = {}
    for (cont, _, ctype), (rev, _, _) in want.items():
        totals[(cont, ctype)] = totals.get((cont, ctype), 0.0) + rev
    for k, r in by.items():
        assert r.continent_type_revenue == pytest.approx(totals[(k[0], k[2])])
