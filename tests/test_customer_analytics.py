"""Customer value, segments, cohorts and currency conversion on small made-up tables, against values
worked out by hand or by a plain Python version."""

import datetime as dt
import random

import pytest

from inkwell.operators import analytics

D = dt.date
ORDERS = ("OrderID string, CustomerID string, BookID string, Channel string, OrderDate date, Quantity bigint, "
          "UnitPrice double, TotalAmount double")


def test_customer_lifetime(spark):
    orders = spark.createDataFrame(
        [("O1", "C1", "B1", "Web", D(2024, 1, 5), 2, 1.0, 4000.0), ("O2", "C1", "B2", "Store", D(2024, 2, 10), 1, 1.0, 2000.0),
         ("O3", "C1", "B1", None, D(2024, 2, 1), 1, 1.0, 0.0), ("O4", "C2", "B1", "Web", D(2023, 10, 3), 1, 1.0, 50000.0),
         ("O5", "C3", "B1", "Web", D(2023, 10, 2), 1, 1.0, 20000.0), (None, None, "B1", "Web", D(2024, 1, 1), 1, 1.0, 9.0)], ORDERS)
    returns = spark.createDataFrame([("C1", 500.0), ("C1", 501.0), ("C4", 5.0), (None, 7.0)], "CustomerID string, RefundAmount double")
    customers = spark.createDataFrame([(f"C{k}", "name") for k in range(1, 5)], "CustomerID string, CustomerName string")
    got = {r.CustomerID: r for r in analytics.customer_lifetime(customers, orders, returns, as_of=D(2024, 3, 31)).collect()}
    assert len(got) == 4
    assert tuple(got["C1"])[2:] == (6000.0, 3, 4, 2, 2, 2000.0, D(2024, 1, 5), D(2024, 2, 10), 1001.0, 2, 4999.0, 66.67, 36, 50,
                                    "Bronze", "Active")
    assert tuple(got["C4"])[2:] == (0.0, 0, 0, 0, None, None, None, None, 5.0, 1, -5.0, 0.0, None, 999, "Bronze", "Churned")
    assert [(got[c].value_segment, got[c].recency_days, got[c].status) for c in ("C2", "C3")] == [
        ("Platinum", 180, "At Risk"), ("Gold", 181, "Dormant")]


def segment(r: int, f: int, m: int) -> str:
    rules = [(min(r, f, m) >= 4, "Champion"), (r >= 4 and f >= 3, "Loyal"), (r >= 4 and f <= 2, "New Customer"),
             (r >= 3 and m >= 4, "Big Spender"), (r <= 2 and f >= 3, "At Risk Loyal"), (r <= 2 and m >= 3, "Cant Lose"),
             (r <= 2 and f <= 2, "Lost")]
    return next((name for holds, name in rules if holds), "Potential")


@pytest.mark.parametrize("n", [3, 63])
def test_segments_match_sorted_fifths(spark, n):
    r = random.Random(n)
    rows = [(f"C{k:02}", r.choice([3, 40, 40, 200, 999]), r.randint(0, 4), r.choice([None, 0.0, 10.0, r.random() * 99])) for k in range(n)]

    def fifths(key):
        small, larger = divmod(n, 5)
        sizes = [small + (k < larger) for k in range(5)]
        groups = [k + 1 for k, size in enumerate(sizes) for _ in range(size)]
        return dict(zip((row[0] for row in sorted(rows, key=lambda row: (key(row), row[0]))), groups))
    recent, often = fifths(lambda row: -row[1]), fifths(lambda row: row[2])
    money = fifths(lambda row: float("-inf") if row[3] is None else row[3])
    lifetime = spark.createDataFrame(rows, "CustomerID string, recency_days int, orders bigint, net_revenue double").repartition(4)
    got = analytics.rfm_segments(lifetime).collect()
    assert len(got) == n
    for row in got:
        c = row.CustomerID
        want = (1 if row.recency_days == 999 else recent[c], often[c], money[c])
        assert (row.r, row.f, row.m) == want
        assert (row.rfm_score, row.segment) == (100 * want[0] + 10 * want[1] + want[2], segment(*want))


def test_cohorts(spark):
    orders = spark.createDataFrame(
        [("O1", "C1", "B1", "Web", D(2023, 12, 31), 1, 1.0, 10.0), ("O2", "C1", "B1", "Web", D(2024, 2, 1), 1, 1.0, 5.01),
         ("O3", "C1", "B1", "Web", D(2024, 2, 29), 1, 1.0, 5.0), ("O4", "C2", "B1", "Web", D(2023, 12, 1), 1, 1.0, 20.0),
         ("O5", "C3", "B1", "Web", D(2023, 12, 2), 1, 1.0, 0.0), ("O6", "C4", "B1", "Web", D(2024, 2, 2), 1, 1.0, 1.0),
         ("O7", None, "B1", "Web", D(2024, 2, 2), 1, 1.0, 99.0), ("O8", "C4", "B1", "Web", None, 1, 1.0, 99.0)], ORDERS)
    got = {tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in analytics.cohort_retention(orders).collect()}
    assert got == {(D(2023, 12, 1), 0, 3, 30.0, 3, 10.0, 3, 100.0, 20231201), (D(2023, 12, 1), 2, 1, 10.01, 2, 5.01, 3, 33.33, 20231201),
                   (D(2024, 2, 1), 0, 1, 1.0, 1, 1.0, 1, 100.0, 20240201)}


@pytest.fixture(scope="module")
def rates(spark):
    return spark.createDataFrame([("CAD", D(2024, 1, 1), 1.25), ("EUR", D(2024, 1, 1), 0.8), ("USD", D(2024, 1, 1), 1.0)],
                                 "currency string, rate_month date, rate double")
