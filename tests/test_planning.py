"""Plans cycle their baseline and grow it; variance bands; summaries."""

import datetime as dt

import pytest

from inkwell.plans import planning


def _orders(spark):
    rows = []
    for m, v in ((1, 100.0), (2, 200.0), (3, 300.0), (4, 50.0), (5, 60.0), (6, 70.0)):
        rows.append((dt.date(2026, m, 10), "Online", v))
    rows.append((dt.date(2026, 6, 2), "Retail", 10.0))
    rows.append((None, "Retail", 999.0))  # no order date: not in any month
    return spark.createDataFrame(rows, "OrderDate date, Channel string, TotalAmount double")


def test_plan_revenue_cycles_baseline(spark):
    plan = planning.plan_revenue(_orders(spark)).collect()
    assert len(plan) == 2 * 3 * 12
    online = {(r.plan_months_ahead, r.scenario): r for r in plan if r.Channel == "Online"}
    r = (1.08) ** (1 / 12) - 1
    assert online[(1, "Base")].target_revenue == pytest.approx(round(100.0 * (1 + r), 2))
    assert online[(7, "Base")].target_revenue == pytest.approx(round(100.0 * (1 + r) ** 7, 2))
    assert online[(1, "Base")].plan_month == dt.date(2026, 7, 1)
    assert online[(6, "Base")].fiscal_year == "FY2026"
    assert online[(7, "Base")].fiscal_year == "FY2027"
    assert online[(7, "Base")].fiscal_quarter == "Q1"
    retail = [x for x in plan if x.Channel == "Retail" and x.scenario == "Base"]
    assert len({x.target_revenue for x in retail}) == 12  # one baseline month, growing


def test_variance_bands(spark):
    budget = spark.createDataFrame(
        [("B1", 1, 5.0), ("B2", 1, 0.0), ("B3", 1, -15.0), ("B4", 1, -15.01),
         ("B5", 2, 5.0), ("B6", 2, None), ("B7", 9, -20.0)],
        "BudgetID string, AccountID bigint, VariancePct double").selectExpr(
        "*", "'FY2025' AS FiscalYear", "'Q1' AS FiscalQuarter", "0.0 AS BudgetAmount",
        "0.0 AS ActualAmount", "1.0 AS Variance")
    accounts = spark.createDataFrame([(1, "Revenue"), (2, "Expense")],
                                     "AccountID bigint, AccountType string")
    got = {r.BudgetID: (r.domain, r.status)
           for r in planning.variance_analysis(budget, accounts).collect()}
    assert got == {
        "B1": ("Revenue", "Favorable"), "B2": ("Revenue", "On Track"),
        "B3": ("Revenue", "Unfavorable"), "B4": ("Revenue", "Critical"),
        "B5": ("Finance", "Unfavorable"), "B6": ("Finance", "On Track"),
        "B7": ("Finance", "Favorable")}
    summary = planning.variance_summary(planning.variance_analysis(budget, accounts)).collect()
    by = {(r.grouping, r.group_value, r.quarter): r.line_count for r in summary}
    assert by[("domain", "Finance", None)] == 3
    assert by[("quarter_domain", "Revenue", "Q1")] == 4
    assert sum(v for (g, _, _), v in by.items() if g == "status") == 7
