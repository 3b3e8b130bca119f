"""Scenario plans: twelve monthly targets per key under three growth scenarios.

Every plan starts the month after the last order month. A plan key (a channel, an account
type, a department) gets a short baseline pattern, at most one entry per month, gathered
with a sorted ``collect_list`` that is bounded by the calendar, not by the data volume;
the twelve plan steps and the three scenarios are produced by ``explode`` of literal arrays,
so no join multiplies rows. Growth compounds monthly: an annual rate g gives a monthly
rate r = (1+g)^(1/12) - 1 and step h is multiplied by (1+r)^h.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.functions import month_start, round_half_up

# Scenario name and annual growth of revenue and amounts.
SCENARIOS = (("Base", 0.08), ("Optimistic", 0.15), ("Conservative", 0.03))
# Scenario name, annual payroll growth and annual headcount growth.
WORKFORCE_SCENARIOS = (("Base", 0.08, 0.05), ("Optimistic", 0.15, 0.10),
                       ("Conservative", 0.03, 0.02))
HORIZON = 12
BASELINE_MONTHS = 6
PLAN_STATUS = "Draft"


def last_order_month(orders: DataFrame) -> DataFrame:
    """One row: ``plan_origin``, the first of the latest month with an order date."""
    return orders.filter(F.col("OrderDate").isNotNull()).agg(
        F.max(month_start("OrderDate")).alias("plan_origin"))


def _attach_origin(df: DataFrame, origin: DataFrame) -> DataFrame:
    """Add the one-row, one-column ``origin`` to every row as a scalar subquery."""
    return df.withColumn("plan_origin", origin.scalar())


def _monthly_rate(annual: Column) -> Column:
    return F.pow(1 + annual, 1.0 / 12) - 1


def _growth(annual: Column, step: Column) -> Column:
    return F.pow(1 + _monthly_rate(annual), step)


def _scenario_rows(scenarios: Sequence[tuple]) -> Column:
    names = ("scenario", "growth", "headcount_growth")
    return F.explode(F.array(*[
        F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row)]) for row in scenarios
    ])).alias("_sc")


def _plan_calendar(step: Column) -> dict[str, Column]:
    month = F.add_months("plan_origin", step)
    return {
        "plan_month": month,
        "fiscal_year": F.concat(F.lit("FY"), F.year(month).cast("string")),
        "fiscal_quarter": F.concat(F.lit("Q"), F.quarter(month).cast("string")),
    }


def cycle_pattern(patterns: DataFrame, keys: Sequence[str], scenarios: Sequence[tuple] = SCENARIOS,
                  horizon: int = HORIZON) -> DataFrame:
    """Expand a per-key pattern (``_pattern``: values in order) into plan steps.

    Step h = 1..horizon takes pattern entry (h-1) mod k, k the pattern length, and grows it
    by each scenario. Returns the keys, the plan calendar, ``scenario``, ``plan_months_ahead``
    and ``_planned`` (unrounded).
    """
    steps = patterns.filter(F.size("_pattern") > 0).select(
        *keys, "plan_origin", "_pattern",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"))
    steps = steps.select("*", _scenario_rows(scenarios))
    h = F.col("_h")
    base = F.element_at("_pattern", (F.pmod(h - 1, F.size("_pattern")) + 1).cast("int"))
    cal = _plan_calendar(h)
    return steps.select(
        *keys, *[c.alias(n) for n, c in cal.items()], F.col("_sc.scenario").alias("scenario"),
        h.cast("int").alias("plan_months_ahead"),
        (base * _growth(F.col("_sc.growth"), h)).alias("_planned"))


def plan_revenue(orders: DataFrame, scenarios: Sequence[tuple] = SCENARIOS,
                 horizon: int = HORIZON, baseline_months: int = BASELINE_MONTHS) -> DataFrame:
    """Monthly revenue targets per channel.

    A channel's baseline is its monthly revenue in the last ``baseline_months`` months up to
    the latest order month (months it has, in order); channels with none are left out.
    """
    monthly = orders.filter(F.col("OrderDate").isNotNull()).groupBy(
        "Channel", month_start("OrderDate").alias("month")).agg(
        F.sum("TotalAmount").alias("revenue"))
    recent = _attach_origin(monthly, last_order_month(orders)).filter(
        F.col("month") >= F.add_months("plan_origin", -(baseline_months - 1)))
    patterns = recent.groupBy("Channel", "plan_origin").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("month", "revenue"))),
                    lambda s: s["revenue"]).alias("_pattern"))
    plan = cycle_pattern(patterns, ["Channel"], scenarios, horizon)
    return plan.select(
        "plan_month", "Channel", "scenario",
        round_half_up("_planned", 2).alias("target_revenue"), "fiscal_year", "fiscal_quarter",
        "plan_months_ahead")


def plan_financial(budget: DataFrame, accounts: DataFrame, orders: DataFrame,
                   scenarios: Sequence[tuple] = SCENARIOS, horizon: int = HORIZON) -> DataFrame:
    """Monthly planned amounts per account type, cycling the latest fiscal year's budget.

    Budget lines of the greatest FiscalYear (unknown accounts left out) are summed per
    account type and FiscalMonth; those sums in month order are the pattern.
    """
    latest = budget.agg(F.max("FiscalYear")).scalar()
    lines = budget.filter(F.col("FiscalYear") == latest).join(
        accounts.select("AccountID", "AccountType"), "AccountID")
    monthly = lines.groupBy("AccountType", "FiscalMonth").agg(
        F.sum("BudgetAmount").alias("amount"))
    patterns = _attach_origin(monthly, last_order_month(orders)).groupBy(
        "AccountType", "plan_origin").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("FiscalMonth", "amount"))),
                    lambda s: s["amount"]).alias("_pattern"))
    plan = cycle_pattern(patterns, ["AccountType"], scenarios, horizon)
    return plan.select(
        "plan_month", "AccountType", F.lit(None).cast("string").alias("CostCenterID"),
        "scenario", round_half_up("_planned", 2).alias("planned_amount"), "fiscal_year",
        "fiscal_quarter", "plan_months_ahead")


def plan_workforce(payroll: DataFrame, employees: DataFrame, departments: DataFrame,
                   orders: DataFrame, scenarios: Sequence[tuple] = WORKFORCE_SCENARIOS,
                   horizon: int = HORIZON) -> DataFrame:
    """Monthly planned headcount and payroll per department from its last paid month.

    Headcount is the distinct paid employees and payroll the net pay of that month;
    planned headcount is at least 1 and rounds half to even.
    """
    dept = employees.select("EmployeeID", "DepartmentID").join(
        departments.select("DepartmentID", F.col("DepartmentName").alias("department")),
        "DepartmentID").filter(F.col("department").isNotNull())
    pay = payroll.filter(F.col("PayDate").isNotNull()).join(dept, "EmployeeID")
    monthly = pay.groupBy("department", month_start("PayDate").alias("month")).agg(
        F.count_distinct("EmployeeID").alias("hc"), F.sum("NetPay").alias("pay"))
    last = monthly.groupBy("department").agg(
        F.max_by(F.struct("hc", "pay"), "month").alias("_last"))
    steps = _attach_origin(last, last_order_month(orders)).select(
        "department", "plan_origin", "_last",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"))
    steps = steps.select("*", _scenario_rows(scenarios))
    h = F.col("_h")
    hc = F.bround(F.col("_last.hc") * _growth(F.col("_sc.headcount_growth"), h), 0)
    cal = _plan_calendar(h)
    return steps.select(
        cal["plan_month"].alias("plan_month"), "department", F.col("_sc.scenario").alias("scenario"),
        F.greatest(F.lit(1.0), hc).cast("int").alias("planned_headcount"),
        round_half_up(F.col("_last.pay") * _growth(F.col("_sc.growth"), h), 2).alias(
            "planned_payroll"),
        cal["fiscal_year"].alias("fiscal_year"), cal["fiscal_quarter"].alias("fiscal_quarter"),
        h.cast("int").alias("plan_months_ahead"))


def with_status(plan: DataFrame, status: str = PLAN_STATUS) -> DataFrame:
    """The plan as written to storage: every row carries its approval status."""
    return plan.withColumn("status", F.lit(status))


# ---- variance --------------------------------------------------------------------------

VARIANCE_BANDS = ((0.05, "Favorable"), (0.0, "On Track"), (-0.15, "Unfavorable"))


def variance_analysis(budget: DataFrame, accounts: DataFrame) -> DataFrame:
    """Classify each budget line's variance by domain.

    v = VariancePct / 100 (NULL as 0). Revenue accounts are the Revenue domain, every other
    line (unknown accounts too) Finance, where a positive variance is bad, so the status
    reads -v there.
    """
    j = budget.join(accounts.select("AccountID", "AccountType"), "AccountID", "left")
    v = F.coalesce(F.col("VariancePct") / 100.0, F.lit(0.0))
    is_rev = F.coalesce(F.lower(F.col("AccountType")) == "revenue", F.lit(False))
    s = F.when(is_rev, v).otherwise(-v)
    status = F.when(s >= VARIANCE_BANDS[0][0], VARIANCE_BANDS[0][1])
    for bound, label in VARIANCE_BANDS[1:]:
        status = status.when(s >= bound, label)
    return j.select(
        "BudgetID", "FiscalYear", "FiscalQuarter", "AccountID", "BudgetAmount", "ActualAmount",
        "Variance", v.alias("variance_fraction"),
        F.when(is_rev, "Revenue").otherwise("Finance").alias("domain"),
        status.otherwise("Critical").alias("status"))


def variance_summary(variance: DataFrame) -> DataFrame:
    """Line counts, variance sums and means by status, by domain, and by quarter and
    domain, in one pass (grouping sets)."""
    g = variance.groupingSets(
        [["status"], ["domain"], ["FiscalQuarter", "domain"]], "status", "domain",
        "FiscalQuarter").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("line_count"),
        F.sum("Variance").alias("_sum"), F.avg("Variance").alias("_mean"))
    # grouping_id bits follow (status, domain, FiscalQuarter): 1 marks an absent column.
    grouping = (F.when(F.col("_gid") == 3, "status").when(F.col("_gid") == 5, "domain")
                .otherwise("quarter_domain"))
    return g.select(
        grouping.alias("grouping"),
        F.when(F.col("_gid") == 3, F.col("status")).otherwise(F.col("domain")).alias(
            "group_value"),
        F.when(F.col("_gid") == 4, F.col("FiscalQuarter")).alias("quarter"),
        "line_count", round_half_up("_sum", 2).alias("variance_sum"),
        round_half_up("_mean", 2).alias("variance_mean"))


# ---- plan summaries ---------------------------------------------------------------------

def scenario_summary(revenue: DataFrame, financial: DataFrame, workforce: DataFrame) -> DataFrame:
    """Plan totals by domain, scenario and calendar quarter label (years added together)."""
    def part(df: DataFrame, domain: str, value: str) -> DataFrame:
        return df.select(F.lit(domain).alias("domain"), "scenario",
                         F.col("fiscal_quarter").alias("quarter"), F.col(value).alias("_v"))

    stacked = part(revenue, "Revenue", "target_revenue").unionByName(
        part(financial, "Financial", "planned_amount")).unionByName(
        part(workforce, "Workforce", "planned_payroll"))
    return stacked.groupBy("domain", "scenario", "quarter").agg(
        round_half_up(F.sum("_v"), 2).alias("total"))


def scenario_pivot(summary: DataFrame, scenarios: Sequence[str] = ("Base", "Optimistic",
                                                                    "Conservative")) -> DataFrame:
    """Domain and quarter rows with one column per scenario, rounded to whole units."""
    p = summary.groupBy("domain", "quarter").pivot("scenario", list(scenarios)).agg(
        F.first(round_half_up("total", 0)))
    return p.select("domain", "quarter", *[F.col(s).alias(s.lower()) for s in scenarios])


def plan_vs_forecast(plan: DataFrame, forecast: DataFrame) -> DataFrame:
    """Each revenue plan row beside the forecast of the same month and channel; the gap is
    target minus forecast, a missing side counting as 0."""
    fc = forecast.filter(F.col("record_type") == "Forecast").select(
        F.col("month").alias("_m"), F.col("Channel").alias("_ch"),
        F.col("revenue").alias("forecast_revenue"), F.col("lower").alias("forecast_lower"),
        F.col("upper").alias("forecast_upper"), F.col("model").alias("forecast_model"))
    j = plan.join(fc, (plan["plan_month"] == fc["_m"]) & plan["Channel"].eqNullSafe(fc["_ch"]),
                  "left")
    gap = F.coalesce("target_revenue", F.lit(0.0)) - F.coalesce("forecast_revenue", F.lit(0.0))
    return j.select(
        "plan_month", "Channel", "scenario", "target_revenue", "forecast_revenue",
        "forecast_lower", "forecast_upper", "forecast_model", round_half_up(gap, 2).alias("gap"))


def plan_vs_budget(plan: DataFrame, budget: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each financial plan row beside the budget, actual and variance of the same fiscal
    year, month and account type."""
    b = budget.join(accounts.select("AccountID", "AccountType"), "AccountID").groupBy(
        "FiscalYear", "FiscalMonth", F.col("AccountType").alias("_type")).agg(
        round_half_up(F.sum("BudgetAmount"), 2).alias("budget_amount"),
        round_half_up(F.sum("ActualAmount"), 2).alias("actual_amount"),
        round_half_up(F.sum("Variance"), 2).alias("variance"))
    cond = ((plan["fiscal_year"] == b["FiscalYear"])
            & (F.month(plan["plan_month"]) == b["FiscalMonth"])
            & (plan["AccountType"] == b["_type"]))
    j = plan.join(b, cond, "left")
    delta = F.coalesce("planned_amount", F.lit(0.0)) - F.coalesce("budget_amount", F.lit(0.0))
    return j.select("plan_month", "AccountType", "scenario", "planned_amount", "budget_amount",
                    "actual_amount", "variance", round_half_up(delta, 2).alias("delta"))


def workforce_plan_summary(plan: DataFrame) -> DataFrame:
    """Person-months, payroll and mean cost per head by department, scenario and quarter."""
    return plan.groupBy("department", "scenario", "fiscal_year", "fiscal_quarter").agg(
        F.sum("planned_headcount").cast("long").alias("person_months"),
        round_half_up(F.sum("planned_payroll"), 2).alias("payroll"),
        round_half_up(F.avg(F.try_divide(F.col("planned_payroll"), F.col("planned_headcount"))),
                      2).alias("avg_cost_per_head"))
