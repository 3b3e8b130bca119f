"""Monthly forecasts for many series at once.

A series is one key (a channel, a genre, an account type, a warehouse, a workforce metric)
with one value per month. Facts are first aggregated to (key, month) by Spark with partial
aggregation, which shrinks any table to calendar x keys rows. The closed-form models
(naive, weighted mean plus trend) are then plain aggregates. The smoothing models are fitted
per series by ``groupBy(keys).applyInPandas``: the series are shuffled by key and each
executor fits its own, so nothing passes through the driver.

Every forecast table has the same long shape: the month, the key columns, the value and
its bounds, ``months_ahead`` (0 on actual rows, whose bounds equal the value), the
``record_type`` (Actual or Forecast) and the model name.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.functions import month_start, round_half_up
from inkwell.plans import models

HORIZON = 6
MIN_POINTS = 3


# ---- series ------------------------------------------------------------------------------

def monthly_series(df: DataFrame, keys: Sequence[str], date_col: str,
                   values: dict[str, Column]) -> DataFrame:
    """Aggregate a fact to one row per key and first-of-month of a non-NULL date."""
    return df.filter(F.col(date_col).isNotNull()).groupBy(
        *keys, month_start(date_col).alias("month")).agg(
        *[v.alias(k) for k, v in values.items()])


def _with_origin(series: DataFrame, keys: Sequence[str], table_origin: bool) -> DataFrame:
    """Add ``_origin``: the month that forecast steps count from.

    With ``table_origin`` it is the last month over all series (a scalar subquery), else
    each series' own last month.
    """
    if table_origin:
        return series.withColumn("_origin", series.agg(F.max("month")).scalar())
    return series.withColumn("_origin", F.max("month").over(Window.partitionBy(*keys)))


def _fit_schema(series: DataFrame, keys: Sequence[str]) -> T.StructType:
    fields = [series.schema[k] for k in keys]
    return T.StructType(fields + [
        T.StructField("_origin", T.DateType()),
        T.StructField("months_ahead", T.IntegerType()),
        T.StructField("forecast", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("model", T.StringType()),
        T.StructField("history_points", T.IntegerType()),
        T.StructField("mape", T.DoubleType()),
    ])


def _grouped_fit(keys: Sequence[str], value: str, method: str, horizon: int, min_points: int,
                 period: int, with_mape: bool, holdout: int = 3):
    keys = list(keys)
    fit = models.METHODS[method]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month")
        y = pdf[value].to_numpy(dtype=float)
        y = y[np.isfinite(y)]
        cols = keys + ["_origin", "months_ahead", "forecast", "lower", "upper", "model",
                       "history_points", "mape"]
        if len(y) < min_points:
            return pd.DataFrame(columns=cols)
        try:
            fc = fit(y, horizon, period=period)
        except models.FitError:
            return pd.DataFrame(columns=cols)
        mape = models.backtest_mape(y, holdout, period) if with_mape else None
        out = pd.DataFrame({
            "_origin": [pdf["_origin"].iloc[0]] * horizon,
            "months_ahead": np.arange(1, horizon + 1, dtype="int32"),
            "forecast": fc.forecast, "lower": fc.lower, "upper": fc.upper,
            "model": [fc.model] * horizon,
            "history_points": np.full(horizon, len(y), dtype="int32"),
            "mape": [mape] * horizon,
        })
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[cols]

    return run


def fit_series(series: DataFrame, keys: Sequence[str], value: str, method: str = "auto",
               horizon: int = HORIZON, min_points: int = MIN_POINTS, period: int = models.SEASON,
               table_origin: bool = True, with_mape: bool = True,
               holdout: int = 3) -> DataFrame:
    """Fit one model per series and forecast ``horizon`` months.

    ``series`` has the key columns, ``month`` and the ``value`` column. Series with fewer
    than ``min_points`` non-NULL values, or where the model cannot be fitted, give no rows.
    ``method`` is ``auto`` (seasonal smoothing with two seasons of history, else Holt, with
    the weighted trend and naive models as fall-backs), ``holt_linear``, ``holt_winters``,
    ``wma_trend`` or ``naive``. Returns the keys, ``forecast_month``, ``months_ahead``, the
    forecast and its bounds, the model, the history length and (``with_mape``) the
    three-month backtest error of the series.
    """
    s = series.select(*keys, "month", value).filter(F.col(value).isNotNull())
    s = _with_origin(s, keys, table_origin)
    fn = _grouped_fit(keys, value, method, horizon, min_points, period, with_mape, holdout)
    out = s.groupBy(*keys).applyInPandas(fn, _fit_schema(s, keys))
    return out.select(
        *keys, F.add_months("_origin", F.col("months_ahead")).alias("forecast_month"),
        "months_ahead", "forecast", "lower", "upper", "model", "history_points", "mape")


# ---- closed-form models as aggregates ----------------------------------------------------

def _lead_steps(horizon: int) -> Column:
    return F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead")


def naive_forecast(series: DataFrame, keys: Sequence[str], value: str,
                   horizon: int = HORIZON) -> DataFrame:
    """The series' last value for each of ``horizon`` months after its own last month,
    with bounds at 80% and 120%."""
    last = series.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.max("month").alias("_last"), F.max_by(value, "month").alias("_v"))
    out = last.select(*keys, "_last", "_v", _lead_steps(horizon))
    f = F.coalesce(F.col("_v").cast("double"), F.lit(0.0))
    return out.select(
        *keys, F.add_months("_last", F.col("months_ahead")).alias("forecast_month"),
        F.col("months_ahead").cast("int"), f.alias("forecast"), (0.8 * f).alias("lower"),
        (1.2 * f).alias("upper"), F.lit("Naive").alias("model"))


def wma_trend_forecast(series: DataFrame, keys: Sequence[str], value: str,
                       horizon: int = HORIZON, min_points: int = MIN_POINTS,
                       recent: int = 6) -> DataFrame:
    """Weighted mean (weights 1..n in month order) plus h times the least-squares slope,
    from each series' own last month; constant bounds of 1.96 population deviations of
    the last min(n, ``recent``) values. Series with fewer than ``min_points`` months give
    no rows."""
    s = series.filter(F.col(value).isNotNull())
    forward = Window.partitionBy(*keys).orderBy("month")
    backward = Window.partitionBy(*keys).orderBy(F.desc("month"))
    s = s.withColumns({"_i": F.row_number().over(forward).cast("double"),
                       "_back": F.row_number().over(backward)})
    v = F.col(value).cast("double")
    stats = s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.max("month").alias("_last"),
        (F.sum(F.col("_i") * v) / F.sum("_i")).alias("_wma"),
        F.regr_slope(v, F.col("_i")).alias("_slope"),
        F.stddev_pop(F.when(F.col("_back") <= recent, v)).alias("_sd"))
    stats = stats.filter(F.col("_n") >= min_points)
    out = stats.select(*keys, "_last", "_wma", "_slope", "_sd", _lead_steps(horizon))
    f = F.col("_wma") + F.col("months_ahead") * F.col("_slope")
    return out.select(
        *keys, F.add_months("_last", F.col("months_ahead")).alias("forecast_month"),
        F.col("months_ahead").cast("int"), f.alias("forecast"),
        (f - models.Z * F.col("_sd")).alias("lower"), (f + models.Z * F.col("_sd")).alias("upper"),
        F.lit("WMA_LinearTrend").alias("model"))


# ---- forecast tables ---------------------------------------------------------------------

def _floor0(c: str) -> Column:
    return F.greatest(F.col(c), F.lit(0.0))


def _long_table(actual: DataFrame, fits: DataFrame, keys: Sequence[str], value: str,
                floor: bool, actual_extra: dict[str, Column] | None = None,
                forecast_extra: dict[str, Column] | None = None) -> DataFrame:
    """Stack actual rows and forecast rows in the shared forecast shape."""
    actual_extra = actual_extra or {}
    forecast_extra = forecast_extra or {}
    v = F.col(value).cast("double")
    a = actual.select(
        F.col("month"), *keys, v.alias(value), v.alias("lower"), v.alias("upper"),
        *[c.alias(n) for n, c in actual_extra.items()],
        F.lit(0).alias("months_ahead"), F.lit("Actual").alias("record_type"),
        F.lit(None).cast("string").alias("model"))
    fc = (lambda c: _floor0(c)) if floor else (lambda c: F.col(c))
    f = fits.select(
        F.col("forecast_month").alias("month"), *keys, fc("forecast").alias(value),
        fc("lower").alias("lower"), fc("upper").alias("upper"),
        *[c.alias(n) for n, c in forecast_extra.items()],
        "months_ahead", F.lit("Forecast").alias("record_type"), "model")
    return a.unionByName(f)


def forecast_sales(orders: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Revenue per sales channel: monthly actuals with order and customer counts, plus
    ``horizon`` forecast months after the last order month; values floored at 0."""
    series = monthly_series(orders, ["Channel"], "OrderDate", {
        "revenue": F.sum("TotalAmount"), "order_count": F.count_distinct("OrderID"),
        "customer_count": F.count_distinct("CustomerID")})
    fits = fit_series(series, ["Channel"], "revenue", horizon=horizon)
    return _long_table(
        series, fits, ["Channel"], "revenue", floor=True,
        actual_extra={"order_count": F.col("order_count"),
                      "customer_count": F.col("customer_count")},
        forecast_extra={"order_count": F.lit(0).cast("long"),
                        "customer_count": F.lit(0).cast("long")})


def forecast_genre_demand(orders: DataFrame, books: DataFrame,
                          horizon: int = HORIZON) -> DataFrame:
    """Units and revenue per genre, fitted separately; bounds and model come from units.

    Order lines are aggregated per book and month before the join to the catalogue, so
    the join sees one row per book-month whatever the order volume.
    """
    per_book = monthly_series(orders, ["BookID"], "OrderDate", {
        "units": F.sum("Quantity"), "revenue": F.sum("TotalAmount")})
    genre = per_book.join(books.select("BookID", "Genre").filter(F.col("Genre").isNotNull()),
                          "BookID").groupBy("Genre", "month").agg(
        F.sum("units").cast("double").alias("units"), F.sum("revenue").alias("revenue"))
    long = genre.unpivot(["Genre", "month"], ["units", "revenue"], "metric", "value")
    fits = fit_series(long, ["Genre", "metric"], "value", horizon=horizon)
    is_units = F.col("metric") == "units"
    wide = fits.groupBy("Genre", "forecast_month", "months_ahead").agg(
        F.max(F.when(is_units, _floor0("forecast"))).alias("units"),
        F.max(F.when(is_units, _floor0("lower"))).alias("lower"),
        F.max(F.when(is_units, _floor0("upper"))).alias("upper"),
        F.max(F.when(~is_units, _floor0("forecast"))).alias("revenue"),
        F.max(F.when(is_units, F.col("model"))).alias("model"))
    actual = genre.select(
        "month", "Genre", "units", F.col("units").alias("lower"), F.col("units").alias("upper"),
        "revenue", F.lit(0).alias("months_ahead"), F.lit("Actual").alias("record_type"),
        F.lit(None).cast("string").alias("model"))
    forecast = wide.select(
        F.col("forecast_month").alias("month"), "Genre", "units", "lower", "upper", "revenue",
        "months_ahead", F.lit("Forecast").alias("record_type"), "model")
    return actual.unionByName(forecast)


def forecast_financial(ledger: DataFrame, accounts: DataFrame,
                       horizon: int = HORIZON) -> DataFrame:
    """Ledger amount per account type. A series whose mean is negative (an expense type)
    is fitted on its magnitudes; the forecast is negated and the bounds swapped. No floor."""
    per_account = monthly_series(ledger, ["AccountID"], "TransactionDate", {
        "amount": F.sum("Amount"), "transaction_count": F.count(F.lit(1))})
    typed = per_account.join(accounts.select("AccountID", "AccountType"), "AccountID")
    series = typed.groupBy("AccountType", "month").agg(
        F.sum("amount").alias("amount"), F.sum("transaction_count").alias("transaction_count"))
    sign = F.when(F.avg("amount").over(Window.partitionBy("AccountType")) < 0, -1.0).otherwise(
        1.0)
    signed = series.withColumn("_sign", sign).withColumn(
        "_fit_value", F.col("amount") * F.col("_sign"))
    fits = fit_series(signed, ["AccountType"], "_fit_value", horizon=horizon)
    signs = signed.groupBy("AccountType").agg(F.first("_sign").alias("_sign"))
    fits = fits.join(signs, "AccountType").select(
        "AccountType", "forecast_month", "months_ahead", "model",
        (F.col("forecast") * F.col("_sign")).alias("forecast"),
        F.when(F.col("_sign") < 0, -F.col("upper")).otherwise(F.col("lower")).alias("lower"),
        F.when(F.col("_sign") < 0, -F.col("lower")).otherwise(F.col("upper")).alias("upper"))
    return _long_table(
        series, fits, ["AccountType"], "amount", floor=False,
        actual_extra={"transaction_count": F.col("transaction_count")},
        forecast_extra={"transaction_count": F.lit(0).cast("long")})


def warehouse_stock(inventory: DataFrame, stock: str = "all") -> DataFrame:
    """Units on hand per warehouse: summed over every snapshot (``all``) or over each book's
    latest snapshot in the warehouse (``latest``)."""
    inv = inventory.filter(F.col("WarehouseID").isNotNull())
    if stock == "latest":
        inv = inv.groupBy("WarehouseID", "BookID").agg(
            F.max_by("QuantityOnHand", F.struct("SnapshotDate", "InventoryID")).alias(
                "QuantityOnHand"))
    return inv.groupBy("WarehouseID").agg(
        F.coalesce(F.sum("QuantityOnHand"), F.lit(0)).cast("double").alias("stock"))


def forecast_stock_cover(orders: DataFrame, inventory: DataFrame, horizon: int = HORIZON,
                         stock: str = "latest", risk_months: float = 3.0) -> DataFrame:
    """Unit demand per warehouse with cumulative forecast demand and months of stock cover.
    Stock is that of each book's latest snapshot (``latest``), or of all snapshots (``all``).

    cumulative_demand is the running sum of forecast units (2 decimals); cover is stock
    divided by the mean monthly demand up to that step (1 decimal; divisor 1 without
    demand). Both are 0 on actual rows, as revenue is 0 on forecast rows. A forecast month
    with cover under ``risk_months`` is flagged.
    """
    series = monthly_series(orders.filter(F.col("WarehouseID").isNotNull()), ["WarehouseID"],
                            "OrderDate", {"units": F.sum("Quantity").cast("double"),
                                          "revenue": F.sum("TotalAmount")})
    fits = fit_series(series, ["WarehouseID"], "units", horizon=horizon)
    table = _long_table(
        series, fits, ["WarehouseID"], "units", floor=True,
        actual_extra={"revenue": F.col("revenue")},
        forecast_extra={"revenue": F.lit(0.0)})
    table = table.join(warehouse_stock(inventory, stock), "WarehouseID", "left")
    w = Window.partitionBy("WarehouseID", "record_type").orderBy("months_ahead").rowsBetween(
        Window.unboundedPreceding, 0)
    is_fc = F.col("record_type") == "Forecast"
    cum = F.sum("units").over(w)
    mean_demand = cum / F.col("months_ahead")
    cover = F.coalesce(F.col("stock"), F.lit(0.0)) / F.when(mean_demand > 0, mean_demand).otherwise(
        F.lit(1.0))
    table = table.withColumns({
        "cumulative_demand": F.when(is_fc, round_half_up(cum, 2)).otherwise(F.lit(0.0)),
        "stock_cover_months": F.when(is_fc, round_half_up(cover, 1)).otherwise(F.lit(0.0)),
    })
    return table.select(
        "month", "WarehouseID", "units", "lower", "upper", "revenue", "cumulative_demand",
        F.coalesce("stock", F.lit(0.0)).alias("current_stock"), "stock_cover_months",
        (is_fc & (F.col("stock_cover_months") < risk_months)).alias("stock_risk"),
        "months_ahead", "record_type", "model")


def forecast_workforce(recruitment: DataFrame, payroll: DataFrame,
                       horizon: int = HORIZON) -> DataFrame:
    """Openings and hires (filled requisitions) by opening month, gross payroll and paid
    headcount by pay month, as one long table; each series counts forecast months from its
    own last month. Values are floored at 0."""
    req = monthly_series(recruitment, [], "OpenDate", {
        "Openings": F.count(F.lit(1)).cast("double"),
        "Hires": F.count_if(F.lower(F.col("Status")) == "filled").cast("double")})
    pay = monthly_series(payroll, [], "PayDate", {
        "TotalPayroll": F.sum("GrossPay"),
        "Headcount": F.count_distinct("EmployeeID").cast("double")})
    long = req.unpivot(["month"], ["Openings", "Hires"], "metric", "value").unionByName(
        pay.unpivot(["month"], ["TotalPayroll", "Headcount"], "metric", "value"))
    fits = fit_series(long, ["metric"], "value", horizon=horizon, table_origin=False)
    return _long_table(long, fits, ["metric"], "value", floor=True)


# ---- model-level queries over one monthly series per channel ------------------------------

def channel_revenue(orders: DataFrame) -> DataFrame:
    """Monthly revenue per channel from order lines with an order date."""
    return monthly_series(orders, ["Channel"], "OrderDate", {"revenue": F.sum("TotalAmount")})


def model_forecast(series: DataFrame, keys: Sequence[str], value: str, method: str,
                   horizon: int = HORIZON, min_points: int = MIN_POINTS) -> DataFrame:
    """One fitting method applied to every series, from each series' own last month."""
    fits = fit_series(series, keys, value, method=method, horizon=horizon,
                      min_points=min_points, table_origin=False, with_mape=False)
    return fits.select(*keys, "forecast_month", "months_ahead", "forecast", "lower", "upper",
                       "model", "history_points")


def backtest(series: DataFrame, keys: Sequence[str], value: str, holdout: int = 3) -> DataFrame:
    """Per series: the model ``auto`` picks on the full history and the mean absolute
    percentage error of a refit without the last ``holdout`` months."""
    fits = fit_series(series, keys, value, horizon=1, min_points=1, table_origin=False,
                      holdout=holdout)
    return fits.select(*keys, "history_points", "model", F.col("mape").alias("mape_pct"))


# ---- summaries over the forecast tables --------------------------------------------------

FORECAST_VALUE = {
    "forecast_sales": ("Channel", "revenue"),
    "forecast_genre_demand": ("Genre", "units"),
    "forecast_financial": ("AccountType", "amount"),
    "forecast_stock_cover": ("WarehouseID", "units"),
    "forecast_workforce": ("metric", "value"),
}


def forecast_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per forecast table and series, plus one Total row per table: the model, history
    length, backtest error, next month's forecast and the horizon total.

    ``tables`` maps a table name of ``FORECAST_VALUE`` to the forecast table. The backtest
    refits each series from the table's own actual rows.
    """
    parts = []
    for name, df in tables.items():
        key, value = FORECAST_VALUE[name]
        series = F.col(key).cast("string").alias("series")
        actual = df.filter(F.col("record_type") == "Actual").select(
            series, "month", F.col(value).alias("value"))
        bt = backtest(actual, ["series"], "value").withColumnRenamed("series", "_bt_series")
        fc = df.filter(F.col("record_type") == "Forecast").groupBy(series).agg(
            F.first("model").alias("model"),
            F.sum(F.when(F.col("months_ahead") == 1, F.col(value))).alias("next_month"),
            F.sum(value).alias("horizon_total"))
        per = fc.join(bt.select("_bt_series", "history_points", "mape_pct"),
                      fc["series"].eqNullSafe(bt["_bt_series"]), "left").drop("_bt_series")
        per = per.withColumn("table_name", F.lit(name))
        total = per.agg(
            F.lit(name).alias("table_name"), F.lit("Total").alias("series"),
            F.array_join(F.array_sort(F.collect_set("model")), ",").alias("model"),
            F.max("history_points").alias("history_points"), F.avg("mape_pct").alias("mape_pct"),
            F.sum("next_month").alias("next_month"), F.sum("horizon_total").alias("horizon_total"))
        parts += [per, total]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "series", "model", F.col("history_points").cast("int"),
        round_half_up("mape_pct", 2).alias("mape_pct"),
        round_half_up("next_month", 2).alias("next_month"),
        round_half_up("horizon_total", 2).alias("horizon_total"))


def forecast_validation(tables: dict[str, DataFrame]) -> DataFrame:
    """Per forecast table: total, actual and forecast rows, the forecast month range, the
    models used, and flags for an empty table and a table without forecast rows."""
    parts = []
    for name, df in tables.items():
        is_fc = F.col("record_type") == "Forecast"
        parts.append(df.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col("record_type") == "Actual").alias("actual_rows"),
            F.count_if(is_fc).alias("forecast_rows"),
            F.min(F.when(is_fc, F.col("month"))).alias("first_forecast_month"),
            F.max(F.when(is_fc, F.col("month"))).alias("last_forecast_month"),
            F.array_join(F.array_sort(F.collect_set(F.when(is_fc, F.col("model")))), ",")
            .alias("models")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumns({
        "is_empty": F.col("total_rows") == 0,
        "has_no_forecast": F.col("forecast_rows") == 0,
    })


def forecast_measures(sales: DataFrame, genre: DataFrame, financial: DataFrame,
                      stock: DataFrame, workforce: DataFrame) -> DataFrame:
    """Report measures over the forecast tables as one (family, measure, value) table.

    Sums run over actual and forecast rows alike, as the report measures do; the stock
    cover is the mean over forecast rows one step ahead.
    """
    def agg(df: DataFrame, family: str, measures: dict[str, Column]) -> DataFrame:
        row = df.agg(*[c.cast("double").alias(k) for k, c in measures.items()])
        return row.unpivot([], list(measures), "measure", "value").select(
            F.lit(family).alias("family"), "measure", "value")

    is_fc, is_act = F.col("record_type") == "Forecast", F.col("record_type") == "Actual"
    fc_sum = F.sum(F.when(is_fc, F.col("revenue")))
    act_sum = F.sum(F.when(is_act, F.col("revenue")))
    m = F.col("metric")
    parts = [
        agg(sales, "sales", {
            "forecast_revenue": F.sum("revenue"), "revenue_lower": F.sum("lower"),
            "revenue_upper": F.sum("upper"),
            "forecast_vs_actual": F.try_divide(fc_sum - act_sum, act_sum)}),
        agg(genre, "genre_demand", {
            "forecast_unit_demand": F.sum("units"), "forecast_genre_revenue": F.sum("revenue"),
            "demand_confidence_range": F.sum("upper") - F.sum("lower")}),
        agg(financial, "financial", {
            "forecast_pl_amount": F.sum("amount"), "forecast_pl_lower": F.sum("lower"),
            "forecast_pl_upper": F.sum("upper")}),
        agg(stock, "stock", {
            "forecast_demand_units": F.sum("units"),
            "stock_coverage_months": F.avg(
                F.when(is_fc & (F.col("months_ahead") == 1), F.col("stock_cover_months"))),
            "cumulative_forecast_demand": F.sum("cumulative_demand")}),
        agg(workforce, "workforce", {
            "forecast_workforce_value": F.sum("value"),
            "forecast_payroll": F.sum(F.when(m == "TotalPayroll", F.col("value"))),
            "forecast_headcount": F.sum(F.when(m == "Headcount", F.col("value"))),
            "forecast_openings": F.sum(F.when(m == "Openings", F.col("value")))}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
