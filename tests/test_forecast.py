"""Closed-form forecasts as Spark aggregates agree with the NumPy models; grouped fits
skip short series and count steps from the right month."""

import datetime as dt

import numpy as np
import pytest

from inkwell.plans import forecast, models


def _series(spark):
    rows = []
    a = [10.0, 12.0, 11.0, 15.0, 14.0, 18.0, 17.0, 21.0]
    for i, v in enumerate(a):
        rows.append(("A", dt.date(2024, 1 + i, 1), v))
    rows.append(("B", dt.date(2024, 1, 1), 5.0))
    rows.append(("B", dt.date(2024, 3, 1), 7.0))  # a gap in February; two points only
    rows.append(("C", dt.date(2024, 2, 1), None))  # a NULL value is not a point
    rows += [("C", dt.date(2024, m, 1), float(m)) for m in (3, 4, 5)]
    return spark.createDataFrame(rows, "key string, month date, value double"), a


def test_wma_trend_matches_numpy(spark):
    df, a = _series(spark)
    got = {(r.key, r.months_ahead): r for r in
           forecast.wma_trend_forecast(df, ["key"], "value").collect()}
    assert {k for k, _ in got} == {"A", "C"}  # B has fewer than three months
    want = models.wma_trend(np.array(a), 6)
    for h in range(1, 7):
        r = got[("A", h)]
        assert r.forecast == pytest.approx(want.forecast[h - 1])
        assert r.upper - r.forecast == pytest.approx(1.96 * np.std(a[-6:]))
        assert r.forecast_month == dt.date(2024, 8 + h, 1) if h <= 4 else True
    assert got[("C", 1)].forecast_month == dt.date(2024, 6, 1)


def test_naive_uses_last_month(spark):
    df, _ = _series(spark)
    got = {(r.key, r.months_ahead): r for r in
           forecast.naive_forecast(df, ["key"], "value").collect()}
    assert got[("B", 1)].forecast == 7.0 and got[("B", 1)].forecast_month == dt.date(2024, 4, 1)
    assert got[("B", 6)].lower == pytest.approx(5.6)


def test_grouped_fit_origin_and_min_points(spark):
    df, a = _series(spark)
    fits = forecast.fit_series(df, ["key"], "value", table_origin=True).collect()
    keys = {r.key for r in fits}
    assert keys == {"A", "C"}
    # The table's last month is August 2024, so C's first step is September too.
    c1 = [r for r in fits if r.key == "C" and r.months_ahead == 1][0]
    assert c1.forecast_month == dt.date(2024, 9, 1)
    a_fc = sorted((r.months_ahead, r.forecast) for r in fits if r.key == "A")
    want = models.holt_linear(np.array(a), 6).forecast
    assert np.allclose([f for _, f in a_fc], want)


def test_forecast_table_shape(spark):
    orders = spark.createDataFrame(
        [(f"O{i}", dt.date(2024, 1 + i % 12, 1) if i < 30 else None, "C1", "B1", 2,
          100.0 + i, "Online") for i in range(36)],
        "OrderID string, OrderDate date, CustomerID string, BookID string, Quantity bigint, "
        "TotalAmount double, Channel string")
    out = forecast.forecast_sales(orders)
    rows = out.collect()
    actual = [r for r in rows if r.record_type == "Actual"]
    fc = [r for r in rows if r.record_type == "Forecast"]
    assert len(actual) == 12 and len(fc) == 6
    assert all(r.months_ahead == 0 and r.lower == r.revenue for r in actual)
    assert all(r.revenue >= 0 and r.order_count == 0 for r in fc)
