"""Forecasting models on hand-made series: exact recovery and the choice rules."""

import numpy as np
import pytest

from inkwell.plans import models


def test_holt_recovers_a_line():
    y = 100.0 + 7.5 * np.arange(20)
    fc = models.holt_linear(y, 6)
    assert np.allclose(fc.forecast, 100.0 + 7.5 * np.arange(20, 26))
    assert np.allclose(fc.lower, fc.forecast) and np.allclose(fc.upper, fc.forecast)
    assert fc.model == "HoltLinearTrend"


def test_holt_winters_recovers_trend_and_season():
    season = np.array([5, -3, 2, 8, -6, 0, 1, -4, 3, -2, -1, -3], dtype=float)
    t = np.arange(36)
    y = 200.0 + 2.0 * t + season[t % 12]
    fc = models.holt_winters(y, 6, "add", "add")
    t2 = np.arange(36, 42)
    assert np.allclose(fc.forecast, 200.0 + 2.0 * t2 + season[t2 % 12])
    assert fc.model == "HoltWinters_add_add"


def test_holt_winters_multiplicative_season():
    season = np.array([1.2, 0.8, 1.0, 1.1, 0.9, 1.0, 1.05, 0.95, 1.0, 1.1, 0.9, 1.0])
    t = np.arange(36)
    y = 100.0 * season[t % 12]
    fc = models.holt_winters(y, 3, "add", "mul")
    assert np.allclose(fc.forecast, 100.0 * season[np.arange(36, 39) % 12])


def test_multiplicative_forms_need_positive_data():
    y = np.linspace(-5, 30, 30)
    with pytest.raises(models.FitError):
        models.holt_winters(y, 6, "mul", "add")
    # The first form that fits is additive.
    assert models.holt_winters_first_fit(y, 6).model == "HoltWinters_add_add"


def test_wma_trend_formula():
    y = np.array([10.0, 12.0, 11.0, 15.0])
    fc = models.wma_trend(y, 2)
    wma = (1 * 10 + 2 * 12 + 3 * 11 + 4 * 15) / 10
    slope = np.polyfit(np.arange(1, 5), y, 1)[0]
    assert np.allclose(fc.forecast, [wma + slope, wma + 2 * slope])
    assert np.allclose(fc.upper - fc.forecast, 1.96 * np.std(y))


def test_naive_and_empty():
    fc = models.naive(np.array([3.0, 4.0]), 2)
    assert list(fc.forecast) == [4.0, 4.0] and np.allclose(fc.lower, 3.2)
    assert list(models.naive(np.array([]), 1).forecast) == [0.0]


def test_auto_choice_by_history_length():
    assert models.auto(np.arange(1.0, 31.0) + 5, 6).model.startswith("HoltWinters")
    assert models.auto(np.arange(1.0, 12.0), 6).model == "HoltLinearTrend"
    assert models.auto(np.array([5.0, 6.0]), 6).model == "Naive"


def test_backtest_mape():
    y = 100.0 + 3.0 * np.arange(12)
    assert models.backtest_mape(y) == pytest.approx(0.0, abs=1e-9)
    assert models.backtest_mape(y[:5]) is None
    assert models.backtest_mape(np.array([1.0, 2.0, 3.0, 0.0, 0.0, 0.0])) is None
