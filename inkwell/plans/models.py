"""Forecasting models for one monthly series, in NumPy.

These run inside ``applyInPandas`` on the executors, one call per series; a series is one
value per month, so its length is bounded by the calendar, not by the data volume.

Exponential smoothing follows the published recurrences (Holt 1957; Winters 1960). The
smoothing parameters are chosen from a fixed grid by the sum of squared one-step errors;
ties go to the first grid point (smallest alpha, then beta, then gamma). Every grid point is
run at once as a vector, so a fit is a short loop over the months.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

Z = 1.96  # two-sided 95% normal quantile for the bounds
GRID = np.round(np.arange(1, 20) * 0.05, 2)  # smoothing parameters 0.05, 0.10, ..., 0.95
SEASON = 12
# Holt-Winters (trend, seasonal) forms, tried in this order; the first that fits is used.
HW_FORMS = (("add", "add"), ("mul", "add"), ("add", "mul"), ("mul", "mul"))


class FitError(ValueError):
    """The model cannot be fitted to this series."""


@dataclass
class Forecast:
    forecast: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    model: str


def _steps(horizon: int) -> np.ndarray:
    return np.arange(1, horizon + 1, dtype=float)


def naive(y: np.ndarray, horizon: int) -> Forecast:
    """The last value (0 for an empty series), with bounds at 80% and 120%."""
    last = float(y[-1]) if len(y) else 0.0
    f = np.full(horizon, last)
    return Forecast(f, 0.8 * f, 1.2 * f, "Naive")


def wma_trend(y: np.ndarray, horizon: int) -> Forecast:
    """Mean weighted 1..n plus h times the least-squares slope on positions 1..n.

    The bounds are constant: 1.96 population deviations of the last min(n, 6) values.
    """
    n = len(y)
    if n < 2:
        raise FitError("a trend needs two points")
    i = np.arange(1, n + 1, dtype=float)
    wma = float((i * y).sum() / i.sum())
    di = i - i.mean()
    slope = float((di * (y - y.mean())).sum() / (di * di).sum())
    sd = float(np.std(y[-min(n, 6):]))
    f = wma + _steps(horizon) * slope
    return Forecast(f, f - Z * sd, f + Z * sd, "WMA_LinearTrend")


def _grid(k: int) -> list[np.ndarray]:
    mesh = np.meshgrid(*([GRID] * k), indexing="ij")
    return [m.ravel() for m in mesh]


def _pick(sse: np.ndarray) -> int:
    ok = np.isfinite(sse)
    if not ok.any():
        raise FitError("no parameter gives a finite fit")
    return int(np.argmin(np.where(ok, sse, np.inf)))


def holt_linear(y: np.ndarray, horizon: int, alpha: float | None = None,
                beta: float | None = None) -> Forecast:
    """Additive-trend exponential smoothing; starts at the first value and first difference.

    Bounds are forecast +/- 1.96 * sigma * sqrt(h), sigma the population deviation of the
    one-step residuals.
    """
    n = len(y)
    if n < 3:
        raise FitError("Holt needs three points")
    if alpha is None or beta is None:
        a, b = _grid(2)
    else:
        a, b = np.array([alpha], float), np.array([beta], float)
    level = np.full(a.shape, y[0], dtype=float)
    trend = np.full(a.shape, y[1] - y[0], dtype=float)
    resid = np.empty((a.size, n - 1))
    with np.errstate(all="ignore"):
        for t in range(1, n):
            f = level + trend
            resid[:, t - 1] = y[t] - f
            new_level = a * y[t] + (1 - a) * f
            trend = b * (new_level - level) + (1 - b) * trend
            level = new_level
        sse = (resid * resid).sum(axis=1)
    k = _pick(sse)
    h = _steps(horizon)
    f = level[k] + h * trend[k]
    band = Z * float(np.std(resid[k])) * np.sqrt(h)
    if not np.all(np.isfinite(f)):
        raise FitError("non-finite forecast")
    return Forecast(f, f - band, f + band, "HoltLinearTrend")


def holt_winters(y: np.ndarray, horizon: int, trend: str = "add", seasonal: str = "add",
                 period: int = SEASON, alpha: float | None = None, beta: float | None = None,
                 gamma: float | None = None) -> Forecast:
    """Seasonal exponential smoothing of one (trend, seasonal) form, each ``add`` or ``mul``.

    The state starts from the first two seasons: the trend is the change between their
    means, the level is the first season's mean moved back to just before the first month,
    and each seasonal index averages the two seasons' deviation (or ratio) from that line.
    Multiplicative forms need positive data. Bounds are as in ``holt_linear``.
    """
    n, m = len(y), period
    if n < 2 * m:
        raise FitError("Holt-Winters needs two full seasons")
    if (trend == "mul" or seasonal == "mul") and np.any(y <= 0):
        raise FitError("multiplicative forms need positive data")
    mean1, mean2 = float(y[:m].mean()), float(y[m:2 * m].mean())
    pos = np.arange(2 * m, dtype=float) + 1
    if trend == "add":
        b0 = (mean2 - mean1) / m
        l0 = mean1 - b0 * (m + 1) / 2
        line = l0 + b0 * pos
    else:
        b0 = (mean2 / mean1) ** (1.0 / m)
        l0 = mean1 / b0 ** ((m + 1) / 2)
        line = l0 * b0 ** pos
    first2 = y[:2 * m]
    dev = (first2 - line) if seasonal == "add" else (first2 / line)
    s0 = dev.reshape(2, m).mean(axis=0)

    if alpha is None or beta is None or gamma is None:
        a, b, g = _grid(3)
    else:
        a, b, g = (np.array([v], float) for v in (alpha, beta, gamma))
    level = np.full(a.shape, l0)
    slope = np.full(a.shape, b0)
    season = np.tile(s0, (a.size, 1))
    resid = np.empty((a.size, n))
    with np.errstate(all="ignore"):
        for t in range(n):
            j = t % m
            s = season[:, j]
            base = level + slope if trend == "add" else level * slope
            f = base + s if seasonal == "add" else base * s
            resid[:, t] = y[t] - f
            deseason = y[t] - s if seasonal == "add" else y[t] / s
            new_level = a * deseason + (1 - a) * base
            if trend == "add":
                slope = b * (new_level - level) + (1 - b) * slope
            else:
                slope = b * (new_level / level) + (1 - b) * slope
            reseason = y[t] - new_level if seasonal == "add" else y[t] / new_level
            season[:, j] = g * reseason + (1 - g) * s
            level = new_level
        sse = (resid * resid).sum(axis=1)
        if trend == "mul":
            sse = np.where(slope > 0, sse, np.nan)
    k = _pick(sse)
    h = _steps(horizon)
    base = level[k] + h * slope[k] if trend == "add" else level[k] * slope[k] ** h
    idx = (n - 1 + np.arange(1, horizon + 1)) % m
    f = base + season[k, idx] if seasonal == "add" else base * season[k, idx]
    if not np.all(np.isfinite(f)):
        raise FitError("non-finite forecast")
    band = Z * float(np.std(resid[k])) * np.sqrt(h)
    return Forecast(f, f - band, f + band, f"HoltWinters_{trend}_{seasonal}")


def holt_winters_first_fit(y: np.ndarray, horizon: int, period: int = SEASON) -> Forecast:
    """The first (trend, seasonal) form of ``HW_FORMS`` that fits, not the best one."""
    last: Exception | None = None
    for trend, seasonal in HW_FORMS:
        try:
            return holt_winters(y, horizon, trend, seasonal, period)
        except FitError as e:
            last = e
    raise FitError(f"no seasonal form fits: {last}")


def auto(y: np.ndarray, horizon: int, period: int = SEASON) -> Forecast:
    """Seasonal smoothing with two seasons of history, else Holt; on failure the weighted
    trend with three points, else the naive forecast."""
    n = len(y)
    try:
        if n >= 2 * period:
            return holt_winters_first_fit(y, horizon, period)
        return holt_linear(y, horizon)
    except FitError:
        if n >= 3:
            return wma_trend(y, horizon)
        return naive(y, horizon)


def backtest_mape(y: np.ndarray, holdout: int = 3, period: int = SEASON) -> float | None:
    """Refit ``auto`` without the last ``holdout`` points and return the mean absolute
    percentage error over the held-out points whose actual is not 0.

    NULL (None) with fewer than 2 * holdout points or when every held-out actual is 0.
    """
    n = len(y)
    if n < 2 * holdout:
        return None
    train, actual = y[:-holdout], y[-holdout:]
    fc = auto(train, holdout, period).forecast
    nz = actual != 0
    if not nz.any():
        return None
    value = float(np.mean(np.abs((actual[nz] - fc[nz]) / actual[nz])) * 100.0)
    return value if math.isfinite(value) else None


METHODS = {
    "auto": auto,
    "holt_linear": lambda y, h, period=SEASON: holt_linear(y, h),
    "holt_winters": holt_winters_first_fit,
    "wma_trend": lambda y, h, period=SEASON: wma_trend(y, h),
    "naive": lambda y, h, period=SEASON: naive(y, h),
}
