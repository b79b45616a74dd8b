"""A decomposable daily demand model fitted per product with NumPy.

The model follows the published structure of additive / multiplicative time
series decomposition (Taylor and Letham, "Forecasting at Scale", 2018):

    y(t) = trend(t) + weekly(t) + yearly(t) + holidays(t)              (additive)
    y(t) = trend(t) * (1 + weekly(t) + yearly(t) + holidays(t))        (multiplicative)

with a piecewise-linear trend whose slope may change at evenly spaced
changepoints in the first 80% of the history, Fourier terms for the weekly
(order 3) and yearly (order 10) cycles, and one holiday indicator.  Priors on
each term become ridge penalties, so a fit is one small least-squares solve and
is exactly repeatable.  Yearly terms are fitted only when the history covers a
whole year (with less, they are not identified and extrapolate wildly), and
seasonal penalties have a small floor that grows with the history length.
The fit is made robust by a few iteratively reweighted passes with Huber
weights, so a handful of wholesale spikes cannot drag the trend.
Interval bounds come from the residual spread, widened with the distance into
the horizon.

This module depends only on NumPy and pandas: it runs inside ``applyInPandas``
tasks, one product (a few hundred days) per call.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd

WEEK_DAYS = 7.0
YEAR_DAYS = 365.25


@dataclass(frozen=True)
class ModelSpec:
    multiplicative: bool = False
    log_scale: bool = False
    changepoint_prior: float = 0.05
    seasonality_prior: float = 10.0
    holiday_prior: float = 10.0
    weekly_order: int = 3
    yearly_order: int = 10
    n_changepoints: int = 25
    changepoint_range: float = 0.8
    interval_width: float = 0.8
    use_holidays: bool = True
    floor_at_zero: bool = True


# Routing of the two demand strategies and the untuned baseline.
SPECS = {
    "intermittent": ModelSpec(multiplicative=True, changepoint_prior=0.5, seasonality_prior=10.0),
    "regular": ModelSpec(log_scale=True, changepoint_prior=0.05, seasonality_prior=10.0,
                         holiday_prior=20.0),
    "baseline": ModelSpec(use_holidays=False, floor_at_zero=False),
}

# Assumed noise variance of the scaled series when turning priors into penalties.
_NOISE_VAR = 0.05
# Smallest penalty per observation on seasonal terms, so nearly collinear terms stay bounded.
_MIN_SEASON_PENALTY = 1e-3
# Yearly terms are only identified once the history covers a whole year.
_YEAR_COVERAGE = 365
# Robust refits: Huber threshold (in residual RMS) and number of reweighting passes.
_HUBER_K = 1.345
_ROBUST_PASSES = 3


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for k in range(1, order + 1):
        angle = 2.0 * np.pi * k * days / period
        cols += [np.sin(angle), np.cos(angle)]
    return np.column_stack(cols) if cols else np.zeros((len(days), 0))


def _trend_basis(t: np.ndarray, spec: ModelSpec, n_hist: int) -> np.ndarray:
    n_cp = min(spec.n_changepoints, max(0, int(n_hist * spec.changepoint_range) - 1))
    cps = np.linspace(0, spec.changepoint_range, n_cp + 1)[1:] if n_cp else np.zeros(0)
    hinge = np.maximum(t[:, None] - cps[None, :], 0.0) if n_cp else np.zeros((len(t), 0))
    return np.column_stack([np.ones_like(t), t, hinge])


def _ridge(x: np.ndarray, y: np.ndarray, penalty: np.ndarray, w: np.ndarray | None = None) -> np.ndarray:
    """Weighted ridge solve of (X'WX + P) b = X'Wy."""
    xw = x if w is None else x * w[:, None]
    a = xw.T @ x + np.diag(penalty)
    return np.linalg.solve(a, xw.T @ y)


def _huber_weights(resid: np.ndarray, k: float = _HUBER_K) -> np.ndarray:
    """Huber weights: 1 inside k residual RMS, k * RMS / |r| outside."""
    rms = float(np.sqrt(np.mean(resid ** 2)))
    if rms == 0.0:
        return np.ones_like(resid)
    limit = k * rms
    return np.where(np.abs(resid) <= limit, 1.0, limit / np.maximum(np.abs(resid), 1e-12))


def fit_forecast(days: np.ndarray, y: np.ndarray, holiday: np.ndarray, is_hist: np.ndarray,
                 spec: ModelSpec) -> dict[str, np.ndarray]:
    """Fit on the rows with ``is_hist`` and predict every row.

    ``days`` are day numbers (days since 1970-01-01), ``y`` the target (ignored
    outside the history), ``holiday`` 0/1 flags.  Returns yhat, bounds and the
    components (in model scale) for all rows.
    """
    days = days.astype(float)
    hist = is_hist.astype(bool)
    yh = y[hist].astype(float)
    if spec.log_scale:
        yh = np.log1p(np.maximum(yh, 0.0))
    n_hist = int(hist.sum())
    if n_hist < 2:
        raise ValueError("need at least two history days")
    scale = float(np.max(np.abs(yh))) or 1.0
    ys = yh / scale
    d0, d1 = days[hist].min(), days[hist].max()
    t = (days - d0) / max(d1 - d0, 1.0)

    trend_x = _trend_basis(t, spec, n_hist)
    season_x = np.column_stack([_fourier(days, WEEK_DAYS, spec.weekly_order),
                                _fourier(days, YEAR_DAYS, spec.yearly_order)])
    n_week = 2 * spec.weekly_order
    hol_x = holiday.astype(float)[:, None] if spec.use_holidays else np.zeros((len(days), 0))
    extra_x = np.column_stack([season_x, hol_x])

    n_hinge = trend_x.shape[1] - 2
    trend_pen = np.r_[1e-6, 1e-6, np.full(n_hinge, _NOISE_VAR / spec.changepoint_prior ** 2)]
    season_pen = max(_NOISE_VAR / spec.seasonality_prior ** 2, _MIN_SEASON_PENALTY * n_hist)
    # the shorter the history, the less it says about a year
    year_pen = season_pen * max(1.0, YEAR_DAYS / (d1 - d0 + 1)) ** 6
    extra_pen = np.r_[np.full(n_week, season_pen), np.full(season_x.shape[1] - n_week, year_pen),
                      np.full(hol_x.shape[1], _NOISE_VAR / spec.holiday_prior ** 2)]

    w = np.ones(n_hist)
    for _ in range(_ROBUST_PASSES + 1):
        if not spec.multiplicative:
            x = np.column_stack([trend_x, extra_x])
            beta = _ridge(x[hist], ys, np.r_[trend_pen, extra_pen], w)
            bt, be = beta[:trend_x.shape[1]], beta[trend_x.shape[1]:]
            trend = trend_x @ bt
        else:
            bt = _ridge(trend_x[hist], ys, trend_pen, w)
            be = np.zeros(extra_x.shape[1])
            for _ in range(4):
                trend = trend_x @ bt
                xs = extra_x * trend[:, None]
                be = _ridge(xs[hist], ys - trend[hist], extra_pen, w)
                factor = 1.0 + extra_x @ be
                safe = np.where(np.abs(factor) < 1e-3, 1e-3, factor)
                bt = _ridge(trend_x[hist] * safe[hist, None], ys, trend_pen, w)
            trend = trend_x @ bt
        weekly = season_x[:, :n_week] @ be[:n_week]
        yearly = season_x[:, n_week:] @ be[n_week:season_x.shape[1]]
        hol = hol_x @ be[season_x.shape[1]:] if hol_x.shape[1] else np.zeros(len(days))
        seasonal = weekly + yearly + hol
        fitted = trend * (1.0 + seasonal) if spec.multiplicative else trend + seasonal
        w = _huber_weights(ys - fitted[hist])

    resid = ys - fitted[hist]
    sigma = float(np.sqrt(np.mean(resid ** 2))) if n_hist > 1 else 0.0
    z = NormalDist().inv_cdf(0.5 + spec.interval_width / 2.0)
    ahead = np.maximum(days - d1, 0.0)
    spread = z * sigma * np.sqrt(1.0 + ahead / max(n_hist, 1))
    yhat, lower, upper = fitted * scale, (fitted - spread) * scale, (fitted + spread) * scale
    if spec.multiplicative:
        trend_out = trend * scale
    else:
        trend_out, weekly, yearly, hol = trend * scale, weekly * scale, yearly * scale, hol * scale
    if spec.log_scale:
        yhat, lower, upper = np.expm1(yhat), np.expm1(lower), np.expm1(upper)
    if spec.floor_at_zero:
        yhat, lower, upper = np.maximum(yhat, 0.0), np.maximum(lower, 0.0), np.maximum(upper, 0.0)
    out = {"yhat": yhat, "yhat_lower": np.minimum(lower, yhat), "yhat_upper": np.maximum(upper, yhat),
           "trend": trend_out, "weekly": weekly, "yearly": yearly, "holidays": hol}
    for k, v in out.items():
        if not np.all(np.isfinite(v)):
            raise FloatingPointError(f"non-finite {k}")
    return out


OUTPUT_COLUMNS = ["StockCode", "ds", "is_future", "y", "yhat", "yhat_lower", "yhat_upper",
                  "trend", "weekly", "yearly", "holidays", "strategy", "status"]

OUTPUT_SCHEMA = ("StockCode string, ds date, is_future boolean, y double, yhat double, "
                 "yhat_lower double, yhat_upper double, trend double, weekly double, "
                 "yearly double, holidays double, strategy string, status string")


def forecast_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """``applyInPandas`` body: one product's history and horizon rows in, fitted rows out.

    Input columns: StockCode, ds (date), y (null on horizon rows), is_holiday, strategy.
    A failed fit returns a single status row with a null date.
    """
    code = pdf["StockCode"].iloc[0]
    strategy = pdf["strategy"].iloc[0]
    pdf = pdf.sort_values("ds")
    ds = pd.to_datetime(pdf["ds"])
    days = ((ds - pd.Timestamp("1970-01-01")) // pd.Timedelta(days=1)).to_numpy()
    y = pdf["y"].to_numpy(dtype=float, na_value=np.nan)
    is_hist = ~np.isnan(y)
    try:
        fit = fit_forecast(days, np.nan_to_num(y), pdf["is_holiday"].fillna(False).to_numpy(),
                           is_hist, SPECS[strategy])
    except (ValueError, ArithmeticError, np.linalg.LinAlgError, KeyError) as exc:
        return pd.DataFrame([{c: None for c in OUTPUT_COLUMNS} |
                             {"StockCode": code, "strategy": strategy, "status": f"failed: {exc}"}],
                            columns=OUTPUT_COLUMNS)
    out = pd.DataFrame({"StockCode": code, "ds": pdf["ds"].to_numpy(), "is_future": ~is_hist,
                        "y": np.where(is_hist, y, np.nan), **fit,
                        "strategy": strategy, "status": "ok"})
    return out[OUTPUT_COLUMNS]
