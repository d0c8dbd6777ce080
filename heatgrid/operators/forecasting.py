"""Per-device automatic ARIMA on hourly indoor temperature.

MLlib has no ARIMA, so each device's series is fitted inside
``applyInPandas`` with NumPy.  A device's series is its hourly rollup over
the lookback (at most 24 points per day), so a group is small and bounded
however many readings the device sends.

Method, per device:

1. Interpolate gaps onto a regular hourly grid.  With at least two full
   days, remove the mean daily profile (hour-of-day means).
2. Choose the differencing order d in {0, 1} with the KPSS level
   stationarity test (Kwiatkowski et al., 1992) at the 5% level.
3. Fit ARMA(p, q) for p <= 3, q <= 2 on the differenced series with the
   Hannan-Rissanen (1982) two-stage regressions; reject non-stationary or
   non-invertible fits and keep the lowest AICc (Hyndman and Khandakar, 2008).
4. Forecast recursively; interval half-widths come from the psi weights of
   the integrated model and the normal quantile of the confidence level.

Short or constant series fall back to the last value; a failing device gets
the fallback with a status, never failing the job.
"""

from __future__ import annotations

import json
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_SCHEMA = (
    "device_id string, status string, p int, d int, q int, ar string, ma string, "
    "mean double, sigma2 double, aicc double, n_obs bigint, last_hour bigint, "
    "seasonal string, tail_values string, tail_residuals string"
)

FORECAST_SCHEMA = (
    "device_id string, forecast_hour bigint, predicted_temp double, lower_bound double, "
    "upper_bound double, confidence_level double"
)

KPSS_CRITICAL_5PCT = 0.463
MIN_POINTS = 12
LONGEST_GAP = 7 * 24  # hours without a reading that a series may bridge
MAX_P, MAX_Q = 3, 2


def kpss_statistic(x: np.ndarray) -> float:
    """KPSS level-stationarity statistic with a Newey-West long-run variance."""
    n = len(x)
    e = x - x.mean()
    s = np.cumsum(e)
    lags = int(np.floor(4 * (n / 100.0) ** 0.25))
    gamma0 = float(e @ e) / n
    lrv = gamma0
    for k in range(1, min(lags, n - 1) + 1):
        w = 1.0 - k / (lags + 1.0)
        lrv += 2.0 * w * float(e[k:] @ e[:-k]) / n
    if lrv <= 0:
        return 0.0
    return float((s @ s) / (n * n * lrv))


def _lagmat(x: np.ndarray, lags: int, start: int) -> np.ndarray:
    return np.column_stack([x[start - k:len(x) - k] for k in range(1, lags + 1)]) if lags else \
        np.empty((len(x) - start, 0))


def _residuals(z: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """One-step residuals of a zero-mean ARMA, starting from zero innovations."""
    p, q = len(ar), len(ma)
    if q == 0:
        e = z.astype(float).copy()
        for i in range(p):
            e[i + 1:] -= ar[i] * z[:len(z) - 1 - i]
        return e
    zs, a, m = z.tolist(), ar.tolist(), ma.tolist()
    e = [0.0] * len(zs)
    for t in range(len(zs)):
        pred = 0.0
        for i in range(min(p, t)):
            pred += a[i] * zs[t - 1 - i]
        for j in range(min(q, t)):
            pred += m[j] * e[t - 1 - j]
        e[t] = zs[t] - pred
    return np.array(e)


def _stable(coef: np.ndarray) -> bool:
    """Roots of 1 - c1 B - ... lie outside the unit circle."""
    if len(coef) == 0:
        return True
    roots = np.roots(np.r_[-coef[::-1], 1.0])
    return bool(np.all(np.abs(roots) > 1.0 + 1e-6))


def fit_arma(z: np.ndarray, p: int, q: int):
    """Hannan-Rissanen estimate of a zero-mean ARMA(p, q); None if unusable."""
    n = len(z)
    if p == 0 and q == 0:
        sigma2 = float(z @ z) / n
        return np.zeros(0), np.zeros(0), sigma2
    m = min(max(p + q + 2, int(np.ceil(np.log(n) ** 2))), n // 3)
    if m < max(p, q) + 1 or n - m - max(p, q) < p + q + 5:
        return None
    if q > 0:
        xl = _lagmat(z, m, m)
        beta, *_ = np.linalg.lstsq(xl, z[m:], rcond=None)
        ehat = np.r_[np.zeros(m), z[m:] - xl @ beta]
    else:
        ehat = np.zeros(n)
    start = m if q > 0 else p
    cols = [_lagmat(z, p, start)] if p else []
    if q:
        cols.append(_lagmat(ehat, q, start))
    x = np.column_stack(cols)
    coef, *_ = np.linalg.lstsq(x, z[start:], rcond=None)
    ar, ma = coef[:p], coef[p:]
    if not _stable(ar) or not _stable(-ma):
        return None
    e = _residuals(z, ar, ma)
    sigma2 = float(e[start:] @ e[start:]) / max(n - start, 1)
    return ar, ma, sigma2


def psi_weights(ar: np.ndarray, ma: np.ndarray, d: int, h: int) -> np.ndarray:
    """MA(infinity) weights of the ARIMA(p, d, q) for horizons 0..h-1."""
    phi = np.r_[1.0, -ar]
    for _ in range(d):
        phi = np.convolve(phi, [1.0, -1.0])
    theta = np.r_[1.0, ma]
    psi = np.zeros(h)
    for j in range(h):
        val = theta[j] if j < len(theta) else 0.0
        for i in range(1, min(j, len(phi) - 1) + 1):
            val -= phi[i] * psi[j - i]
        psi[j] = val
    return psi


def _fallback(device_id, y, last_hour, status):
    diffs = np.diff(y) if len(y) > 1 else np.zeros(0)
    sigma2 = float(np.mean(diffs ** 2)) if len(diffs) else 0.0
    return {
        "device_id": device_id, "status": status, "p": 0, "d": 1, "q": 0,
        "ar": "[]", "ma": "[]", "mean": 0.0, "sigma2": sigma2, "aicc": None,
        "n_obs": len(y), "last_hour": last_hour, "seasonal": "[]",
        "tail_values": json.dumps([float(y[-1])] if len(y) else []), "tail_residuals": "[]",
    }


def fit_series(device_id: str, hours: np.ndarray, values: np.ndarray) -> dict:
    """Fit one device's model from its observed hours (since 1970) and their values.

    Only hours after the last silence of over ``LONGEST_GAP`` count: a device
    that was away, or whose clock once jumped, starts afresh.
    """
    seen, place = np.unique(hours, return_inverse=True)
    y_obs = np.bincount(place, values) / np.bincount(place)
    start = np.flatnonzero(np.diff(seen, prepend=seen[0]) > LONGEST_GAP)
    start = start[-1] if len(start) else 0
    last_hour = int(seen[-1])
    grid = np.arange(seen[start], last_hour + 1)
    y = np.interp(grid, seen[start:], y_obs[start:])
    if len(y) < MIN_POINTS or float(np.nanstd(y)) < 1e-9:
        return _fallback(device_id, y, last_hour, "constant")
    hours = grid % 24
    profile = np.zeros(24)
    if len(y) >= 48:
        base = y.mean()
        for hr in range(24):
            sel = hours == hr
            profile[hr] = y[sel].mean() - base if sel.any() else 0.0
    x = y - profile[hours]
    d = 0 if kpss_statistic(x) < KPSS_CRITICAL_5PCT else 1
    w = np.diff(x) if d else x
    mean = float(w.mean()) if d == 0 else 0.0
    z = w - mean
    best = None
    n = len(z)
    for p in range(MAX_P + 1):
        for q in range(MAX_Q + 1):
            fit = fit_arma(z, p, q)
            if fit is None:
                continue
            ar, ma, sigma2 = fit
            if sigma2 <= 0:
                continue
            k = p + q + (1 if d == 0 else 0) + 1
            if n - k - 1 <= 0:
                continue
            aicc = n * np.log(sigma2) + 2 * k + 2 * k * (k + 1) / (n - k - 1)
            if best is None or aicc < best[0]:
                best = (aicc, p, q, ar, ma, sigma2)
    if best is None:
        return _fallback(device_id, y, last_hour, "no_fit")
    aicc, p, q, ar, ma, sigma2 = best
    resid = _residuals(z, ar, ma)
    keep = max(p, q, 1) + 1
    return {
        "device_id": device_id, "status": "arima", "p": p, "d": d, "q": q,
        "ar": json.dumps([float(a) for a in ar]), "ma": json.dumps([float(m) for m in ma]),
        "mean": mean, "sigma2": float(sigma2), "aicc": float(aicc), "n_obs": int(len(y)),
        "last_hour": last_hour, "seasonal": json.dumps([float(v) for v in profile]),
        "tail_values": json.dumps([float(v) for v in x[-(keep + d):]]),
        "tail_residuals": json.dumps([float(v) for v in resid[-keep:]]),
    }


def forecast_model(model: dict, horizon: int = 6, confidence: float = 0.9) -> pd.DataFrame:
    """Forecast ``horizon`` hours after the model's last observation."""
    ar = np.array(json.loads(model["ar"]), dtype=float)
    ma = np.array(json.loads(model["ma"]), dtype=float)
    d = int(model["d"])
    x = list(json.loads(model["tail_values"]))
    e = list(json.loads(model["tail_residuals"]))
    seasonal = json.loads(model["seasonal"]) or [0.0] * 24
    mean = float(model["mean"])
    sigma2 = max(float(model["sigma2"]), 0.0)
    last = int(model["last_hour"])
    if model["status"] != "arima":
        level = x[-1] if x else float("nan")
        preds_x = [level] * horizon
        psi = np.ones(horizon)
    else:
        w = list(np.diff(x)) if d else list(x)
        z = [v - mean for v in w]
        future = []
        for h in range(horizon):
            ma_terms = [ma[j] * e[len(e) - 1 - (j - h)] for j in range(len(ma))
                        if j - h >= 0 and len(e) - 1 - (j - h) >= 0]
            val = sum(ar[i] * z[-1 - i] for i in range(len(ar)) if len(z) - 1 - i >= 0) + sum(ma_terms)
            z.append(val)
            future.append(val + mean)
        if d:
            level = x[-1]
            preds_x = []
            for step in future:
                level = level + step
                preds_x.append(level)
        else:
            preds_x = future
        psi = psi_weights(ar, ma, d, horizon)
    zq = NormalDist().inv_cdf(0.5 + confidence / 2.0)
    var = sigma2 * np.cumsum(psi ** 2)
    rows = []
    for h in range(horizon):
        hour = last + h + 1
        pred = float(preds_x[h] + seasonal[hour % 24])
        half = float(zq * np.sqrt(var[h]))
        rows.append((model["device_id"], hour, pred, pred - half, pred + half, float(confidence)))
    return pd.DataFrame(rows, columns=["device_id", "forecast_hour", "predicted_temp",
                                       "lower_bound", "upper_bound", "confidence_level"])


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    device_id = pdf["device_id"].iloc[0]
    hours, values = pdf["hour"].to_numpy(), pdf["value"].to_numpy(dtype=float)
    try:
        model = fit_series(device_id, hours, values)
    except Exception as exc:
        order = np.argsort(hours)
        model = _fallback(device_id, values[order], int(hours.max()), f"error: {exc}"[:200])
    return pd.DataFrame([model])


def _with_time(rows: DataFrame, hour: str, time: str) -> DataFrame:
    """Hours since 1970 as timestamps, which pandas can hold only up to 2262."""
    return rows.select(*[F.timestamp_seconds(F.col(c) * 3600).alias(time) if c == hour else F.col(c) for c in rows.columns])


def fit_forecasters(series: DataFrame) -> DataFrame:
    """One model row per device from ``(device_id, timestamp, value)`` points, one an hour."""
    from ..session import ship_package
    ship_package(series.sparkSession)
    hour = F.floor(F.unix_seconds("timestamp") / 3600).alias("hour")
    points = series.select("device_id", hour, F.col("value").cast("double"))
    models = points.groupBy("device_id").applyInPandas(_fit_group, MODEL_SCHEMA)
    return _with_time(models, "last_hour", "last_timestamp")


def _forecast_batches(horizon: int, confidence: float):
    def run(batches):
        for pdf in batches:
            frames = []
            for record in pdf.to_dict("records"):
                try:
                    out = forecast_model(record, horizon, confidence)
                except Exception:
                    record = dict(record, status="error", ar="[]", ma="[]", seasonal="[]")
                    out = forecast_model(record, horizon, confidence)
                frames.append(out)
            if frames:
                yield pd.concat(frames, ignore_index=True)
    return run


def forecast(models: DataFrame, horizon: int = 6, confidence: float = 0.9) -> DataFrame:
    """Six hourly forecasts per model row with bounds (``mapInPandas``: no
    shuffle, each task forecasts the models it holds)."""
    from ..session import ship_package
    ship_package(models.sparkSession)
    last_hour = F.floor(F.unix_seconds("last_timestamp") / 3600).alias("last_hour")
    rows = models.select(*[last_hour if c == "last_timestamp" else c for c in models.columns])
    return _with_time(rows.mapInPandas(_forecast_batches(horizon, confidence), FORECAST_SCHEMA), "forecast_hour", "forecast_timestamp")
