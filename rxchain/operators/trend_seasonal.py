"""Changepoint trend plus yearly seasonality, fitted per product.

The model follows the published additive decomposition of Taylor and Letham
(2018, "Forecasting at scale") with its default settings::

    y(t) = (k + a(t)'delta) t + (m + a(t)'gamma) + X(t) beta + noise

with up to 25 potential changepoints spread over the first 80% of the
history, a Laplace prior (scale 0.05) on the slope changes ``delta``, yearly
Fourier terms of order 10 (only when the history spans two years) with a
normal prior (scale 10), normal priors (scale 5) on ``k`` and ``m`` and a
half-normal prior (scale 0.5) on the noise scale, all on data scaled by the
largest absolute value.  The maximum a posteriori fit alternates a
proximal-gradient solve for the coefficients with a closed-form noise
update.  Intervals simulate future slope changes and noise, seeded per
product, and take the central ``width`` quantiles.

Fitting and prediction run as grouped Pandas UDFs over one product's monthly
series (about a hundred rows), after Spark has aggregated the orders.
"""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxchain.operators.dimensions import spread_by_name

# Grouped UDFs of this module travel with their code, so executors do not
# need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_SCALE = 0.05
SEASONALITY_SCALE = 10.0
YEARLY_ORDER = 10
YEAR_DAYS = 365.25
SAMPLES = 1000
EPOCH = np.datetime64("1970-01-01", "D")

MODEL_SCHEMA = (
    "name string, status string, n int, start_day double, span_days double, "
    "y_scale double, k double, m double, delta array<double>, "
    "changepoints array<double>, beta array<double>, fourier_order int, sigma double")

PREDICT_SCHEMA = ("name string, ds date, is_future boolean, trend double, "
                  "yhat double, yhat_lower double, yhat_upper double")


def _days(ds: pd.Series) -> np.ndarray:
    return (pd.to_datetime(ds).to_numpy().astype("datetime64[D]") - EPOCH).astype(float)


def fourier(days: np.ndarray, order: int, period: float = YEAR_DAYS) -> np.ndarray:
    if order == 0:
        return np.zeros((days.size, 0))
    k = np.arange(1, order + 1)
    angle = 2 * np.pi * days[:, None] * k[None, :] / period
    return np.hstack([np.sin(angle), np.cos(angle)])


def _design(t: np.ndarray, changepoints: np.ndarray, seasonal: np.ndarray) -> np.ndarray:
    hinge = np.maximum(t[:, None] - changepoints[None, :], 0.0)
    return np.hstack([t[:, None], np.ones((t.size, 1)), hinge, seasonal])


def fit_series(days: np.ndarray, y: np.ndarray, iterations: int = 20, inner: int = 400) -> dict:
    """MAP fit of one series given its dates (days since 1970) and values."""
    n = y.size
    if n < 2:
        return {"status": "too_short"}
    order_idx = np.argsort(days)
    days, y = days[order_idx], y[order_idx]
    start, span = days[0], max(days[-1] - days[0], 1.0)
    t = (days - start) / span
    y_scale = float(np.max(np.abs(y))) or 1.0
    ys = y / y_scale
    hist = int(np.floor(n * CHANGEPOINT_RANGE))
    n_cp = min(N_CHANGEPOINTS, max(hist - 1, 0))
    if n_cp > 0:
        cp_index = np.round(np.linspace(0, hist - 1, n_cp + 1)).astype(int)[1:]
        changepoints = t[cp_index]
    else:
        changepoints = np.zeros(0)
    order = YEARLY_ORDER if (days[-1] - days[0]) >= 2 * YEAR_DAYS else 0
    X = _design(t, changepoints, fourier(days, order))
    p = X.shape[1]
    l1 = np.zeros(p)
    l1[2:2 + n_cp] = 1.0 / CHANGEPOINT_SCALE
    ridge = np.zeros(p)
    ridge[:2] = 1.0 / 25.0
    ridge[2 + n_cp:] = 1.0 / SEASONALITY_SCALE ** 2
    w = np.zeros(p)
    sigma = max(float(np.std(ys)), 1e-3)
    gram, xty = X.T @ X, X.T @ ys
    for _ in range(iterations):
        a = gram / sigma ** 2 + np.diag(ridge)
        b = xty / sigma ** 2
        step = 1.0 / (float(np.linalg.eigvalsh(a)[-1]) + 1e-12)
        z, w_prev, momentum = w.copy(), w.copy(), 1.0
        for _ in range(inner):
            u = z - step * (a @ z - b)
            w_new = np.sign(u) * np.maximum(np.abs(u) - step * l1, 0.0)
            next_momentum = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
            z = w_new + ((momentum - 1) / next_momentum) * (w_new - w_prev)
            converged = np.max(np.abs(w_new - w_prev)) < 1e-10
            w_prev, momentum = w_new, next_momentum
            if converged:
                break
        w = w_prev
        rss = float(np.sum((X @ w - ys) ** 2))
        new_sigma = max(float(np.sqrt((-n + np.sqrt(n * n + 16.0 * rss)) / 8.0)), 1e-6)
        if abs(new_sigma - sigma) < 1e-9 * max(sigma, 1e-9):
            sigma = new_sigma
            break
        sigma = new_sigma
    return {"status": "fitted", "n": n, "start_day": float(start), "span_days": float(span),
            "y_scale": y_scale, "k": float(w[0]), "m": float(w[1]),
            "delta": [float(v) for v in w[2:2 + n_cp]],
            "changepoints": [float(v) for v in changepoints],
            "beta": [float(v) for v in w[2 + n_cp:]], "fourier_order": order, "sigma": sigma}


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    model = {"name": pdf["name"].iloc[0], "n": int(len(pdf)), "start_day": None,
             "span_days": None, "y_scale": None, "k": None, "m": None, "delta": None,
             "changepoints": None, "beta": None, "fourier_order": None, "sigma": None}
    model.update(fit_series(_days(pdf["ds"]), pdf["y"].to_numpy(dtype=float)))
    return pd.DataFrame([model])


def trend_seasonal_fit(series: DataFrame) -> DataFrame:
    """One parameter row per product of a ``(name, ds, y)`` series."""
    return spread_by_name(series).applyInPandas(_fit_group, MODEL_SCHEMA)


def _trend(t, k, m, delta, changepoints):
    hinge = np.maximum(t[:, None] - changepoints[None, :], 0.0) if changepoints.size else np.zeros((t.size, 0))
    return k * t + m + hinge @ delta


def predict_series(model: dict, days: np.ndarray, width: float = 0.8,
                   samples: int = SAMPLES, seed: int = 0) -> dict:
    """Point forecast and interval for the given dates from one model."""
    t = (days - model["start_day"]) / model["span_days"]
    delta = np.asarray(model["delta"], dtype=float)
    cps = np.asarray(model["changepoints"], dtype=float)
    beta = np.asarray(model["beta"], dtype=float)
    seasonal = fourier(days, int(model["fourier_order"])) @ beta if beta.size else np.zeros(days.size)
    trend = _trend(t, model["k"], model["m"], delta, cps)
    yhat = trend + seasonal
    rng = np.random.default_rng(seed)
    # Future slope changes: Poisson count at the historical changepoint
    # rate, Laplace sizes with the mean absolute fitted change as scale.
    future = t > 1.0
    sims = np.tile(trend, (samples, 1))
    if future.any():
        horizon = float(t.max() - 1.0)
        rate = max(cps.size, 1)
        scale = float(np.mean(np.abs(delta))) + 1e-8 if delta.size else 1e-8
        counts = rng.poisson(rate * horizon, size=samples)
        owner = np.repeat(np.arange(samples), counts)
        where = rng.uniform(1.0, t.max(), size=owner.size)
        size = rng.laplace(0.0, scale, size=owner.size)
        np.add.at(sims, owner, np.maximum(t[None, :] - where[:, None], 0.0) * size[:, None])
    sims += seasonal + rng.normal(0.0, model["sigma"], size=sims.shape)
    lo, hi = np.quantile(sims, [(1 - width) / 2, (1 + width) / 2], axis=0)
    s = model["y_scale"]
    return {"trend": trend * s, "yhat": yhat * s,
            "yhat_lower": np.minimum(lo, yhat) * s, "yhat_upper": np.maximum(hi, yhat) * s}


def _predictor(width: float, samples: int):
    def predict_group(models: pd.DataFrame, frame: pd.DataFrame) -> pd.DataFrame:
        if models.empty or frame.empty or models["status"].iloc[0] != "fitted":
            return pd.DataFrame(columns=["name", "ds", "is_future", "trend", "yhat",
                                         "yhat_lower", "yhat_upper"])
        model = models.iloc[0].to_dict()
        frame = frame.sort_values("ds")
        seed = zlib.crc32(str(model["name"]).encode("utf-8"))
        out = predict_series(model, _days(frame["ds"]), width, samples, seed)
        return pd.DataFrame({"name": model["name"], "ds": frame["ds"].to_numpy(),
                             "is_future": frame["is_future"].to_numpy(), **out})
    return predict_group


def future_frame(series: DataFrame, periods: int = 12, anchor: str = "start") -> DataFrame:
    """History dates plus ``periods`` future month dates per product.

    ``anchor='start'`` gives the first days of the months after the latest
    history month; ``'end'`` the last days of that month and the following
    ones.
    """
    history = series.select("name", "ds", F.lit(False).alias("is_future"))
    last = series.groupBy("name").agg(F.max("ds").alias("_last"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("_h")
    if anchor == "start":
        when = F.add_months(F.trunc("_last", "month"), F.col("_h"))
    elif anchor == "end":
        when = F.last_day(F.add_months(F.col("_last"), F.col("_h") - 1))
    else:
        raise ValueError("anchor must be 'start' or 'end'")
    future = last.select("name", "_last", steps).select(
        "name", when.alias("ds"), F.lit(True).alias("is_future"))
    return history.unionByName(future)


def trend_seasonal_predict(models: DataFrame, frame: DataFrame, width: float = 0.8,
                           samples: int = SAMPLES) -> DataFrame:
    """``yhat`` with a ``width`` interval for every frame date of each product."""
    return (spread_by_name(models).cogroup(spread_by_name(frame))
            .applyInPandas(_predictor(width, samples), PREDICT_SCHEMA))


def forecast_horizon(forecast: DataFrame, as_of: str = "2025-12-31", days: int = 365,
                     from_as_of: bool = False) -> DataFrame:
    """Forecast rows dated up to ``as_of + days``; optionally from ``as_of`` on."""
    day = F.to_date(F.lit(as_of))
    kept = forecast.where(F.col("ds") <= F.date_add(day, days))
    return kept.where(F.col("ds") >= day) if from_as_of else kept


def forecast_table(forecast: DataFrame, start: str = "2026-01-01", end: str = "2026-12-31") -> DataFrame:
    """Month and forecast demand per product within ``[start, end]``."""
    return (forecast.where(F.col("ds").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
            .select("name", F.col("ds").alias("month"), F.col("yhat").alias("forecast_demand")))


FUTURE_FRAME_SQL = """
WITH m AS (SELECT name, CAST(date_trunc('month', expiry_date) AS DATE) AS month
           FROM (SELECT * FROM medicine_orders QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at) = 1) o
           WHERE name IS NOT NULL GROUP BY ALL),
cal AS (SELECT DISTINCT month FROM m), p AS (SELECT DISTINCT name FROM m),
last AS (SELECT max(month) AS last FROM cal)
SELECT p.name, cal.month AS ds, false AS is_future FROM p CROSS JOIN cal
UNION ALL
SELECT p.name, CAST(last + to_months(CAST(h AS INTEGER)) AS DATE), true FROM p, last, range(1, 13) t(h)
"""


def backtest(series: DataFrame, holdout: int = 12) -> DataFrame:
    """Score the model on each product's last ``holdout`` series dates.

    Fitted on the earlier dates only, the model predicts the held-out ones;
    the benchmark is the value 12 dates earlier (seasonal naive on a monthly
    series).  ``skill`` is 1 - mae / naive_mae; ``coverage`` the share of
    held-out values inside the predicted interval.
    """
    recent = Window.partitionBy("name").orderBy(F.desc("ds"))
    ranked = (series.withColumn("_back", F.row_number().over(recent))
              .withColumn("_naive", F.lag("y", 12).over(Window.partitionBy("name").orderBy("ds"))))
    train = ranked.where(F.col("_back") > holdout).select("name", "ds", "y")
    test = ranked.where(F.col("_back") <= holdout)
    frame = test.select("name", "ds", F.lit(True).alias("is_future"))
    predicted = trend_seasonal_predict(trend_seasonal_fit(train), frame)
    scored = test.select("name", "ds", "y", "_naive").join(predicted, ["name", "ds"])
    inside = (F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))
    return (scored.groupBy("name")
            .agg(F.count(F.lit(1)).alias("months"),
                 F.avg(F.abs(F.col("yhat") - F.col("y"))).alias("mae"),
                 F.avg(F.abs(F.col("_naive") - F.col("y"))).alias("naive_mae"),
                 F.avg(F.when(inside, 1.0).otherwise(0.0)).alias("coverage"))
            .withColumn("skill", F.when(F.col("naive_mae") > 0, 1 - F.col("mae") / F.col("naive_mae"))))
