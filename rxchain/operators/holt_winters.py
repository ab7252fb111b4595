"""Additive Holt-Winters forecasting for every product at once.

Each product's series is first reduced to monthly sums on a gap-free
calendar (a Spark aggregate), so a fit sees about one row per month no
matter how many order lines a product has.  Fitting is a grouped Pandas UDF:
NumPy runs the smoothing recursion for a whole grid of smoothing weights at
once and keeps the weights with the lowest one-step squared error.  Forecasts
are then plain column arithmetic on the one-row-per-product model table.

Model (period ``m``)::

    level[t]  = a (y[t] - season[t-m]) + (1 - a)(level[t-1] + trend[t-1])
    trend[t]  = b (level[t] - level[t-1]) + (1 - b) trend[t-1]
    season[t] = g (y[t] - level[t-1] - trend[t-1]) + (1 - g) season[t-m]
    yhat[n+h] = level[n] + h trend[n] + season[n+h-m]

The start state comes from the first two cycles.  Trend is the change of
the cycle means per step.  With ``start='classic'`` (used with caller-given
weights) level is the first cycle's mean and seasons its deviations from
that mean; the fitted model uses ``start='decomposed'``, which places the
level at time 0 (half a cycle of trend before the first cycle's mean) and
measures seasons against the trend line, so trend does not leak into them.
"""

from __future__ import annotations

import sys
import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxchain.functions.columns import month_start, sum_or_zero
from rxchain.operators.cleaning import distinct_orders
from rxchain.operators.demand import eligible_series
from rxchain.operators.dimensions import spread_by_name

# Grouped UDFs of this module travel with their code, so executors do not
# need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PERIOD = 12

MODEL_SCHEMA = (
    "name string, status string, n int, first_month date, last_month date, "
    "alpha double, beta double, gamma double, level double, trend double, "
    "season array<double>, sse double")


def monthly_series(df: DataFrame, min_rows: int = 12) -> DataFrame:
    """``(name, ds, y)``: each eligible product's monthly ordered quantity on
    every month from its first to its last dated month, 0 where absent."""
    lines = distinct_orders(
        df.where(F.col("name").isNotNull() & F.col("order_date").isNotNull())
        .select("row_id", "name", "order_date", "order_qty"))
    monthly = (lines.groupBy("name", month_start(F.col("order_date")).alias("ds"))
               .agg(sum_or_zero(F.col("order_qty")).alias("qty")))
    products = monthly.join(eligible_series(df, min_rows).select("name"), "name", "left_semi")
    calendar = (products.groupBy("name")
                .agg(F.sequence(F.min("ds"), F.max("ds"), F.expr("interval 1 month")).alias("months"))
                .select("name", F.explode("months").alias("ds")))
    return (calendar.join(products, ["name", "ds"], "left")
            .select("name", "ds", F.coalesce(F.col("qty"), F.lit(0)).cast("double").alias("y")))


def start_state(y: np.ndarray, m: int = PERIOD, start: str = "classic"):
    """Level, trend and the m start seasons (for times 1-m .. 0)."""
    mean1 = y[:m].mean()
    trend = (y[m:2 * m].mean() - mean1) / m
    if start == "classic":
        return mean1, trend, y[:m] - mean1
    if start == "decomposed":
        level = mean1 - trend * (m + 1) / 2
        return level, trend, y[:m] - (level + trend * np.arange(1, m + 1))
    raise ValueError("start must be 'classic' or 'decomposed'")


def smooth(y: np.ndarray, alpha: np.ndarray, beta: np.ndarray, gamma: np.ndarray,
           m: int = PERIOD, start: str = "classic"):
    """Run the recursion for parameter vectors of equal length.

    Returns final level, trend, the seasons for steps 1..m ahead and the
    one-step squared error, each with one entry per parameter set.
    """
    level0, trend0, season0 = start_state(y, m, start)
    level = np.full(alpha.shape, level0)
    trend = np.full(alpha.shape, trend0)
    # Position k holds the latest season of time k (mod m); the start seasons
    # belong to times 1-m .. 0, i.e. positions of the first cycle.
    season = np.tile(np.roll(season0, 1), (alpha.size, 1))
    sse = np.zeros(alpha.shape)
    for t in range(1, y.size + 1):
        pos = t % m
        prev_season = season[:, pos]
        yt = y[t - 1]
        sse += (yt - (level + trend + prev_season)) ** 2
        new_level = alpha * (yt - prev_season) + (1 - alpha) * (level + trend)
        new_trend = beta * (new_level - level) + (1 - beta) * trend
        season[:, pos] = gamma * (yt - level - trend) + (1 - gamma) * prev_season
        level, trend = new_level, new_trend
    n = y.size
    ahead = season[:, [(n + h) % m for h in range(1, m + 1)]]
    return level, trend, ahead, sse


def _grid(values_a, values_b, values_g):
    a, b, g = np.meshgrid(values_a, values_b, values_g, indexing="ij")
    return a.ravel(), b.ravel(), g.ravel()


def fit_series(y: np.ndarray, params: tuple[float, float, float] | None = None,
               m: int = PERIOD) -> dict:
    """Fit one series; ``params`` fixes (alpha, beta, gamma) instead of searching.

    The search is a coarse grid on 0.05..0.95 refined by a 0.01 grid around
    the best point; it is deterministic.  Given weights use the classic start
    state, searched weights the decomposed one.
    """
    if y.size < 2 * m:
        return {"status": "too_short"}
    if params is not None:
        start = "classic"
        a, b, g = (np.array([v]) for v in params)
    else:
        start = "decomposed"
        coarse = np.linspace(0.05, 0.95, 10)
        a, b, g = _grid(coarse, coarse, coarse)
        best = int(np.argmin(smooth(y, a, b, g, m, start)[3]))
        fine = [np.clip(np.round(np.arange(-0.05, 0.0501, 0.01) + v, 4), 0.01, 0.99)
                for v in (a[best], b[best], g[best])]
        a, b, g = _grid(*[np.unique(f) for f in fine])
    level, trend, ahead, sse = smooth(y, a, b, g, m, start)
    i = int(np.argmin(sse))
    return {"status": "fitted", "alpha": float(a[i]), "beta": float(b[i]), "gamma": float(g[i]),
            "level": float(level[i]), "trend": float(trend[i]),
            "season": [float(v) for v in ahead[i]], "sse": float(sse[i])}


def _fitter(params):
    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        model = fit_series(pdf["y"].to_numpy(dtype=float), params)
        row = {"name": pdf["name"].iloc[0], "n": int(len(pdf)),
               "first_month": pdf["ds"].iloc[0], "last_month": pdf["ds"].iloc[-1],
               "alpha": None, "beta": None, "gamma": None, "level": None, "trend": None,
               "season": None, "sse": None}
        row.update(model)
        return pd.DataFrame([row])
    return fit_group


def holt_winters_fit(series: DataFrame,
                     params: tuple[float, float, float] | None = None) -> DataFrame:
    """One model row per product of a ``(name, ds, y)`` monthly series.

    Products shorter than two periods get ``status='too_short'`` and no
    parameters instead of failing the job.
    """
    return spread_by_name(series).applyInPandas(_fitter(params), MODEL_SCHEMA)


def holt_winters_forecast(models: DataFrame, steps: int = 12) -> DataFrame:
    """``(name, step, ds, yhat)`` for fitted models; ``ds`` is the month end
    ``step`` months after the last series month.  Not clipped at zero."""
    h = F.col("step")
    season = F.element_at(F.col("season"), ((h - 1) % PERIOD + 1).cast("int"))
    return (models.where(F.col("status") == "fitted")
            .select("name", "last_month", "level", "trend", "season",
                    F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
            .select("name", "step",
                    F.last_day(F.add_months(F.col("last_month"), h)).alias("ds"),
                    (F.col("level") + h * F.col("trend") + season).alias("yhat")))


def backtest(series: DataFrame, holdout: int = PERIOD) -> DataFrame:
    """Score Holt-Winters on each product's last ``holdout`` months.

    The model is fitted on the earlier months only and forecasts the held-out
    ones; a seasonal-naive forecast (the same month a year earlier) is the
    benchmark.  ``skill`` is 1 - mae / naive_mae: above 0 the model beats
    repeating last year.  Products whose training part is shorter than two
    periods are left out.
    """
    recent = Window.partitionBy("name").orderBy(F.desc("ds"))
    ranked = (series.withColumn("_back", F.row_number().over(recent))
              .withColumn("_naive", F.lag("y", PERIOD).over(Window.partitionBy("name").orderBy("ds"))))
    train = ranked.where(F.col("_back") > holdout).select("name", "ds", "y")
    test = ranked.where(F.col("_back") <= holdout).select(
        "name", F.last_day("ds").alias("ds"), "y", "_naive")
    forecast = holt_winters_forecast(holt_winters_fit(train), holdout)
    scored = test.join(forecast, ["name", "ds"])
    error = F.abs(F.col("yhat") - F.col("y"))
    naive_error = F.abs(F.col("_naive") - F.col("y"))
    return (scored.groupBy("name")
            .agg(F.count(F.lit(1)).alias("months"), F.avg(error).alias("mae"),
                 F.avg(naive_error).alias("naive_mae"),
                 F.avg(F.col("yhat") - F.col("y")).alias("bias"))
            .withColumn("skill", F.when(F.col("naive_mae") > 0, 1 - F.col("mae") / F.col("naive_mae"))))
