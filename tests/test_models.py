"""Properties of the forecasters and the shelf-life pipeline."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxchain.operators import holt_winters as hw
from rxchain.operators import trend_seasonal as ts
from rxchain.plans import forecast as forecast_jobs


def brute_force_holt_winters(y, a, b, g, steps=12, m=12):
    level = sum(y[:m]) / m
    trend = (sum(y[m:2 * m]) / m - level) / m
    season = {i - m: y[i - 1] - level for i in range(1, m + 1)}
    for t in range(1, len(y) + 1):
        prev_level, prev_trend = level, trend
        level = a * (y[t - 1] - season[t - m]) + (1 - a) * (prev_level + prev_trend)
        trend = b * (level - prev_level) + (1 - b) * prev_trend
        season[t] = g * (y[t - 1] - prev_level - prev_trend) + (1 - g) * season[t - m]
    n = len(y)
    return [level + h * trend + season[n + h - m] for h in range(1, steps + 1)]


def monthly_frame(spark, values, name="Feverol 500", start=dt.date(2021, 1, 1)):
    months = [dt.date(start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1, 1)
              for i in range(len(values))]
    return spark.createDataFrame([(name, d, float(v)) for d, v in zip(months, values)],
                                 "name string, ds date, y double")


def test_fixed_weights_match_the_recursion(spark):
    rng = np.random.default_rng(3)
    y = list(200 + 3 * np.arange(40) + 25 * np.sin(np.arange(40) * np.pi / 6) + rng.normal(0, 2, 40))
    models = hw.holt_winters_fit(monthly_frame(spark, y), (0.5, 0.1, 0.1))
    got = [r["yhat"] for r in hw.holt_winters_forecast(models).orderBy("step").collect()]
    assert got == pytest.approx(brute_force_holt_winters(y, 0.5, 0.1, 0.1), rel=1e-12)
    first = hw.holt_winters_forecast(models).where(F.col("step") == 1).collect()[0]
    assert first["ds"] == dt.date(2024, 5, 31)


def test_fitted_weights_forecast_a_seasonal_series(spark):
    t = np.arange(60)
    y = 1000 + 5 * t + 100 * np.sin(2 * np.pi * t / 12)
    models = hw.holt_winters_fit(monthly_frame(spark, list(y))).collect()
    assert models[0]["status"] == "fitted"
    fc = [r["yhat"] for r in hw.holt_winters_forecast(spark.createDataFrame(models)).orderBy("step").collect()]
    future = 1000 + 5 * np.arange(60, 72) + 100 * np.sin(2 * np.pi * np.arange(60, 72) / 12)
    assert np.max(np.abs(np.array(fc) - future)) < 0.02 * future.mean()


def test_short_series_are_flagged(spark):
    models = hw.holt_winters_fit(monthly_frame(spark, [1.0] * 20)).collect()
    assert models[0]["status"] == "too_short"
    assert hw.holt_winters_forecast(spark.createDataFrame(models, hw.MODEL_SCHEMA)).count() == 0


def test_trend_seasonal_recovers_and_brackets(spark):
    t = np.arange(72)
    y = 500 + 4 * t + 80 * np.sin(2 * np.pi * t / 12)
    series = monthly_frame(spark, list(y)).unionByName(monthly_frame(spark, list(y + 50), name="Amoxidrin"))
    models = ts.trend_seasonal_fit(series)
    frame = ts.future_frame(series)
    predicted = ts.trend_seasonal_predict(models, frame).collect()
    assert len(predicted) == 2 * (72 + 12)
    history = sorted((r["ds"], r["yhat"]) for r in predicted if r["name"] == "Feverol 500" and not r["is_future"])
    assert np.max(np.abs(np.array([v for _, v in history]) - y)) < 0.01 * y.max()
    assert all(r["yhat_lower"] <= r["yhat"] <= r["yhat_upper"] for r in predicted)
    future = [r["ds"] for r in predicted if r["is_future"] and r["name"] == "Feverol 500"]
    assert min(future) == dt.date(2027, 1, 1) and max(future) == dt.date(2027, 12, 1)


def test_future_frame_month_ends(spark):
    series = monthly_frame(spark, [1.0] * 3)
    ends = sorted(r["ds"] for r in ts.future_frame(series, anchor="end").where("is_future").collect())
    assert ends[0] == dt.date(2021, 3, 31) and ends[-1] == dt.date(2022, 2, 28)


def test_backtest_against_direct_computation(spark):
    t = np.arange(48)
    y = 300 + 2 * t + 40 * np.sin(2 * np.pi * t / 12) + np.random.default_rng(5).normal(0, 3, 48)
    got = hw.backtest(monthly_frame(spark, list(y))).collect()[0]
    model = hw.fit_series(y[:36])
    forecast = np.array([model["level"] + h * model["trend"] + model["season"][h - 1] for h in range(1, 13)])
    assert got["months"] == 12
    assert got["mae"] == pytest.approx(np.mean(np.abs(forecast - y[36:])))
    assert got["naive_mae"] == pytest.approx(np.mean(np.abs(y[24:36] - y[36:])))
    assert got["skill"] == pytest.approx(1 - got["mae"] / got["naive_mae"])


def test_trend_seasonal_backtest_on_a_planted_series(spark):
    t = np.arange(60)
    y = 400 + 3 * t + 60 * np.sin(2 * np.pi * t / 12)
    got = ts.backtest(monthly_frame(spark, list(y))).collect()[0]
    assert got["months"] == 12
    naive = np.mean(np.abs(y[36:48] - y[48:]))
    assert got["naive_mae"] == pytest.approx(naive)
    assert got["mae"] < 0.05 * y.mean() and got["skill"] > 0.5


def test_forecast_horizon_and_table(spark):
    days = [dt.date(2025, 12, 1), dt.date(2025, 12, 31), dt.date(2026, 1, 1), dt.date(2026, 12, 31), dt.date(2027, 1, 1)]
    forecast = spark.createDataFrame([("Feverol 500", d, float(i)) for i, d in enumerate(days)],
                                     "name string, ds date, yhat double")
    assert sorted(r["ds"] for r in ts.forecast_horizon(forecast, "2025-12-31").collect()) == days[:4]
    assert sorted(r["ds"] for r in ts.forecast_horizon(forecast, "2025-12-31", from_as_of=True).collect()) == days[1:4]
    assert sorted(map(tuple, ts.forecast_table(forecast).collect())) == [
        ("Feverol 500", days[2], 2.0), ("Feverol 500", days[3], 3.0)]


def test_stored_series_models_equal_the_fit(spark, data_dir, tmp_path):
    root = data_dir + "/sf0.001"
    stored = forecast_jobs.series_model_store(spark, root, str(tmp_path / "models"))
    fitted = forecast_jobs.holt_winters_fit(spark, root)
    assert stored.columns == fitted.columns
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, fitted.collect()))
