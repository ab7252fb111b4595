"""Per-product forecasting jobs.

Holt-Winters runs on monthly ordered quantity (the spike job); the
changepoint trend-seasonal model runs on monthly quantity by expiry month
(the expiry job).  Model tables hold one parameter row per product and are
written as Parquet, so scoring later needs no refit.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxchain.operators import city_forecast, demand, holt_winters as hw, trend_seasonal as ts
from rxchain.session import job_path
from rxchain.sources.tables import read_orders
from rxchain.sources.writers import write_table

AS_OF = "2025-12-31"


def _expiry_series(spark: SparkSession, root: str) -> DataFrame:
    return demand.dense_series(demand.monthly_expiring(read_orders(spark, root)))


def holt_winters_fit(spark: SparkSession, root: str) -> DataFrame:
    """Holt-Winters model per eligible product, weights chosen from the data."""
    return hw.holt_winters_fit(hw.monthly_series(read_orders(spark, root)))


def holt_winters_forecast(spark: SparkSession, root: str, steps: int = 12) -> DataFrame:
    """Twelve monthly point forecasts per product from its fitted model."""
    return hw.holt_winters_forecast(holt_winters_fit(spark, root), steps)


def holt_winters_fixed_forecast(spark: SparkSession, root: str, alpha: float = 0.5,
                                beta: float = 0.1, gamma: float = 0.1,
                                steps: int = 12) -> DataFrame:
    """Forecasts with caller-given smoothing weights."""
    models = hw.holt_winters_fit(hw.monthly_series(read_orders(spark, root)), (alpha, beta, gamma))
    return hw.holt_winters_forecast(models, steps)


def forecast_backtest(spark: SparkSession, root: str, holdout: int = 12) -> DataFrame:
    """Holt-Winters error on each product's last ``holdout`` months against a
    seasonal-naive forecast."""
    return hw.backtest(hw.monthly_series(read_orders(spark, root)), holdout)


def series_model_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the Holt-Winters model table (one row per product) and return it."""
    path = out or job_path(spark, "holt_winters_models", root)
    write_table(holt_winters_fit(spark, root), path)
    return spark.read.parquet(path)


def _bundle(orders: DataFrame, models: DataFrame, series: DataFrame) -> DataFrame:
    history = series.select("name", F.lit("history").alias("kind"), "ds", F.col("y").alias("value"))
    forecast = hw.holt_winters_forecast(models).select(
        "name", F.lit("forecast").alias("kind"), "ds", F.col("yhat").alias("value"))
    spikes = demand.demand_spikes(orders).select(
        "name", F.lit("spike").alias("kind"), F.col("order_date").alias("ds"),
        F.col("order_qty").cast("double").alias("value"))
    return history.unionByName(forecast).unionByName(spikes)


def series_bundle(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """History, forecast and spikes of each product in one long table,
    written partitioned by ``kind``."""
    orders = read_orders(spark, root)
    series = hw.monthly_series(orders)
    bundle = _bundle(orders, hw.holt_winters_fit(series), series)
    path = out or job_path(spark, "series_bundle", root)
    write_table(bundle, path, partition_by=["kind"])
    return spark.read.parquet(path)


def spike_forecast_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Spikes, Holt-Winters fit and forecast for every eligible product.

    Writes the model table, the series bundle and the run manifest under
    ``out``; returns the bundle.  The model table is written first and read
    back, so the fit runs once for both outputs.
    """
    base = out or job_path(spark, "spike_job", root)
    orders = read_orders(spark, root)
    # The monthly series (one row per product-month) feeds the fit and the
    # bundle; keeping it avoids a second pass over the order lines.
    series = hw.monthly_series(orders).persist(StorageLevel.MEMORY_AND_DISK)
    write_table(hw.holt_winters_fit(series), base + "/models")
    models = spark.read.parquet(base + "/models")
    write_table(_bundle(orders, models, series), base + "/bundle", partition_by=["kind"])
    manifest = models.where(F.col("status") == "fitted").select(
        F.col("name").alias("medicine_name"), F.lit(base + "/models").alias("model_table"),
        F.lit(base + "/bundle").alias("series_table"))
    write_table(manifest, base + "/manifest")
    series.unpersist()
    return spark.read.parquet(base + "/bundle")


def trend_seasonal_fit(spark: SparkSession, root: str) -> DataFrame:
    """Trend-seasonal model per product on monthly quantity by expiry month."""
    return ts.trend_seasonal_fit(_expiry_series(spark, root))


def future_frame(spark: SparkSession, root: str, periods: int = 12,
                 anchor: str = "start") -> DataFrame:
    """History plus future month dates per product."""
    return ts.future_frame(_expiry_series(spark, root), periods, anchor)


def trend_seasonal_predict(spark: SparkSession, root: str, width: float = 0.8) -> DataFrame:
    """Prediction with interval for every history and future date."""
    series = _expiry_series(spark, root)
    return ts.trend_seasonal_predict(ts.trend_seasonal_fit(series), ts.future_frame(series), width)


def forecast_horizon(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Trend-seasonal forecast rows dated up to a year after ``as_of``."""
    return ts.forecast_horizon(trend_seasonal_predict(spark, root), as_of)


def forecast_table(spark: SparkSession, root: str, start: str = "2026-01-01",
                   end: str = "2026-12-31") -> DataFrame:
    """Dashboard forecast table: month and forecast demand per product."""
    return ts.forecast_table(trend_seasonal_predict(spark, root), start, end)


def trend_seasonal_backtest(spark: SparkSession, root: str, holdout: int = 12) -> DataFrame:
    """Trend-seasonal error and interval coverage on each product's last
    ``holdout`` order months against a seasonal-naive forecast: the series that
    :func:`forecast_backtest` uses, so the two models can be compared."""
    return ts.backtest(hw.monthly_series(read_orders(spark, root)), holdout)


def expiry_forecast_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit, save and forecast the trend-seasonal model for every product.

    Writes the model table and the forecast (every series month and the 12
    months after the last one) under ``out`` and returns the forecast.
    """
    base = out or job_path(spark, "expiry_job", root)
    series = _expiry_series(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    write_table(ts.trend_seasonal_fit(series), base + "/models")
    models = spark.read.parquet(base + "/models")
    write_table(ts.trend_seasonal_predict(models, ts.future_frame(series)), base + "/forecast")
    series.unpersist()
    return spark.read.parquet(base + "/forecast")


def city_forecast_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write and return each product's monthly demand per retailer city: the
    last year forecast from earlier months, and the next one.

    The monthly sums are stored first, as several steps read them.
    """
    base = out or job_path(spark, "city_forecast", root)
    orders = read_orders(spark, root)
    write_table(hw.monthly_series(orders), base + "/series")
    write_table(city_forecast.city_months(orders), base + "/cities")
    write_table(city_forecast.city_forecast(spark.read.parquet(base + "/series"), spark.read.parquet(base + "/cities")), base + "/forecast")
    return spark.read.parquet(base + "/forecast")
