"""Jobs without a SQL form: laws between their outputs and the tables."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from rxchain.operators import demand
from rxchain.plans import demand as demand_jobs
from rxchain.plans import forecast as forecast_jobs
from rxchain.sources.tables import read_orders


def test_demand_matrix_keeps_the_totals(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    matrix = demand_jobs.demand_matrix(spark, root)
    monthly = demand.monthly_expiring(read_orders(spark, root))
    matrix.write.parquet(str(tmp_path / "matrix"))
    matrix = spark.read.parquet(str(tmp_path / "matrix"))
    total = sum(sum(v for v in row[1:]) for row in matrix.collect())
    assert total == monthly.agg(F.sum("qty")).collect()[0][0]
    assert matrix.count() == monthly.select("month").distinct().count()


def test_demand_matrix_tells_names_apart_that_differ_in_case(spark, tmp_path):
    monthly = spark.createDataFrame([("2024-01-01", "abc", 1), ("2024-01-01", "ABC", 2), ("2024-02-01", "abc_2", 4),
                                     ("2024-02-01", "Abc", 8)], "month string, name string, qty long")
    path = str(tmp_path / "matrix")
    demand.demand_matrix(monthly).write.parquet(path)
    rows = [r.asDict() for r in spark.read.parquet(path).orderBy("month").collect()]
    assert rows == [{"month": "2024-01-01", "ABC": 2, "Abc_3": 0, "abc_4": 1, "abc_2": 0},
                    {"month": "2024-02-01", "ABC": 0, "Abc_3": 8, "abc_4": 0, "abc_2": 4}]


def test_spike_job_outputs(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    bundle = forecast_jobs.spike_forecast_job(spark, root, out=str(tmp_path / "spike"))
    kinds = {r["kind"]: r["count"] for r in bundle.groupBy("kind").count().collect()}
    models = spark.read.parquet(str(tmp_path / "spike" / "models"))
    fitted = models.where(F.col("status") == "fitted").count()
    assert kinds.get("forecast", 0) == 12 * fitted
    assert kinds.get("spike", 0) == demand_jobs.demand_spikes(spark, root).count()
    manifest = spark.read.parquet(str(tmp_path / "spike" / "manifest"))
    assert manifest.count() == fitted
    for path in {p for row in manifest.select("model_table", "series_table").collect() for p in row}:
        assert spark.read.parquet(path).count() > 0


def test_expiry_job_horizon_and_intervals(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    forecast = forecast_jobs.expiry_forecast_job(spark, root, out=str(tmp_path / "expiry"))
    rows = forecast.collect()
    future = Counter(r["name"] for r in rows if r["is_future"])
    assert future and set(future.values()) == {12} and set(future) == {r["name"] for r in rows}
    assert all(r["yhat_lower"] <= r["yhat"] <= r["yhat_upper"] for r in rows)
    models = spark.read.parquet(str(tmp_path / "expiry" / "models"))
    assert models.select("name").distinct().count() == models.count()
