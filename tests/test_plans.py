"""Physical plan properties: broadcast lookups, pushdown, no Python outside
the model fits, hash (not sort) de-duplication."""

from __future__ import annotations

import os

from rxchain.plans import demand, inventory, network


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_are_broadcast_and_python_free(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for df in (network.heat_grid(spark, root), inventory.catalog_attach(spark, root),
               inventory.seasonal_quantity(spark, root), demand.demand_spikes(spark, root)):
        plan = plan_of(df)
        assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
        assert "SortMergeJoin" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_cutoff_reaches_the_scan_and_dedup_hashes(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = plan_of(demand.historical_demand_job(spark, root, "2024-06-30"))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "order_date" in scan and "2024-06-30" in scan
    assert "description" not in scan
    assert "SortAggregate" not in plan
