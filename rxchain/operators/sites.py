"""Which few cities would serve all retailers with the least transport.

Spark sums the orders of each retailer city, which leaves one row per city.  The
best choice of sites is then found exactly: tasks share out the choices by their
first site and skip those that cannot beat the best one known.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxchain.operators.cleaning import distinct_orders
from rxchain.operators.geo import geocode

EARTH_KM = 6371.0


def great_circle_km(lat, lon, to_lat, to_lon, f=F):
    """Distance between places in degrees; ``f`` computes, Spark's functions or NumPy."""
    half = lambda a, b: f.sin((f.radians(b) - f.radians(a)) / 2)
    h = half(lat, to_lat) ** 2 + f.cos(f.radians(lat)) * f.cos(f.radians(to_lat)) * half(lon, to_lon) ** 2
    # Rounding may lift opposite places just above 1.
    return 2 * EARTH_KM * f.asin(f.sqrt(h * (1 - 1e-16)))


def best_choice(km: np.ndarray, weights: np.ndarray, sites: int, first: int, known: float) -> tuple[float, list[int]]:
    """The cheapest ``sites`` rows of ``km`` whose smallest number is ``first``,
    if they cost less than ``known``.

    ``km`` has a row for each possible site and a column for each retailer city.
    """
    # Distances if all sites from a number on were open: no choice gets below.
    open_ = np.minimum.accumulate(km[::-1])[::-1]
    best = known, []

    def extend(chosen, nearest):
        nonlocal best
        left, start = sites - len(chosen), chosen[-1] + 1
        if left == 0:
            best = min(best, (float(nearest @ weights), chosen), key=lambda x: x[0])
        elif left == 1 and start < len(km):
            costs = np.minimum(nearest, km[start:]) @ weights
            last = int(costs.argmin())
            best = min(best, (float(costs[last]), [*chosen, start + last]), key=lambda x: x[0])
        else:
            for site in range(start, len(km) - left + 1):
                if np.minimum(nearest, open_[site]) @ weights >= best[0]:
                    break
                extend([*chosen, site], np.minimum(nearest, km[site]))

    extend([first], km[first])
    return best


def greedy_choice(km: np.ndarray, weights: np.ndarray, sites: int) -> tuple[float, list[int]]:
    """A good choice: the best next site each time."""
    chosen, nearest = [], np.full(km.shape[1], np.inf)
    for _ in range(sites):
        costs = np.minimum(nearest, km) @ weights
        costs[chosen] = np.inf
        chosen.append(int(costs.argmin()))
        nearest = np.minimum(nearest, km[chosen[-1]])
    return float(nearest @ weights), chosen


def distributor_sites(orders: DataFrame, coords: DataFrame, sites: int = 5) -> DataFrame:
    """Per retailer city: its quantity, the nearest chosen site, the distance to
    it and the mean distance to the distributors that serve it now.

    Lines count if both cities have coordinates and the quantity is above 0.
    With fewer cities than ``sites``, all are chosen.
    """
    spark = orders.sparkSession
    lines = distinct_orders(orders.where(F.col("order_qty") > 0).select("row_id", "retailer_location", "distributor_location", "order_qty"))
    routes = lines.groupBy("retailer_location", "distributor_location").agg(F.sum("order_qty").alias("qty"))
    located = geocode(routes, coords).dropna()
    now = great_circle_km(F.col("retailer_latitude"), F.col("retailer_longitude"), F.col("distributor_latitude"), F.col("distributor_longitude"))
    retailers = located.groupBy("retailer_location", "retailer_latitude", "retailer_longitude").agg(
        F.sum("qty").alias("qty"), (F.sum(F.col("qty") * now) / F.sum("qty")).alias("km_now")).persist()
    # One row per city of the coordinate table at most.
    demand, places = retailers.toPandas(), coords.dropna().orderBy("location").toPandas()
    sites = min(sites, len(places))
    chosen = list(range(len(places)))
    if len(demand) and sites < len(places):
        km = great_circle_km(places.latitude.to_numpy()[:, None], places.longitude.to_numpy()[:, None],
                             demand.retailer_latitude.to_numpy(), demand.retailer_longitude.to_numpy(), np)
        weights = demand.qty.to_numpy().astype(float)
        known, chosen = greedy_choice(km, weights, sites)

        def search(batches):
            for batch in batches:
                found = [best_choice(km, weights, sites, first, known) for first in batch["id"]]
                yield pd.DataFrame({"cost": [cost for cost, _ in found], "chosen": [choice for _, choice in found]})

        first_sites = len(places) - sites + 1
        better = spark.range(0, first_sites, 1, first_sites).mapInPandas(search, "cost double, chosen array<long>").where(
            F.size("chosen") > 0).orderBy("cost").head(1)
        chosen = better[0].chosen if better else chosen
    nearest = F.array_min(F.array(*[F.struct(great_circle_km(
        F.col("retailer_latitude"), F.col("retailer_longitude"), F.lit(float(p.latitude)), F.lit(float(p.longitude))).alias("km"),
        F.lit(p.location).alias("site")) for p in places.iloc[chosen].itertuples()])) if len(places) else F.lit(None).cast("struct<km: double, site: string>")
    plan = spark.createDataFrame(demand, retailers.schema).withColumn("_nearest", nearest)
    retailers.unpersist()
    return plan.select("retailer_location", "qty", "_nearest.site", "_nearest.km", "km_now")
