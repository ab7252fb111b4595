"""Stage history, stock, revisions, recalls and sites on hand-made order lines."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from rxchain.operators import city_forecast as cf
from rxchain.operators import holt_winters as hw
from rxchain.operators import logistics, revisions, seasonality, sites, spelling, stages, stock
from rxchain.plans import forecast as forecast_jobs
from rxchain.plans import inventory
from rxchain.sources.csv_files import read_orders_csv, write_orders_csv
from rxchain.sources.feed import parse_feed

from builders import feed_lines, orders

D = dt.date


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2025, 1, day, hour, tzinfo=dt.timezone.utc)


def plain(moment: dt.datetime | None):
    return moment and moment.replace(tzinfo=None)


def history(spark):
    table = orders(spark, {"row_id": 1, "current_stage": "Man", "loaded_at": at(2)}, {"row_id": 1, "current_stage": "Man", "loaded_at": at(2)},
                   {"row_id": 2, "current_stage": "lost", "loaded_at": at(1)}, {"row_id": 3, "current_stage": "Ret", "loaded_at": at(31)})
    feed = feed_lines(spark, {"line_id": 9, "row_id": 1, "current_stage": " dis\t", "received_at": at(2)},
                      {"line_id": 8, "row_id": 1, "current_stage": "MAN", "received_at": at(2)},
                      {"line_id": 10, "row_id": 1, "current_stage": "Dis", "received_at": at(5)},
                      {"line_id": 11, "row_id": 1, "current_stage": "Man", "received_at": at(6)},
                      {"line_id": 12, "row_id": 1, "current_stage": "Ret", "received_at": at(7), "order_qty": "junk"},
                      {"line_id": 13, "row_id": 1, "current_stage": "Dis", "received_at": at(9)},
                      {"line_id": 14, "row_id": 2, "current_stage": "RMS", "received_at": at(3)},
                      {"line_id": 15, "row_id": 4, "current_stage": None, "received_at": at(3)},
                      {"line_id": 16, "row_id": 5, "current_stage": "RMS", "received_at": at(1)},
                      {"line_id": 17, "row_id": 5, "current_stage": "Dis", "received_at": at(31)})
    return stages.stage_history(table, parse_feed(feed))


def test_stage_history(spark):
    found = sorted((r.row_id, r.step, r.stage, r.entered_at.day, r.left_at and r.left_at.day) for r in history(spark).collect())
    # Equal times: the stored row, then feed lines by id.  A line with an unreadable field doesn't count.
    assert found == [(1, 1, "Man", 2, 2), (1, 2, "Dis", 2, 6), (1, 3, "Man", 6, 9), (1, 4, "Dis", 9, None),
                     (2, 1, "RMS", 3, None), (3, 1, "Ret", 31, None), (5, 1, "RMS", 1, 31), (5, 2, "Dis", 31, None)]


def test_stage_moves_and_durations(spark):
    steps = history(spark)
    moves = {(r.from_stage, r.to_stage): (r.month, r.moves, r.lines) for r in stages.stage_transition_counts(steps).collect()}
    month = D(2025, 1, 1)
    assert moves == {("Man", "Dis"): (month, 2, 1), ("Dis", "Man"): (month, 1, 1), ("RMS", "Dis"): (month, 1, 1)}
    rows = [(1, 1, "Dis", at(1), at(3)), (2, 1, "Dis", at(1), at(6)), (3, 1, "Dis", at(7), None), (4, 1, "Ret", at(1), None)]
    steps = spark.createDataFrame(rows, "row_id long, step int, stage string, entered_at timestamp, left_at timestamp")
    until = spark.createDataFrame([(D(2025, 1, 10),)], "until date")
    found = sorted(map(tuple, stages.stage_durations(steps, until).collect()))
    assert [row[:4] for row in found] == [("Dis", 2, 3, 1), ("Dis", 5, 1, 1)]
    assert [row[4] for row in found] == pytest.approx([2 / 3, 0])


def test_order_progress_and_outages(spark):
    table = orders(spark, {"row_id": 1, "order_id": "a", "current_stage": "Ret", "order_qty": 5},
                   {"row_id": 2, "order_id": "a", "current_stage": "Dis", "order_qty": None, "distributor_location": "X", "retailer_location": "X"},
                   {"row_id": 2, "order_id": "a", "current_stage": "Dis", "order_qty": None, "distributor_location": "X", "retailer_location": "X"},
                   {"row_id": 3, "order_id": "b", "current_stage": "Ret", "order_qty": 7},
                   {"row_id": 4, "order_id": "c", "current_stage": "odd", "order_qty": 3},
                   {"row_id": 5, "order_id": "d", "current_stage": "RMS", "order_qty": 4, "name": None, "rms_location": None, "retailer_location": "X"})
    found = {r.order_id: tuple(r)[1:] for r in stages.order_progress(table).collect()}
    assert found == {"a": (2, 1, 5, 0, "Dis", False), "b": (1, 1, 7, 0, "Ret", True), "c": (1, 0, 3, 3, None, False), "d": (1, 0, 4, 4, "RMS", False)}
    needed = {r.location: tuple(r)[1:] for r in stages.outage_impact(table).collect()}
    assert needed == {"X": (2, 4, 1, 1), "Corvanth": (1, 4, 0, 1), "Dunmarrow": (1, 4, 0, 1)}


def stocked(stock_qty: int, days: int, **more) -> dict:
    return {"current_stage": "Dis", "distributor_stock": stock_qty, "order_qty": 0, "sales_qty": None,
            "expiry_date": D(2025, 12, 31) + dt.timedelta(days), **more}


def test_expiry_waste_example(spark):
    table = orders(spark, {"sales_qty": 365, "sale_date": D(2025, 1, 1)}, {"sales_qty": 9, "sale_date": D(2024, 12, 31)},
                   stocked(100, 50), stocked(60, 120), stocked(40, 120), stocked(7, -3, distributor_location=None))
    found = sorted((r.expiry_date, r.stock, r.year_sales, r.waste) for r in stock.expiry_waste(table).collect())
    assert found == [(D(2025, 12, 28), 7, 0, 7), (D(2026, 2, 19), 100, 365, 50), (D(2026, 4, 30), 100, 365, 30)]


def test_expiry_waste_equals_a_loop(spark):
    rng = random.Random(3)
    rows, expected = [], {}
    for city in map(str, range(25)):
        sales = rng.choice([0, 40, 365, 3000])
        rows.append({"distributor_location": city, "sales_qty": sales, "sale_date": D(2025, 6, 1)})
        sold = 0
        lots = {rng.randint(-30, 400): rng.randint(1, 300) for _ in range(rng.randint(1, 12))}
        for days, units in sorted(lots.items()):
            rows.append(stocked(units, days, distributor_location=city))
            taken = min(units, max(0, sales * max(days, 0) // 365 - sold))
            sold += taken
            expected[city, days] = units - taken
    found = {(r.distributor_location, (r.expiry_date - D(2025, 12, 31)).days): r.waste for r in stock.expiry_waste(orders(spark, *rows)).collect()}
    assert found == expected


@pytest.mark.parametrize("sections", [1, 7, 1024])
def test_stock_allocation_equals_a_loop(spark, monkeypatch, sections):
    monkeypatch.setattr(stock, "SECTIONS", sections)
    rng = random.Random(sections)
    rows, expected = [stocked(100, 10, distributor_location="A"), stocked(50, 20, distributor_location="A")], set()
    rows += [{"current_stage": "RMS", "order_qty": q, "distributor_location": "A", "order_date": D(2025, 1, q)} for q in (12, 6)]
    rows += [{"current_stage": "Man", "order_qty": 9, "distributor_location": None}, stocked(500, 40, distributor_location=None)]
    for city in "BCDEF":
        rows += [stocked(rng.randint(1, 90), rng.randint(-5, 60), distributor_location=city) for _ in range(rng.randint(0, 9))]
        rows += [{"current_stage": rng.choice(["RMS", "Man"]), "order_qty": rng.randint(0, 60), "distributor_location": city,
                  "order_date": rng.choice([None, D(2025, 1, 1), D(2025, 1, 2)])} for _ in range(12)]
    for city in [None, *"ABCDEF"]:
        numbered = [(i, r) for i, r in enumerate(rows, 1) if r["distributor_location"] == city]
        lots = {}
        for _, r in numbered:
            if r["current_stage"] == "Dis" and r["expiry_date"] > D(2025, 12, 31) and city:
                lots[r["expiry_date"]] = lots.get(r["expiry_date"], 0) + r["distributor_stock"]
        for i, r in sorted((x for x in numbered if x[1]["current_stage"] != "Dis"), key=lambda x: (x[1].get("order_date", D(2024, 1, 10)) or D(9999, 1, 1), x[0])):
            wanted = r["order_qty"]
            for day in sorted(lots):
                taken = min(wanted, lots[day])
                lots[day], wanted = lots[day] - taken, wanted - taken
                expected |= {(i, day, taken)} if taken else set()
            expected |= {(i, None, wanted)} if wanted else set()
    found = [(r.row_id, r.expiry_date, r.units) for r in stock.stock_allocation(orders(spark, *rows)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_revisions_of_a_month(spark):
    table = orders(spark, {"order_qty": 30}, {"order_qty": None, "loaded_at": at(20)}, {"order_qty": 10, "loaded_at": dt.datetime(2025, 3, 31, 23, tzinfo=dt.timezone.utc)},
                   {"name": None}, {"order_date": None}, {"name": "none", "order_qty": None})
    found = sorted((r.name, r.known_month, r.added_qty, r.known_qty, r.known_share) for r in revisions.demand_revisions(table).collect())
    assert found == [("Feverol 500", D(2025, 1, 1), 30, 30, 0.75), ("Feverol 500", D(2025, 3, 1), 10, 40, 1.0), ("none", D(2025, 1, 1), 0, 0, None)]


def test_audit_trail_leads_to_the_last_version(spark):
    table = orders(spark, {"row_id": 1, "loaded_at": at(2), "stock_status": None}, {"row_id": 1, "loaded_at": at(2), "stock_status": None})
    feed = feed_lines(spark, {"line_id": 5, "row_id": 1, "received_at": at(2), "order_qty": " 900.0", "stock_status": "Optimal", "days_to_expiry": "-4"},
                      {"line_id": 6, "row_id": 1, "received_at": at(3), "order_qty": "bad"},
                      {"line_id": 7, "row_id": 1, "received_at": at(4), "order_qty": "900", "name": "feverol 500", "order_date": "", "days_to_expiry": "-4"},
                      {"line_id": 3, "row_id": 2, "received_at": at(1)})
    found = {(r.line_id, r.field): (r.old_value, r.new_value) for r in revisions.order_audit_trail(table, parse_feed(feed)).collect()}
    assert found == {(5, "order_qty"): ("1000", "900"), (5, "stock_status"): (None, "Optimal"), (5, "days_to_expiry"): ("100", "-4"),
                     (7, "stock_status"): ("Optimal", None), (7, "name"): ("Feverol 500", "feverol 500"), (7, "order_date"): ("2024-01-10", None)}


def test_recalls_go_one_step_further(spark):
    table = orders(spark, {"batch_number": "bad", "name": "x"}, {"batch_number": None, "name": "x"}, {"batch_number": "other", "name": "x", "expiry_date": D(2030, 1, 1)},
                   {"batch_number": "bad", "name": None}, {"batch_number": "next", "name": None}, {"batch_number": "next", "name": "x"},
                   {"batch_number": "next", "name": "y"}, {"row_id": 1, "batch_number": "bad", "name": "x"})
    found = sorted((r.row_id, r.listed) for r in logistics.batch_recall_trace(table, ["bad", "bad", "unknown"]).collect())
    assert found == [(1, True), (2, False), (4, True), (6, False)]


def test_cleansing_twice_changes_nothing(spark, tmp_path):
    catalog = spark.createDataFrame([(0, "Éol (SR)", ""), (1, "ABC", ""), (2, "Abc", "")], "position int, name string, description string")
    coords = spark.createDataFrame([("Oak", 1.0, 1.0), ("OAK", 1.0, 1.0)], "location string, latitude double, longitude double")
    table = orders(spark, {"name": " éOL (sr)\t"}, {"name": "Abc"}, {"name": "abc"}, {"name": "  ", "medicine_id": "M-1002"}, {"name": None, "medicine_id": "M-7"},
                   {"name": " New ", "retailer_location": "oak ", "rms_location": "Oak", "distributor_location": " "})
    once = spelling.cleanse_orders(table, catalog, coords)
    found = {r.row_id: r for r in once.collect()}
    assert [found[i].name for i in range(1, 7)] == ["Éol (SR)", "Abc", "ABC", "Abc", None, "New"]
    assert [found[i].corrected for i in (1, 2, 5, 6)] == [["name"], [], [], ["name", "retailer_location", "distributor_location"]]
    assert (found[6].retailer_location, found[6].rms_location, found[6].distributor_location) == ("OAK", "Oak", None)
    again = {r.row_id: r for r in spelling.cleanse_orders(once, catalog, coords).collect()}
    assert all(again[i][:-1] == found[i][:-1] and again[i].corrected == [] for i in found)


def test_seasonal_factors_of_a_steady_product(spark):
    table = orders(spark, *[{"order_date": D(2024, m, 3), "order_qty": q} for m, q in ((1, 50), (1, 150), (2, 100), (3, 150))],
                   {"name": "z", "order_qty": 0}, {"name": "z", "order_date": None})
    listed = spark.createDataFrame([("Feverol 500", 3, 1.4), ("Feverol 500", 3, 1.4)], "name string, month int, factor double")
    found = sorted(tuple(r) for r in seasonality.estimated_factors(table, listed).collect())
    assert found == [("Feverol 500", 1, 2, 100.0, 1.0, 1.0), ("Feverol 500", 2, 1, 100.0, 1.0, 1.0), ("Feverol 500", 3, 1, 150.0, 1.5, 1.4),
                     ("z", 1, 1, 0.0, None, 1.0)]


@pytest.mark.parametrize("count, cities", [(1, 9), (3, 9), (4, 9), (9, 9), (5, 3)])
def test_no_other_sites_are_better(spark, count, cities):
    rng = random.Random(count)
    places = {chr(65 + i): (rng.uniform(-60, 60), rng.uniform(-170, 170)) for i in range(cities)}
    coords = spark.createDataFrame([(c, *p) for c, p in places.items()], "location string, latitude double, longitude double")
    lines = [(rng.choice([*places, "nowhere", None]), rng.choice([*places]), rng.randint(0, 50)) for _ in range(60)]
    table = orders(spark, *[{"retailer_location": a, "distributor_location": b, "order_qty": q} for a, b, q in lines])

    def km(a, b):
        (p, q), (r, s) = ([math.radians(x) for x in places[c]] for c in (a, b))
        return 6371 * math.acos(min(1, math.sin(p) * math.sin(r) + math.cos(p) * math.cos(r) * math.cos(q - s)))

    counted = [(a, b, q) for a, b, q in lines if a in places and q > 0]
    cost = lambda chosen: sum(q * min(km(a, c) for c in chosen) for a, _, q in counted)
    best = min(map(cost, itertools.combinations(places, min(count, cities))))
    found = sites.distributor_sites(table, coords, count).collect()
    assert {r.retailer_location for r in found} == {a for a, _, _ in counted} and len({r.site for r in found}) <= count
    assert sum(r.qty * r.km for r in found) == pytest.approx(best, abs=0.1)
    assert sum(r.qty * r.km_now for r in found) == pytest.approx(sum(q * km(a, b) for a, b, q in counted), abs=0.1)


def test_sites_without_orders(spark):
    coords = spark.createDataFrame([("A", 1.0, 2.0)], "location string, latitude double, longitude double")
    assert sites.distributor_sites(orders(spark, {"retailer_location": None}), coords).count() == 0
    assert sites.distributor_sites(orders(spark), coords.limit(0)).count() == 0


def test_cities_add_up_to_their_product(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    rows = forecast_jobs.city_forecast_job(spark, root, out=str(tmp_path / "city")).toPandas()
    future = rows[rows.is_future].sort_values("ds").groupby(["name", "ds"]).yhat.sum()
    product = forecast_jobs.holt_winters_forecast(spark, root).toPandas()
    expected = {(r.name_, r.ds.replace(day=1)): r.yhat for r in product.rename(columns={"name": "name_"}).itertuples()}
    assert len(future) and all(value == pytest.approx(expected[key]) for key, value in future.items())
    assert set(rows.groupby(["name", "retailer_location"], dropna=False).size()) == {24}
    # Better than repeating the month a year before.
    months = spark.read.parquet(str(tmp_path / "city" / "cities")).toPandas()
    qty = {(r.name_, r.retailer_location, r.ds): r.qty for r in months.rename(columns={"name": "name_"}).itertuples()}
    past = rows[~rows.is_future].rename(columns={"name": "name_"})
    assert all(r.actual == qty.get((r.name_, r.retailer_location, r.ds), 0) for r in past.itertuples())
    naive = [qty.get((r.name_, r.retailer_location, r.ds.replace(year=r.ds.year - 1)), 0) for r in past.itertuples()]
    assert ((past.yhat - past.actual) ** 2).mean() < ((past.actual - naive) ** 2).mean()


def test_cities_without_recent_demand_share_equally(spark):
    months = [D(2020 + i // 12, i % 12 + 1, 1) for i in range(40)]
    series = spark.createDataFrame([("p", d, 1.0 if i < 5 else 0.0) for i, d in enumerate(months)] + [("short", months[0], 1.0)], "name string, ds date, y double")
    cities = spark.createDataFrame([("p", None, months[0], 1), ("p", "B", months[1], 4), ("short", "B", months[0], 1)], "name string, retailer_location string, ds date, qty long")
    found = cf.city_forecast(series, cities).where("is_future").toPandas()
    total = hw.holt_winters_forecast(hw.holt_winters_fit(series)).where("name = 'p'").toPandas().yhat.sum()
    assert len(found) == 24 and found.groupby("retailer_location", dropna=False).yhat.sum().tolist() == pytest.approx([total / 2] * 2)


def test_order_files_keep_odd_texts(spark, tmp_path):
    texts = ["", None, " a ", "\t", "\\", 'say "hi", ok', "a\r\nb\rc\nd", "\n", '"', "é,", "null", "#x", "\\N", '""', "'", "a\\\"b"]
    table = orders(spark, *[{"name": t, "description": texts[-i], "stock_status": t, "loaded_at": at(3).replace(microsecond=i)} for i, t in enumerate(texts)])
    path = str(tmp_path / "file")
    write_orders_csv(table, path)
    first = next(p for p in sorted(os.listdir(path)) if p.endswith(".csv"))
    with open(os.path.join(path, first), encoding="utf-8") as file:
        assert file.readline().startswith("row_id,Medicine ID,Order ID,Name,")
    back = read_orders_csv(spark, path)
    assert back.schema.simpleString() == table.schema.simpleString()
    assert sorted(back.collect(), key=lambda r: r.row_id) == sorted(table.collect(), key=lambda r: r.row_id)


def test_files_without_ids_are_numbered_in_order(spark, tmp_path):
    for k, n in ((2, 3), (0, 400), (1, 2), (3, 0)):
        (tmp_path / "part{}.csv".format(k)).write_text("Name , Quantity of Order\n" + "".join('"f{}\n{}",{}\n'.format(k, i, i) for i in range(n)))
    table = read_orders_csv(spark, str(tmp_path))
    expected = [(i, name) for i, name in enumerate("f{}\n{}".format(k, i) for k, n in ((0, 400), (1, 2), (2, 3)) for i in range(n))]
    assert sorted((r.row_id, r.name) for r in table.collect()) == expected
    assert sorted((r.row_id, r.name) for r in table.repartition(5).where(F.col("order_qty") > 0).select("row_id", "name").collect()) == [
        x for x in expected if not x[1].endswith("\n0")]


def test_cleansed_table_feeds_other_jobs(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    found = inventory.order_cleanse_job(spark, root, out=str(tmp_path))
    ids = inventory.location_ids(spark, str(tmp_path)).collect()
    assert ids and len(ids) <= inventory.location_ids(spark, root).count() and found.count() == found.select("row_id").distinct().count()
