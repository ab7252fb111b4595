"""Listed spellings for product names and locations.

Stray spaces and capitals split one product or city into several.  Texts are
matched with the catalog and the city table by a key without case and outer
white space, and take the spelling found there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxchain.functions.columns import trimmed
from rxchain.operators.cleaning import distinct_wide_orders
from rxchain.operators.dimensions import small_dimension
from rxchain.operators.rules import DISTINCT_SQL, expected_id
from rxchain.sources.tables import ORDER_FIELD_NAMES, ORDERS_SCHEMA

LOCATION_COLUMNS = [c for c in ORDER_FIELD_NAMES if c.endswith("_location")]


def listed_spellings(table: DataFrame, text: str, rank: str) -> DataFrame:
    """Per key, the listed texts that share it, by ascending ``rank``."""
    ranked = F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"), F.col(text).alias("t"))))
    return table.groupBy(F.lower(trimmed(F.col(text))).alias("_key")).agg(F.transform(ranked, lambda x: x.t).alias("_listed"))


def take_spelling(df: DataFrame, column: str, spellings: DataFrame) -> DataFrame:
    """Replace a text by the listed one with its key: an identical one if there
    is any, else the first.  Others only lose their outer white space, and blank
    text becomes NULL."""
    text = F.col(column)
    found = df.withColumn("_text_key", F.lower(trimmed(text))).join(
        spellings, F.col("_text_key") == F.col("_key"), "left")
    listed = F.when(F.array_contains("_listed", text), text).otherwise(F.get("_listed", F.lit(0)))
    own = F.nullif(trimmed(text), F.lit(""))
    return found.withColumn(column, F.when(own.isNotNull(), F.coalesce(listed, own))).drop("_text_key", "_key", "_listed")


def cleanse_orders(orders: DataFrame, catalog: DataFrame, coords: DataFrame) -> DataFrame:
    """Order lines in listed spelling, with the names of the ``corrected``
    columns.  Missing names follow from the medicine id.  Cleansing the result
    again changes nothing."""
    lines = distinct_wide_orders(orders.select(*ORDERS_SCHEMA.names))
    changed = ["name", *LOCATION_COLUMNS]
    found = lines.withColumns({"_was_" + c: F.col(c) for c in changed})
    found = take_spelling(found, "name", small_dimension(listed_spellings(catalog, "name", "position")))
    cities = small_dimension(listed_spellings(coords, "location", "location"))
    for column in LOCATION_COLUMNS:
        found = take_spelling(found, column, cities)
    known = small_dimension(catalog.select(expected_id(F.col("position")).alias("_id"), F.col("name").alias("_by_id")))
    found = found.join(known, F.col("name").isNull() & (F.col("medicine_id") == F.col("_id")), "left").withColumn(
        "name", F.coalesce("name", "_by_id"))
    corrected = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_was_" + c)), F.lit(c))
                                          for c in ORDER_FIELD_NAMES if c in changed]))
    return found.select(*ORDERS_SCHEMA.names, corrected.alias("corrected"))


def _listed_sql(column: str, table: str, text: str, rank: str) -> str:
    bare = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"
    return ("CASE WHEN {own} <> '' THEN coalesce((SELECT first(t.{text} ORDER BY t.{text} = o.{column} DESC, t.{rank}) FROM {table} t "
            "WHERE lower({listed}) = lower({own})), {own}) END").format(
        own=bare.format("o." + column), listed=bare.format("t." + text), column=column, table=table, text=text, rank=rank)


ORDER_CLEANSE_SQL = """
WITH o AS {d},
n AS (SELECT o.* REPLACE ({locations}, coalesce({name}, (SELECT first(c.name) FROM medicine_catalog c
        WHERE o.medicine_id = 'M-' || CAST(1000 + c.position AS VARCHAR))) AS name) FROM o)
SELECT n.*, list_filter([{changes}], lambda x: x IS NOT NULL) AS corrected FROM n JOIN o USING (row_id)
""".format(d=DISTINCT_SQL, name=_listed_sql("name", "medicine_catalog", "name", "position"),
           locations=", ".join("{} AS {}".format(_listed_sql(c, "city_coords", "location", "location"), c) for c in LOCATION_COLUMNS),
           changes=", ".join("CASE WHEN n.{0} IS DISTINCT FROM o.{0} THEN '{0}' END".format(c)
                             for c in ORDER_FIELD_NAMES if c == "name" or c in LOCATION_COLUMNS))
