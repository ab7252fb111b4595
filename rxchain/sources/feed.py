"""Typed reading of the raw text order feed, quarantine and upsert.

The feed delivers every order field as text.  :func:`parse_feed` types each
line in one projection: numbers and dates are parsed strictly, and
``bad_fields`` names, in column order, the fields whose non-empty text could
not be read.  Such lines are quarantined; the others can be merged into the
order table, where the newest version of a line wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxchain.functions.columns import is_blank, parse_date_text, parse_integer_text
from rxchain.sources.tables import ORDER_FIELDS, ORDER_FIELD_NAMES

FEED_KEYS = ["line_id", "file_name", "received_at", "row_id"]

INTEGER_TYPES = {T.LongType: "bigint", T.IntegerType: "int"}


def _typed(name: str, dtype: T.DataType):
    text = F.col(name)
    if isinstance(dtype, T.DateType):
        return parse_date_text(text), True
    for cls, type_name in INTEGER_TYPES.items():
        if isinstance(dtype, cls):
            return parse_integer_text(text, type_name), True
    return F.when(text != "", text), False


def parse_feed(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Typed feed lines with ``bad_fields`` (empty when the line is clean).

    With ``keep_raw`` a ``raw_values`` array holds the original text of the
    bad fields, in the same order.
    """
    typed, bad, raw_bad = [], [], []
    for name, dtype in ORDER_FIELDS:
        value, checked = _typed(name, dtype)
        typed.append(value.alias(name))
        if checked:
            fault = ~is_blank(F.col(name)) & value.isNull()
            bad.append(F.when(fault, F.lit(name)))
            raw_bad.append(F.when(fault, F.col(name)))
    cols = [*FEED_KEYS, *typed,
            F.filter(F.array(*bad), lambda x: x.isNotNull()).alias("bad_fields")]
    if keep_raw:
        cols.append(F.filter(F.array(*raw_bad), lambda x: x.isNotNull()).alias("raw_values"))
    return raw.select(*cols)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Lines with at least one unreadable field (needs ``keep_raw`` parsing)."""
    return (parsed.where(F.size("bad_fields") > 0)
            .select(*FEED_KEYS, "bad_fields", "raw_values"))


def valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.size("bad_fields") == 0)


def latest_versions(parsed: DataFrame) -> DataFrame:
    """Per ``row_id``: its newest clean line and how many versions arrived.

    Ordering is by ``received_at``, then ``line_id``; the newest clean line is
    a max over a (time, id) struct, taken in one grouped aggregate.
    """
    valid = F.size("bad_fields") == 0
    newest = F.max(F.when(valid, F.struct("received_at", "line_id")))
    return (parsed.groupBy("row_id")
            .agg(newest.alias("_newest"), F.count(F.lit(1)).alias("versions"),
                 F.count_if(valid).alias("valid_versions"))
            .where(F.col("_newest").isNotNull())
            .select("row_id", F.col("_newest.line_id").alias("line_id"),
                    F.col("_newest.received_at").alias("received_at"),
                    "versions", "valid_versions"))


def newest_candidates(parsed: DataFrame) -> DataFrame:
    """The newest clean line of each ``row_id`` with its parsed order fields."""
    order = Window.partitionBy("row_id").orderBy(F.desc("received_at"), F.desc("line_id"))
    return (valid_lines(parsed).withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") == 1).drop("_rank"))


def merge_lines(table: DataFrame, parsed: DataFrame) -> DataFrame:
    """Merge clean feed lines into ``table`` by ``row_id``.

    ``table`` has the order columns and ``line_id``: the feed line that a row
    came from, NULL for a row of the original order table.  An original row
    gives way to a line received no earlier than the row was loaded, a row from
    the feed only to a later line (``received_at``, then ``line_id``).  So
    merging lines in several steps, in any order or again, gives the same table
    as merging them at once.

    Stored copies of a line are equal, so a ``distinct`` removes them.
    Hash-partitioning the table by ``row_id`` first makes that ``distinct``
    local to each partition and lets the join on ``row_id`` reuse the
    partitioning: one shuffle of the table.
    """
    stored = table.repartition("row_id").distinct().select(
        "row_id", F.struct(*ORDER_FIELD_NAMES, "loaded_at", "line_id").alias("_stored"))
    cand = newest_candidates(parsed).select(
        "row_id", F.struct(*ORDER_FIELD_NAMES, F.col("received_at").alias("loaded_at"), "line_id").alias("_cand"))
    merged = stored.join(cand, "row_id", "full_outer")
    # Structs compare field by field, with NULL before every value.
    version = lambda row: F.struct(F.col(row + ".loaded_at"), F.col(row + ".line_id"))
    newer = F.when(F.col("_stored.line_id").isNull(), F.col("_cand.loaded_at") >= F.col("_stored.loaded_at")).otherwise(
        version("_cand") > version("_stored"))
    take_cand = F.col("_stored").isNull() | (F.col("_cand").isNotNull() & newer)
    row = F.when(take_cand, F.col("_cand")).otherwise(F.col("_stored"))
    return merged.select("row_id", row.alias("_row")).select("row_id", "_row.*")


def without_line_ids(orders: DataFrame) -> DataFrame:
    """The original order table in the form that :func:`merge_lines` takes."""
    return orders.withColumn("line_id", F.lit(None).cast("long"))


def upsert_orders(orders: DataFrame, parsed: DataFrame) -> DataFrame:
    """The order table with all clean feed lines merged in by ``row_id``."""
    return merge_lines(without_line_ids(orders), parsed).drop("line_id")


PARSE_SQL_INT = ("CASE WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '-?[0-9]+(\\.0+)?') "
                 "THEN TRY_CAST(regexp_extract(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '^(-?[0-9]+)', 1) AS {t}) END")
PARSE_SQL_DATE = ("CASE WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                  "THEN CAST(try_strptime(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d') AS DATE) "
                  "WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
                  "THEN CAST(try_strptime(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '%d/%m/%Y') AS DATE) END")


def _feed_sql() -> str:
    cols, bad = [], []
    for name, dtype in ORDER_FIELDS:
        if isinstance(dtype, T.DateType):
            expr = PARSE_SQL_DATE.format(c=name)
        elif isinstance(dtype, (T.LongType, T.IntegerType)):
            expr = PARSE_SQL_INT.format(c=name, t="BIGINT" if isinstance(dtype, T.LongType) else "INTEGER")
        else:
            cols.append("CASE WHEN {c} = '' THEN NULL ELSE {c} END AS {c}".format(c=name))
            continue
        cols.append("{e} AS {c}".format(e=expr, c=name))
        bad.append("CASE WHEN regexp_replace(coalesce({c}, ''), '^\\s+|\\s+$', '', 'g') <> '' "
                   "AND ({e}) IS NULL THEN '{c}' END".format(c=name, e=expr))
    return ("SELECT line_id, file_name, received_at, row_id, " + ", ".join(cols)
            + ", list_filter([" + ", ".join(bad) + "], lambda x: x IS NOT NULL) AS bad_fields FROM order_feed")


# DuckDB form of the typed feed (one row per line_id).
ORDER_FEED_INGEST_SQL = _feed_sql()

FEED_QUARANTINE_SQL = """
WITH p AS ({parsed}), r AS (SELECT * FROM order_feed)
SELECT p.line_id, p.file_name, p.received_at, p.row_id, p.bad_fields,
       list_transform(p.bad_fields, lambda f: CASE f {cases} END) AS raw_values
FROM p JOIN r USING (line_id) WHERE len(p.bad_fields) > 0
""".format(parsed=ORDER_FEED_INGEST_SQL,
           cases=" ".join("WHEN '{c}' THEN r.{c}".format(c=n) for n, d in ORDER_FIELDS
                          if not isinstance(d, T.StringType)))

FEED_LATEST_SQL = """
WITH p AS ({parsed})
SELECT row_id, arg_max(line_id, (received_at, line_id)) FILTER (WHERE len(bad_fields) = 0) AS line_id,
       max(received_at) FILTER (WHERE len(bad_fields) = 0) AS received_at,
       count(*) AS versions, count(*) FILTER (WHERE len(bad_fields) = 0) AS valid_versions
FROM p GROUP BY row_id HAVING count(*) FILTER (WHERE len(bad_fields) = 0) > 0
""".format(parsed=ORDER_FEED_INGEST_SQL)

ORDER_FEED_UPSERT_SQL = """
WITH p AS ({parsed}),
c AS (SELECT * FROM p WHERE len(bad_fields) = 0
      QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY received_at DESC, line_id DESC) = 1),
s AS (SELECT * FROM medicine_orders QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at) = 1)
SELECT coalesce(s.row_id, c.row_id) AS row_id, {fields},
       CASE WHEN s.row_id IS NULL OR (c.row_id IS NOT NULL AND c.received_at >= s.loaded_at)
            THEN c.received_at ELSE s.loaded_at END AS loaded_at
FROM s FULL OUTER JOIN c ON s.row_id = c.row_id
""".format(parsed=ORDER_FEED_INGEST_SQL, fields=", ".join(
    "CASE WHEN s.row_id IS NULL OR (c.row_id IS NOT NULL AND c.received_at >= s.loaded_at) "
    "THEN c.{f} ELSE s.{f} END AS {f}".format(f=f) for f in ORDER_FIELD_NAMES))

# The streamed upsert's published columns.
STREAMING_UPSERT_SQL = (
    "SELECT row_id, name, current_stage, order_qty, distributor_stock, sales_qty, loaded_at FROM ("
    + ORDER_FEED_UPSERT_SQL + ") u")
