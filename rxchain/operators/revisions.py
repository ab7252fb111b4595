"""What was known when: demand as late lines arrived, and every change that
later versions made to an order line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxchain.functions.columns import arrival_date, month_start, sum_or_zero
from rxchain.operators.cleaning import distinct_orders
from rxchain.operators.rules import DISTINCT_SQL
from rxchain.sources.feed import ORDER_FEED_INGEST_SQL, valid_lines
from rxchain.sources.tables import ORDER_FIELD_NAMES


def demand_revisions(orders: DataFrame) -> DataFrame:
    """Each month's demand as it stood at the end of every later month.

    ``known_share`` says how complete the month was then.  NULL quantities add
    nothing; it is NULL for months without any quantity.
    """
    lines = distinct_orders(orders.where(F.col("name").isNotNull() & F.col("order_date").isNotNull()).select(
        "row_id", "name", "order_date", "order_qty", "loaded_at"))
    added = lines.groupBy("name", month_start(F.col("order_date")).alias("month"),
                          month_start(arrival_date(F.col("loaded_at"))).alias("known_month")).agg(
        sum_or_zero(F.col("order_qty")).alias("added_qty"))
    months = Window.partitionBy("name", "month")
    known = F.sum("added_qty").over(months.orderBy("known_month"))
    return added.select("*", known.alias("known_qty"), F.sum("added_qty").over(months).alias("_final")).select(
        "name", "month", "known_month", "added_qty", "known_qty",
        F.when(F.col("_final") != 0, F.col("known_qty") / F.col("_final")).alias("known_share"))


DEMAND_REVISIONS_SQL = """
WITH a AS (SELECT name, CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(date_trunc('month', loaded_at) AS DATE) AS known_month,
                  CAST(coalesce(sum(order_qty), 0) AS BIGINT) AS added_qty
           FROM {d} o WHERE name IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL),
k AS (SELECT a.*, CAST((SELECT sum(b.added_qty) FROM a b WHERE b.name = a.name AND b.month = a.month
                        AND b.known_month <= a.known_month) AS BIGINT) AS known_qty FROM a)
SELECT *, known_qty / nullif(sum(added_qty) OVER (PARTITION BY name, month), 0) AS known_share FROM k
""".format(d=DISTINCT_SQL)


def order_audit_trail(orders: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per version of an order line and field that it changed.

    Versions are the stored row and the feed's clean lines, in order of time, at
    equal times the stored row first and feed lines by id.  Re-delivered copies
    are equal neighbours in that order, so they change nothing and need no
    removal before the one shuffle by ``row_id``.
    """
    fields = F.array(*[F.col(c).cast("string") for c in ORDER_FIELD_NAMES]).alias("_new")
    stored = orders.select("row_id", F.col("loaded_at").alias("changed_at"), F.lit(None).cast("bigint").alias("line_id"), fields)
    later = valid_lines(parsed).select("row_id", F.col("received_at").alias("changed_at"), "line_id", fields)
    order = Window.partitionBy("row_id").orderBy("changed_at", "line_id")
    versions = stored.unionByName(later).withColumn("_old", F.lag("_new").over(order)).where(F.col("_old").isNotNull())
    changes = F.array(*[F.struct(F.lit(c).alias("field"), F.col("_old")[i].alias("old_value"), F.col("_new")[i].alias("new_value"))
                        for i, c in enumerate(ORDER_FIELD_NAMES)])
    return versions.select("row_id", "changed_at", "line_id", F.inline(F.filter(changes, lambda x: ~x.old_value.eqNullSafe(x.new_value))))


ORDER_AUDIT_TRAIL_SQL = """
WITH p AS ({feed}),
v AS (SELECT row_id, loaded_at AS changed_at, CAST(NULL AS BIGINT) AS line_id, [{values}] AS new FROM {d} o
      UNION ALL SELECT row_id, received_at, line_id, [{values}] FROM p WHERE len(bad_fields) = 0),
c AS (SELECT *, lag(new) OVER w AS old, row_number() OVER w AS version FROM v
      WINDOW w AS (PARTITION BY row_id ORDER BY changed_at, line_id NULLS FIRST))
SELECT row_id, changed_at, line_id, [{names}][i] AS field, old[i] AS old_value, new[i] AS new_value
FROM c, range(1, {n} + 1) t(i) WHERE version > 1 AND old[i] IS DISTINCT FROM new[i]
""".format(feed=ORDER_FEED_INGEST_SQL, d=DISTINCT_SQL, n=len(ORDER_FIELD_NAMES),
           values=", ".join("CAST({} AS VARCHAR)".format(c) for c in ORDER_FIELD_NAMES),
           names=", ".join("'{}'".format(c) for c in ORDER_FIELD_NAMES))
