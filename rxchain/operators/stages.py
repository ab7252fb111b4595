"""How order lines move through the supply chain: stage history, moves between
stages, time spent at each, progress of orders and the reach of an outage.

The order table holds only a line's present stage.  Its load time and the dated
corrections in the feed tell when each stage was reported, and the history joins
the two sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxchain.functions.columns import arrival_date, month_start, sum_or_zero, trimmed
from rxchain.operators.cleaning import distinct_orders
from rxchain.operators.rules import DISTINCT_SQL, STAGE_LOCATION_COLUMNS
from rxchain.sources.feed import ORDER_FEED_INGEST_SQL, valid_lines

# Stage codes from the first to the last of the chain.
STAGES = [stage for stage, _ in STAGE_LOCATION_COLUMNS]
DELIVERED = STAGES[-1]


def stage_code(text: Column) -> Column:
    """The stage that ``text`` names, whatever its case and outer white space;
    NULL for any other text."""
    code = F.lower(trimmed(text))
    return F.coalesce(*[F.when(code == stage.lower(), F.lit(stage)) for stage in STAGES])


def stage_history(orders: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per order line and step: ``stage``, ``entered_at``, ``left_at``.

    Reports are ordered by time, at equal times the stored row before feed lines
    by id.  Consecutive reports of one stage are one step, so re-delivered copies
    and re-sent lines add nothing.  ``parsed`` holds typed feed lines; those with
    unreadable fields, and reports of unknown stages, are ignored.
    """
    stored = orders.select("row_id", stage_code(F.col("current_stage")).alias("stage"), F.col("loaded_at").alias("entered_at"),
                           F.lit(None).cast("bigint").alias("line_id"))
    later = valid_lines(parsed).select("row_id", stage_code(F.col("current_stage")).alias("stage"),
                                       F.col("received_at").alias("entered_at"), "line_id")
    order = Window.partitionBy("row_id").orderBy("entered_at", "line_id")
    reports = stored.unionByName(later).where(F.col("stage").isNotNull()).withColumn("_before", F.lag("stage").over(order))
    steps = reports.where(~F.col("stage").eqNullSafe(F.col("_before")))
    return steps.select("row_id", F.row_number().over(order).alias("step"), "stage", "entered_at",
                        F.lead("entered_at").over(order).alias("left_at"))


STAGE_HISTORY_SQL = """
WITH p AS ({feed}),
r AS (SELECT row_id, current_stage, loaded_at AS since, 0 AS source, 0 AS line_id FROM {d} o
      UNION ALL SELECT row_id, current_stage, received_at, 1, line_id FROM p WHERE len(bad_fields) = 0),
s AS (SELECT row_id, since, source, line_id, CASE lower(regexp_replace(current_stage, '^\\s+|\\s+$', '', 'g'))
        WHEN 'rms' THEN 'RMS' WHEN 'man' THEN 'Man' WHEN 'dis' THEN 'Dis' WHEN 'ret' THEN 'Ret' END AS stage FROM r),
c AS (SELECT *, lag(stage) OVER (PARTITION BY row_id ORDER BY since, source, line_id) AS before FROM s WHERE stage IS NOT NULL)
SELECT row_id, CAST(row_number() OVER w AS INTEGER) AS step, stage, since AS entered_at, lead(since) OVER w AS left_at
FROM c WHERE before IS DISTINCT FROM stage WINDOW w AS (PARTITION BY row_id ORDER BY since, source, line_id)
""".format(feed=ORDER_FEED_INGEST_SQL, d=DISTINCT_SQL)


def stage_transition_counts(history: DataFrame) -> DataFrame:
    """Moves between stages, and the lines that made them, per UTC month of the
    report of the new stage."""
    earlier = F.lag("stage").over(Window.partitionBy("row_id").orderBy("step"))
    moves = history.select("row_id", "step", month_start(arrival_date(F.col("entered_at"))).alias("month"),
                           earlier.alias("from_stage"), F.col("stage").alias("to_stage")).where("step > 1")
    # Counted per line first, which keeps the partitioning of the history.
    lines = moves.groupBy("row_id", "month", "from_stage", "to_stage").agg(F.count(F.lit(1)).alias("n"))
    return lines.groupBy("month", "from_stage", "to_stage").agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("lines"))


STAGE_TRANSITION_COUNTS_SQL = """
WITH h AS ({history}),
m AS (SELECT b.row_id, CAST(date_trunc('month', b.entered_at) AS DATE) AS month, a.stage AS from_stage, b.stage AS to_stage
      FROM h a JOIN h b ON b.row_id = a.row_id AND b.step = a.step + 1)
SELECT month, from_stage, to_stage, count(*) AS moves, count(DISTINCT row_id) AS lines FROM m GROUP BY ALL
""".format(history=STAGE_HISTORY_SQL)


def stage_durations(history: DataFrame, until: DataFrame) -> DataFrame:
    """Share of steps that stay longer than so many days at each stage, by the
    Kaplan-Meier estimate.

    ``until`` is a single row whose date ``until`` ends the steps that were not
    left.  They count among those at risk, so slow stages don't look fast.
    """
    lasted = F.datediff(F.coalesce(arrival_date(F.col("left_at")), F.col("until")), arrival_date(F.col("entered_at")))
    steps = history.join(F.broadcast(until)).select("stage", lasted.alias("days"), F.col("left_at").isNotNull().alias("left"))
    counts = steps.groupBy("stage", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("left").alias("left_steps"))
    longer = Window.partitionBy("stage").orderBy(F.desc("days"))
    shorter = Window.partitionBy("stage").orderBy("days")
    at_risk = counts.withColumn("at_risk", F.sum("n").over(longer)).where("left_steps > 0")
    return at_risk.select("stage", "days", "at_risk", "left_steps",
                          F.product(1 - F.col("left_steps") / F.col("at_risk")).over(shorter).alias("share_staying"))


STAGE_DURATIONS_SQL = """
WITH h AS ({history}),
u AS (SELECT CAST(max(since) AS DATE) AS until FROM (SELECT max(loaded_at) AS since FROM medicine_orders
      UNION ALL SELECT max(received_at) FROM order_feed) t),
s AS (SELECT stage, CAST(coalesce(CAST(left_at AS DATE), until) - CAST(entered_at AS DATE) AS INTEGER) AS days,
             left_at IS NOT NULL AS done FROM h, u),
d AS (SELECT stage, days, count(*) AS left_steps FROM s WHERE done GROUP BY ALL),
r AS (SELECT d.*, (SELECT count(*) FROM s WHERE s.stage = d.stage AND s.days >= d.days) AS at_risk FROM d)
SELECT stage, days, at_risk, left_steps,
       product(1 - left_steps / at_risk) OVER (PARTITION BY stage ORDER BY days) AS share_staying FROM r
""".format(history=STAGE_HISTORY_SQL)


def order_progress(orders: DataFrame) -> DataFrame:
    """Per order: its lines, how many are delivered, the quantity still on its
    way and the earliest stage at which it has a line."""
    lines = distinct_orders(orders.select("row_id", "order_id", "current_stage", "order_qty"))
    delivered = F.col("current_stage") == DELIVERED
    stages = F.array(*map(F.lit, STAGES))
    place = F.nullif(F.array_position(stages, F.col("current_stage")), F.lit(0))
    found = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(delivered).alias("delivered_lines"), sum_or_zero(F.col("order_qty")).alias("qty"),
        sum_or_zero(F.when(~F.coalesce(delivered, F.lit(False)), F.col("order_qty"))).alias("open_qty"), F.min(place).alias("_first"))
    return found.select("order_id", "lines", "delivered_lines", "qty", "open_qty",
                        F.get(stages, F.col("_first").cast("int") - 1).alias("slowest_stage"),
                        (F.col("lines") == F.col("delivered_lines")).alias("complete"))


ORDER_PROGRESS_SQL = """
SELECT order_id, count(*) AS lines, count(*) FILTER (WHERE current_stage = 'Ret') AS delivered_lines,
       CAST(coalesce(sum(order_qty), 0) AS BIGINT) AS qty,
       CAST(coalesce(sum(order_qty) FILTER (WHERE current_stage <> 'Ret'), 0) AS BIGINT) AS open_qty,
       CASE WHEN bool_or(current_stage = 'RMS') THEN 'RMS' WHEN bool_or(current_stage = 'Man') THEN 'Man'
            WHEN bool_or(current_stage = 'Dis') THEN 'Dis' WHEN bool_or(current_stage = 'Ret') THEN 'Ret' END AS slowest_stage,
       bool_and(current_stage = 'Ret') AS complete
FROM {d} o GROUP BY order_id
""".format(d=DISTINCT_SQL)


def outage_impact(orders: DataFrame) -> DataFrame:
    """Per city: the undelivered lines whose present or later stages need it.

    A line counts once per city, also where the city fills several of its roles.
    """
    lines = distinct_orders(orders.where(F.col("current_stage").isin(STAGES[:-1])).select(
        "row_id", "name", "order_qty", "current_stage", *[column for _, column in STAGE_LOCATION_COLUMNS]))
    route = F.array(*[column for _, column in STAGE_LOCATION_COLUMNS])
    ahead = F.slice(route, F.array_position(F.array(*map(F.lit, STAGES)), F.col("current_stage")).cast("int"), len(STAGES))
    needed = lines.select(F.explode(F.array_distinct(F.array_compact(ahead))).alias("location"), "name", "retailer_location", "order_qty")
    # Distinct products and retailers are counted over this much smaller table.
    parts = needed.groupBy("location", "name", "retailer_location").agg(F.count(F.lit(1)).alias("n"), F.sum("order_qty").alias("q"))
    return parts.groupBy("location").agg(
        F.sum("n").alias("lines"), sum_or_zero(F.col("q")).alias("qty"), F.count_distinct("name").alias("products"),
        F.count_distinct("retailer_location").alias("retailers"))


OUTAGE_IMPACT_SQL = """
WITH o AS {d},
n AS (SELECT row_id, rms_location AS location FROM o WHERE current_stage = 'RMS'
      UNION SELECT row_id, manufacturer_location FROM o WHERE current_stage IN ('RMS', 'Man')
      UNION SELECT row_id, distributor_location FROM o WHERE current_stage IN ('RMS', 'Man', 'Dis')
      UNION SELECT row_id, retailer_location FROM o WHERE current_stage IN ('RMS', 'Man', 'Dis'))
SELECT n.location, count(*) AS lines, CAST(coalesce(sum(o.order_qty), 0) AS BIGINT) AS qty,
       count(DISTINCT o.name) AS products, count(DISTINCT o.retailer_location) AS retailers
FROM n JOIN o USING (row_id) WHERE n.location IS NOT NULL GROUP BY n.location
""".format(d=DISTINCT_SQL)
