"""Cleaning, projection and filter operators.

Order tables may hold re-delivered copies of a line: rows equal in ``row_id``
are full copies.  :func:`distinct_orders` keeps one row per ``row_id``; since
copies are equal, filters and projections may run before it, which keeps the
de-duplication shuffle narrow, and a plain ``distinct`` over the projected
columns removes the copies.  ``distinct`` plans as a hash aggregate with a
map-side combine, whereas ``dropDuplicates(key)`` keeps first values of text
columns and therefore sorts its whole input.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxchain.functions.columns import parse_integer_text, safe_key as safe_key_expr

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                 T.FloatType, T.DoubleType, T.DecimalType)

# Most ids of repeated order lines that are broadcast (some 50 bytes each).
REPEATED_LIMIT = 4_000_000


def distinct_orders(df: DataFrame) -> DataFrame:
    """One row per order line; re-delivered copies of a line count once.

    Relies on copies being equal in every column (duplicate_order_rows
    reports any that are not).
    """
    return df.distinct()


def distinct_wide_orders(df: DataFrame, limit: int = REPEATED_LIMIT) -> DataFrame:
    """:func:`distinct_orders` for many columns: only lines whose ``row_id``
    repeats are shuffled, and the others stay where they are.

    The repeated ids are broadcast; if there are more than ``limit``, all lines
    are shuffled.
    """
    # NULL counts as 0 here, which at most sends more lines to the comparison.
    line = F.coalesce(F.col("row_id"), F.lit(0))
    repeated = df.groupBy(line.alias("_line")).count().where("count > 1").select("_line").persist(StorageLevel.MEMORY_AND_DISK)
    if repeated.count() > limit:
        repeated.unpersist()
        return distinct_orders(df)
    among = line == F.col("_line")
    return df.join(F.broadcast(repeated), among, "left_anti").unionByName(
        distinct_orders(df.join(F.broadcast(repeated), among, "left_semi")))


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip white space around column names."""
    return df.toDF(*[c.strip() for c in df.columns])


def coerce_numeric(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Cast text columns to numbers; unreadable text and NaN become NULL.

    Whole numbers written with a zero fraction (``'1230.0'``) stay exact.
    """
    exprs = {}
    for c in cols:
        as_double = F.col(c).cast("string").try_cast("double")
        exact = parse_integer_text(F.col(c).cast("string"), "double")
        value = F.coalesce(exact, as_double)
        exprs[c] = F.when(F.isnan(value), F.lit(None).cast("double")).otherwise(value)
    return df.withColumns(exprs)


def coerce_dates(df: DataFrame, cols: Iterable[str], fmt: str = "yyyy-MM-dd",
                 strict: bool = False) -> DataFrame:
    """Parse date text with an explicit format; bad text is NULL.

    With ``strict=True`` a non-empty text that does not parse fails the job,
    as the forecasting scripts require clean dates.
    """
    exprs = {}
    for c in cols:
        text = F.col(c).cast("string")
        if strict:
            exprs[c] = F.when(text.isNull() | (text == ""), F.lit(None).cast("date")) \
                .otherwise(F.to_date(text, fmt))
        else:
            exprs[c] = F.try_to_date(text, fmt)
    return df.withColumns(exprs)


def fill_missing(df: DataFrame, text_value: str = "0") -> DataFrame:
    """Replace NULL numbers by 0 and NULL text by ``'0'``; dates stay NULL."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.fillna(0, subset=numeric).fillna(text_value, subset=text)


def place_id_columns(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Move each id column right after its location column."""
    ids = {id_col for _, id_col in pairs}
    after = dict(pairs)
    order: list[str] = []
    for c in df.columns:
        if c in ids:
            continue
        order.append(c)
        if c in after:
            order.append(after[c])
    return df.select(*order)


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL."""
    return df.dropna(subset=list(cols))


def select_available(df: DataFrame, wanted: Sequence[str],
                     required: Sequence[str] = ()) -> DataFrame:
    """Keep the wanted columns that exist; raise if a required one is absent."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError("missing required columns: {}".format(", ".join(missing)))
    return df.select(*[c for c in wanted if c in df.columns])


def safe_key(col: str | Column) -> Column:
    """File-safe key of a name (see :func:`rxchain.functions.safe_key`)."""
    return safe_key_expr(F.col(col) if isinstance(col, str) else col)
