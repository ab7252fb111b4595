"""Column-level helpers built only from Spark SQL built-in functions."""

from rxchain.functions.columns import (
    arrival_date,
    is_blank,
    month_start,
    null_safe_equal,
    nz,
    parse_date_text,
    parse_integer_text,
    safe_key,
    trimmed,
    sum_or_zero,
    whole_number_text,
)
