"""Table writers.

Writes replace earlier output at the target path.  Outputs are Parquet by
default; CSV gets a header so that files round-trip through
:func:`rxchain.sources.csv_files.read_orders_csv`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: Sequence[str] = (), rows_per_file: int = 0) -> None:
    """Write ``df`` to ``path``, replacing earlier output; ``rows_per_file``
    limits the size of a file unless it is 0."""
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        # Spaces around names and microseconds are data.
        writer.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                       timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        writer.format(fmt).save(path)


def export_predictions(scored: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write order date, expiry date, predicted shelf life and its error."""
    write_table(scored.select("order_date", "expiry_date", "predicted_shelf_life_days",
                              "prediction_error"), path, fmt)
