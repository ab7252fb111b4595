"""The document table and small helpers that several operators share."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxchain.session import output_path

DOCUMENTS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

# White space that separates words: the space and tab to carriage return.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The table ``documents`` under ``root``."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(root.rstrip("/") + "/documents.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fresh_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted


def let(value, body):
    """``body(value)`` with ``value`` computed once per row, also where body's
    lambdas use it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for this run, under the shared working folder."""
    return output_path(spark, name, uuid.uuid4().hex)


def once_per_worker(spark: SparkSession, build, *args):
    """A function for tasks that returns ``build(*args)``, built once in each
    Python worker: a worker keeps a broadcast value from task to task.

    Tokenizers need this, as each one that is dropped leaves some megabytes
    of its cache behind in the process.
    """
    kept = spark.sparkContext.broadcast({})

    def get():
        if "built" not in kept.value:
            kept.value["built"] = build(*args)
        return kept.value["built"]
    return get


BROADCAST_ROWS = 1_000_000
# The folders that ``stored`` makes while ``stored_alone`` builds its table.
PASSING: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder and read back: later steps read
    the files, also after an executor is lost."""
    path = new_folder(df.sparkSession, name)
    if PASSING.get() is not None:
        PASSING.get().append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """``stored(build(), name)``, after which the tables that ``build`` stored
    on its way are deleted, as only this result needed them."""
    folders: list[str] = []
    outer = PASSING.set(folders)
    try:
        df = build()
    finally:
        PASSING.reset(outer)
    result = stored(df, name)
    for folder in folders:
        path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
    return result


def small_side(df: DataFrame, name: str, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Store a narrow join side and mark it for broadcast if it has at most
    ``max_rows`` rows; a larger one is joined by shuffling."""
    side = stored(df, name)
    return F.broadcast(side) if side.count() <= max_rows else side
