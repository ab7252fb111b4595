"""Session settings and shared working folders.

``build_session`` gives the settings the library is tuned for (AQE with
skew-join handling, UTC session time, Arrow transfer for Pandas UDFs).  Jobs
that write tables or stream state use :func:`work_dir`, which resolves to the
shared folder named by ``spark.checkpoint.dir``; only on a local master does it
create a private folder when that setting is missing.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Stream de-duplication state grows with distinct order lines; RocksDB
    # keeps it on executor disk rather than the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app: str = "rxchain",
                  shuffle_partitions: int = 8, driver_memory: str = "8g",
                  **extra: str) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings.

    ``driver_memory`` matters in local mode, where the driver runs all tasks.
    """
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for job outputs, stream checkpoints and lineage cuts.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    master is local, a private folder is created and registered as the
    checkpoint folder; on a cluster an unset value is an error, because a
    machine-local folder would not be visible to executors.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    registered = spark.sparkContext.getCheckpointDir()
    if registered:
        return registered.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rxchain-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """Path under :func:`work_dir` for a named output table."""
    return "/".join([work_dir(spark), *parts])


def job_path(spark: SparkSession, name: str, root: str) -> str:
    """Output folder of job ``name`` over the tables in ``root``.

    Keyed by the source folder, so runs over different tables never
    overwrite each other's outputs; rerunning over the same tables replaces
    the earlier output.
    """
    digest = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return output_path(spark, name, digest)
