"""Session construction and the shared work area for staged tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from runtime
# sizes (broadcasting only sides measured under the threshold) and splits
# skewed join partitions; timestamps are read without a time zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "carepath",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**DEFAULT_CONF, **(conf or {})}
    if (master or "").startswith("local") and SparkSession.getActiveSession() is None:
        # On one machine any folder is shared.
        settings.setdefault("spark.checkpoint.dir", tempfile.mkdtemp(prefix="carepath-"))
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and staged tables.

    The cluster names it in ``spark.checkpoint.dir``; a folder given only to
    ``setCheckpointDir`` is used as it is.  Only a local session without either
    gets a fresh private folder; a cluster without is an error, because a
    machine-local folder is not visible to every executor.
    """
    configured, current = spark.conf.get("spark.checkpoint.dir", None), spark.sparkContext.getCheckpointDir()
    if configured and not current:
        spark.sparkContext.setCheckpointDir(configured)
    if configured or current:
        return (configured or current).rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="carepath-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the work area for one run of one job."""
    base = work_dir(spark)
    stamp = f"{name}-{os.getpid()}-{next(_counter)}-{os.urandom(4).hex()}"
    return f"{base}/carepath/{stamp}"


def _count():
    n = 0
    while True:
        n += 1
        yield n


_counter = _count()
