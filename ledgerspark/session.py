"""Session settings the jobs rely on, and the shared folder for state."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcasts happen only when a side is measured below this size, at plan
    # time from file sizes or at run time from shuffle statistics.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ledgerspark", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for state, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that keep state need a shared folder")
    return root.rstrip("/")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The rows are written as Parquet to a fresh folder under the shared root
    (one job, nothing held in executor memory, safe against a lost executor)
    and read back, so every later use reads them instead of re-running the
    plan that made them.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root, unique to one run."""
    return f"{shared_root(spark)}/ledgerspark/{name}-{uuid.uuid4().hex[:12]}"


def side_by_side(spark: SparkSession, work: Callable[[Any], Any], items: Iterable, threads: int = 16) -> None:
    """Do ``work`` for each item, several at a time: for catalog statements and
    small jobs, of which one alone leaves the cluster idle. The first error is raised."""
    with ThreadPoolExecutor(threads) as pool:
        # Wrapped anew for each item: threads must not share Spark's local properties.
        running = [pool.submit(inheritable_thread_target(spark)(work), item) for item in items]
        try:
            for item in running:
                item.result()
        finally:
            for item in running:
                item.cancel()


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session).

    Jobs that run pandas code inside tasks pickle module functions by
    reference, so executors need the package: it is zipped once on the
    driver and distributed with ``addPyFile``.
    """
    import os
    import tempfile
    import zipfile

    key = id(spark.sparkContext)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    fd, path = tempfile.mkstemp(prefix="ledgerspark-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w") as z:
        for base, _, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(path)
    _SHIPPED.add(key)
