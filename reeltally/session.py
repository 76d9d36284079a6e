"""Spark session setup for the CLI, and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Results never depend on these settings; they only make jobs faster.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# In local mode, inputs are small and file listing is cheap. Use partitions small enough to keep every core busy.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("reeltally").config(map=SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if is_local(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether `master` selects local mode, where all tasks run in the driver process."""
    return master == "local" or master.startswith("local[")


@contextmanager
def under_settings(rows: DataFrame, settings: Mapping[str, str]) -> Iterator[DataFrame]:
    """Yield `rows` in an isolated copy of its session with `settings` applied, leaving concurrent jobs unaffected."""
    spark = rows.sparkSession
    view_name = f"reeltally_{uuid4().hex}"
    isolated_session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - isolated_session.conf.getAll.items():
        if isolated_session.conf.isModifiable(name) or not name.startswith("spark."):
            isolated_session.conf.set(name, value)
    rows.createGlobalTempView(view_name)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, so that straggler tasks do not leave the cluster idle.

    All actions finish before this returns or raises. Job groups, tags and leases are inherited from the caller.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
