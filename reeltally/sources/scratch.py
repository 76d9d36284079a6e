"""Working space in the shared folder that the session names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reeltally.session import is_local
from reeltally.sources import files

# The folder that `materialize` writes to inside a `workbench` block.
_active_scratch_folder: ContextVar[str | None] = ContextVar("workbench", default=None)


def make_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder accessible to every executor. It lasts until the application exits."""
    return files.make_temp_folder(spark, _shared_folder(spark), f"reeltally-{purpose}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{_active_scratch_folder.get() or make_scratch_folder(spark, 'table')}/rows-{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workbench(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables materialized inside the block once it succeeds."""
    with files.folder_until_success(
        spark, _active_scratch_folder.get() or make_scratch_folder(spark, "steps")
    ) as folder:
        token = _active_scratch_folder.set(folder)
        try:
            yield
        finally:
            _active_scratch_folder.reset(token)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then delete its intermediate scratch tables."""
    outer_context = copy_context()
    with workbench(spark):
        return outer_context.run(materialize, compute())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` while the block runs. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{Path(_local_folder().name).as_posix()}"


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch folder for local mode. It is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="reeltally-", ignore_cleanup_errors=True)
