"""Compact the small files created by appends.

Every load adds files to the details and statics tables, and every late-arriving row adds one to its day partition.
After a year of loads, a scan spends more time opening these files than reading them. Compaction detects fragmented
partitions from file listings alone and rewrites each in a single write. It reads no other partition and changes no rows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reeltally.plans.loading.bulk import Load
from reeltally.plans.sandbox import Sandbox
from reeltally.schemas import VIDEO_VARIABLES, WAREHOUSE_TABLES, Table
from reeltally.session import run_concurrently
from reeltally.sources import files
from reeltally.sources.bundles import read_bundles
from reeltally.sources.stored import StoredTable
from reeltally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 32 << 20
DAYS_PER_BATCH = 31


def compact(
    stored: StoredTable,
    small_bytes: int = SMALL_FILE_BYTES,
    days_per_step: int = DAYS_PER_BATCH,
) -> list[str]:
    """Rewrite partitions whose files come from multiple writes and average less than `small_bytes`.

    Returns their ISO dates, or `whole` for an unpartitioned table; a second run is a no-op. Work is committed in
    batches of `days_per_step`, which bounds the extra storage and lets loads run in between. The next job recovers
    an interrupted batch from the journal. Queries reading those partitions during compaction must be rerun.
    """
    if days_per_step < 1:
        raise ValueError("days_per_step must be positive")
    with stored.lease():
        stored.recover()
        partitions = sorted(
            partition
            for partition, path in stored.folders().items()
            if _is_fragmented(stored, path, small_bytes)
        )
    for start in range(0, len(partitions), days_per_step):
        batch = partitions[start : start + days_per_step]
        with stored.lease():
            stored.recover()
            stored.replace_days(
                stored.read(
                    list(map(date.fromisoformat, batch)) if stored.table.day else None
                )
            )
        log.info("compacted %s of %s", ", ".join(batch), stored.table.name)
    return partitions


def compact_warehouse(
    warehouse: Warehouse,
    tables: Sequence[Table] = WAREHOUSE_TABLES,
    small_bytes: int = SMALL_FILE_BYTES,
) -> dict[Table, list[str]]:
    """Run `compact` on the tables concurrently. Bucketing is preserved, and published marts stay up to date."""
    jobs = (partial(compact, warehouse[table], small_bytes) for table in tables)
    return dict(zip(tables, run_concurrently(warehouse.spark, jobs)))


def _is_fragmented(stored: StoredTable, folder: str, small_bytes: int) -> bool:
    file_names = files.list_data_names(stored.spark, folder)
    # Spark names its files part-TASK-WRITE-..., where WRITE is a random ID per write.
    write_ids = {tuple(name.split("-")[2:5]) for name in file_names}
    return len(write_ids) > 1 and files.total_bytes(
        stored.spark, folder
    ) < small_bytes * len(file_names)


def compacted_video_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the video counters into a warehouse copy, compact the affected partitions, and return the table."""
    sandbox = Sandbox(spark)
    tables = [VIDEO_VARIABLES]
    warehouse = sandbox.copy_warehouse(folder, tables)
    Load(read_bundles(spark, folder, tables), warehouse).run(sandbox.quarantine)
    compact_warehouse(warehouse, tables)
    return warehouse[VIDEO_VARIABLES].read()
