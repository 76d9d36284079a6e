"""Archive unwatched channels from the warehouse and restore them on request.

Each move is first written in full to a journal. Its rows are then appended to the target, and only rows confirmed there
are deleted from the source. Both steps are idempotent, and every job here first completes any interrupted move.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.days import get_distinct_days
from reeltally.operators.picks import first_by
from reeltally.operators.reshape import union_by_name
from reeltally.plans.extraction.watchlists import judge_watchlists, watched_ids
from reeltally.plans.sandbox import Sandbox
from reeltally.schemas import (
    CHANNEL_TABLES,
    VIDEO_STATICS,
    VIDEO_VARIABLES,
    WAREHOUSE_TABLES,
    Table,
)
from reeltally.session import run_concurrently
from reeltally.sources import files
from reeltally.sources.journal import Journal
from reeltally.sources.quarantine import Quarantine
from reeltally.sources.scratch import materialize
from reeltally.sources.stored import StoredTable
from reeltally.sources.tables import Tables, read_table
from reeltally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Tables that have a channel_id column.
_CHANNEL_KEYED_TABLES = (*CHANNEL_TABLES, VIDEO_STATICS)


@dataclass(frozen=True)
class Archive:
    """Four tables that mirror the warehouse, so any query can use the archive as its input folder.

    Rows are keyed on all columns, so both versions are kept if a channel is reloaded and archived again.
    """

    spark: SparkSession
    path: str

    def __getitem__(self, table: Table) -> StoredTable:
        return StoredTable(
            self.spark, self.path, replace(table, key=(*table.key, *table.values))
        )


def archive_unwatched(
    watchlists_df: DataFrame,
    warehouse: Warehouse,
    archive: Archive,
    quarantine: Quarantine,
    strict: bool = False,
) -> dict[Table, int]:
    """Archive channels not on any watchlist, with their videos and history, and return moved row counts per table.

    A video's facts stay in the warehouse if it also belongs to a watched channel, or has no channel. Nothing is moved
    if no channel is watched. Unreadable watchlists are quarantined first; with `strict`, they fail the job.
    """
    validated_df = materialize(judge_watchlists(watchlists_df))
    if unreadable_count := validated_df.filter(F.isnotnull("reason")).count():
        quarantine.add_watchlists(validated_df)
        message = f"{unreadable_count} unreadable watchlists, listed in {quarantine.watchlists().path}, protect no channel"
        if strict:
            raise ValueError(message)
        log.warning(message)

    watched_df = materialize(watched_ids(validated_df))
    with _lock_for_move(warehouse, archive) as (archive_rows, _):
        if watched_df.isEmpty():
            return dict.fromkeys(WAREHOUSE_TABLES, 0)
        return archive_rows(get_unwatched_rows(warehouse.read(), watched_df))


def get_unwatched_rows(
    tables: Mapping[Table, DataFrame], watched_df: DataFrame
) -> dict[Table, DataFrame]:
    """Return the rows of each warehouse table that belong only to channels not in `watched_df`."""
    unwatched_dfs = {
        table: tables[table].join(watched_df, "channel_id", "left_anti")
        for table in _CHANNEL_KEYED_TABLES
    }
    watched_videos_df = tables[VIDEO_STATICS].join(
        watched_df, "channel_id", "left_semi"
    )
    unwatched_videos_df = (
        unwatched_dfs[VIDEO_STATICS]
        .select("video_id")
        .subtract(watched_videos_df.select("video_id"))
    )
    return unwatched_dfs | {
        VIDEO_VARIABLES: tables[VIDEO_VARIABLES].join(
            unwatched_videos_df, "video_id", "left_semi"
        )
    }


def restore_channels(
    channel_ids: Sequence[str], warehouse: Warehouse, archive: Archive
) -> dict[Table, int]:
    """Restore channels with their videos and history, and return the number of candidate rows per table.

    Existing rows are never overwritten: if the warehouse now has a different row for a key, the archived row stays in
    the archive. Add the channels to a watchlist, or the next run will archive them again.
    """
    with _lock_for_move(warehouse, archive) as (_, restore_rows):
        channel_dfs = {
            table: archive[table].read().filter(F.col("channel_id").isin(*channel_ids))
            for table in _CHANNEL_KEYED_TABLES
        }
        facts_df = (
            archive[VIDEO_VARIABLES]
            .read()
            .join(channel_dfs[VIDEO_STATICS], "video_id", "left_semi")
        )
        archived_dfs = channel_dfs | {VIDEO_VARIABLES: facts_df}
        return restore_rows(
            {
                table: first_by(df, table.key, table.values)
                for table, df in archived_dfs.items()
            }
        )


@contextmanager
def _lock_for_move(warehouse: Warehouse, archive: Archive) -> Iterator[list[Callable]]:
    """Acquire the write lock, recover interrupted writes on both sides, and yield the archive and restore functions."""
    directions = {"out": (warehouse, archive), "back": (archive, warehouse)}
    journals = [
        Journal(
            warehouse.spark,
            f"{archive.path}/_moves/{direction}",
            partial(_apply_move, *stores),
        )
        for direction, stores in directions.items()
    ]
    with warehouse.writing():
        for table in WAREHOUSE_TABLES:
            files.make_folder(archive.spark, archive[table].path)
            archive[table].recover()
        for journal in journals:
            journal.complete()
        yield [partial(_move_rows, journal) for journal in journals]


def _move_rows(journal: Journal, moving: Mapping[Table, DataFrame]) -> dict[Table, int]:
    def stage_rows(table: Table, entry: str) -> int:
        moving[table].select(*table.columns).write.parquet(f"{entry}/{table.name}")
        return read_table(journal.spark, entry, table).count()

    with journal.change() as entry:
        counts = dict(
            zip(
                moving,
                run_concurrently(
                    journal.spark,
                    (partial(stage_rows, table, entry) for table in moving),
                ),
            )
        )
    log.info(
        "moved %s",
        ", ".join(f"{count} rows of {table.name}" for table, count in counts.items()),
    )
    return counts


def _apply_move(
    source: Warehouse | Archive, target: Warehouse | Archive, entry: str
) -> None:
    def move_table_rows(table: Table) -> None:
        staged_df = read_table(source.spark, entry, table)
        if not staged_df.isEmpty():
            days = get_distinct_days(staged_df) if table.day else None
            target[table].append_unseen(staged_df, days)
            source[table].remove(staged_df.intersect(target[table].read(days)), days)

    run_concurrently(
        source.spark, (partial(move_table_rows, table) for table in WAREHOUSE_TABLES)
    )


def count_rows_by_location(warehouse: Warehouse, archive: Archive) -> DataFrame:
    """Count warehouse rows (`kept_rows`) and archive rows (`archived_rows`) per table and channel or video."""
    combined_df = union_by_name(
        store[table]
        .read()
        .select(F.lit(table.name), table.entity, F.lit(store is warehouse))
        .toDF("name", "id", "kept")
        for store in (warehouse, archive)
        for table in WAREHOUSE_TABLES
    )
    counts_df = combined_df.groupBy("name", "id").agg(
        F.count_if("kept"), F.count_if(~F.col("kept"))
    )
    return counts_df.toDF("table_name", "entity_id", "kept_rows", "archived_rows")


def unwatched_channel_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive unwatched channels from a warehouse copy, and count rows per channel and video in both locations."""
    sandbox = Sandbox(spark)
    warehouse = sandbox.copy_warehouse(folder)
    archive = Archive(spark, f"{sandbox.path}/archive")
    archive_unwatched(
        Tables(spark, folder).watchlists, warehouse, archive, sandbox.quarantine
    )
    return count_rows_by_location(warehouse, archive)
