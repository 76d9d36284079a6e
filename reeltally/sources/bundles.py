"""Read and write bundles. A bundle holds one day's extracted records (lines) for the four warehouse tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators.days import day_partition_filter
from reeltally.schemas import (
    BUNDLE_CHANNELS,
    BUNDLE_LINE_COLUMNS,
    BUNDLE_VIDEOS,
    CHANNEL_TABLES,
    WAREHOUSE_TABLES,
    Table,
)
from reeltally.session import run_concurrently, under_settings
from reeltally.sources import files
from reeltally.sources.stored import StoredTable, write_options
from reeltally.sources.tables import read_table

# Bundle lines by warehouse table. Each DataFrame has the table's columns plus BUNDLE_LINE_COLUMNS for lineage.
LinesByTable = Mapping[Table, DataFrame]

# Each task keeps one writer open per day partition up to this limit, then falls back to sorting the remaining rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}
# Keep row groups small, since every open writer buffers one in memory.
_FILE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(4 << 20)}


def split_lines(wide_df: DataFrame, tables: Iterable[Table]) -> dict[Table, DataFrame]:
    """Split wide channel or video rows into one DataFrame of bundle lines per table."""
    return {
        table: wide_df.select(*BUNDLE_LINE_COLUMNS, *table.columns) for table in tables
    }


def read_bundles(
    spark: SparkSession,
    folder: str,
    tables: Iterable[Table] = WAREHOUSE_TABLES,
    days: Sequence[date] | None = None,
) -> dict[Table, DataFrame]:
    """Read the bundle lines for `tables` from a folder, optionally filtered to `days`.

    The folder either contains the wide tables `bundle_channels` and `bundle_videos`, or is a `BundleFolder`.
    """
    entry_names = files.names(spark, folder)

    def read_lines(table: Table) -> DataFrame:
        wide_table = BUNDLE_CHANNELS if table in CHANNEL_TABLES else BUNDLE_VIDEOS
        if (
            wide_table.name in entry_names
            or f"{wide_table.name}.parquet" in entry_names
        ):
            df = read_table(spark, folder, wide_table).select(
                *BUNDLE_LINE_COLUMNS, *table.columns
            )
            return (
                df
                if days is None
                else df.filter(day_partition_filter(days, "snapshot_day"))
            )
        if table.name in entry_names:
            return BundleFolder(spark, folder)[table].read(days)
        raise FileNotFoundError(f"{folder} holds no bundles for {table.name}")

    return {table: read_lines(table) for table in tables}


class _StoredBundleTable(StoredTable):
    """A table that writes day partitions without a shuffle or sort, since every bundle repeats all text values."""

    def _save(self, df: DataFrame, mode: str) -> None:
        with under_settings(
            df.select(*self.table.columns), _CONCURRENT_WRITER_SETTINGS
        ) as output_df:
            writer = output_df.write.partitionBy(self.table.day).options(
                **write_options(), **_FILE_OPTIONS
            )
            writer.mode(mode).parquet(self.path)


@dataclass(frozen=True)
class BundleFolder:
    """Bundles stored under `path/TABLE/snapshot_day=YYYY-MM-DD`, exactly as they were extracted."""

    spark: SparkSession
    path: str

    def write(self, lines_by_table: LinesByTable, days: Sequence[date] = ()) -> None:
        """Overwrite only the day partitions present in the input, and clear any of `days` that have no input rows."""
        write_actions = (
            partial(self[table].overwrite_days, lines, days)
            for table, lines in lines_by_table.items()
        )
        run_concurrently(self.spark, write_actions)

    def read(self, days: Sequence[date] | None = None) -> dict[Table, DataFrame]:
        """Read each table's bundle lines, unioned by column name and optionally filtered to `days`."""
        dfs = run_concurrently(
            self.spark, (partial(self[table].read, days) for table in WAREHOUSE_TABLES)
        )
        return dict(zip(WAREHOUSE_TABLES, dfs))

    def __getitem__(self, table: Table) -> StoredTable:
        bundle_table = Table(
            table.name,
            {**BUNDLE_LINE_COLUMNS, **table.columns},
            key=("row_id",),
            day="snapshot_day",
        )
        return _StoredBundleTable(self.spark, self.path, bundle_table)
