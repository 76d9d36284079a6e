"""A file-based Parquet table with write operations that jobs can safely retry."""

from __future__ import annotations

import secrets
from collections.abc import Collection, Iterable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.days import get_distinct_days
from reeltally.schemas import Table
from reeltally.sources import files
from reeltally.sources.journal import Journal
from reeltally.sources.leases import lease
from reeltally.sources.manifest import UNPARTITIONED
from reeltally.sources.tables import create_empty_df


@dataclass(frozen=True)
class StoredTable:
    """A table stored at `folder/NAME`, partitioned by day if its definition has a day column."""

    spark: SparkSession
    folder: str
    table: Table

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.table.name}"

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read all rows, or only `days` without listing files in other partitions. A missing table reads as empty."""
        if days is None:
            paths = [self.path] if files.exists(self.spark, self.path) else []
        else:
            partitions = self._day_folders()
            paths = [partitions[day] for day in sorted(set(days) & set(partitions))]
        if not paths:
            return create_empty_df(self.spark, self.table)
        reader = self.spark.read.schema(self.table.ddl).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.table.columns)

    def folders(self) -> dict[str, str]:
        """Return the partition folders, keyed by ISO date or `UNPARTITIONED`."""
        if self.table.day is None:
            return {UNPARTITIONED: self.path}
        return {day.isoformat(): folder for day, folder in self._day_folders().items()}

    def versions(self) -> dict[str, str]:
        """Return a version per ISO date or `UNPARTITIONED` that changes on every write to it. No rows are read."""
        return {
            day: files.get_folder_version(self.spark, folder)
            for day, folder in self.folders().items()
        }

    def lease(self) -> AbstractContextManager[None]:
        """Hold the exclusive write lease. Every write acquires it; hold it explicitly across a read-modify-write."""
        return lease(self.spark, f"{self.folder}/_leases/{self.table.name}")

    def append(self, df: DataFrame) -> None:
        """Append rows as new files, leaving existing files unchanged."""
        with self.lease():
            self._save(df, "append")
            self._changed()

    def append_unseen(self, df: DataFrame, days: Iterable[date] | None = None) -> None:
        """Append rows whose key is not yet in the table. Only the `days` in `df` are scanned; pass them if known."""
        with self.lease():
            self.recover()
            if files.exists(self.spark, self.path):
                days_to_scan = (
                    get_distinct_days(df, self.table.day)
                    if days is None and self.table.day
                    else days
                )
                df = self._without(df, self.read(days_to_scan), self.table.key)
            self.append(df)

    def overwrite_days(self, df: DataFrame, days: Iterable[date] = ()) -> None:
        """Overwrite the day partitions in `df` (the whole table if unpartitioned) and truncate any others in `days`.

        Not atomic: a crash can lose a partition. Use this when a rerun can rebuild it; otherwise use `replace_days`.
        """
        with self.lease():
            partitions = self._day_folders()
            days_to_truncate = set(days) & set(partitions)
            if days_to_truncate:
                days_to_truncate -= set(get_distinct_days(df, self.table.day))
            self._save(df, "overwrite")
            self._changed()
            for day in days_to_truncate:
                self._empty_day(day, partitions[day])

    def replace_days(self, df: DataFrame, days: Iterable[date] = ()) -> None:
        """Like `overwrite_days`, but journaled so `recover` can finish it after a crash. `df` may read this table."""
        with self.lease(), self._journal().change() as entry:
            df.select(*self.table.columns).write.parquet(f"{entry}/rows")
            files.write_text(
                self.spark, f"{entry}/days", " ".join(day.isoformat() for day in days)
            )

    def replace_all(self, df: DataFrame) -> None:
        """Replace all rows, with the same crash safety as `replace_days`."""
        with self.lease():
            self.replace_days(df, self._day_folders())

    def remove(self, df: DataFrame, days: Collection[date] | None = None) -> None:
        """Delete rows that match `df` on all columns. If `days` is given, only those partitions are rewritten."""
        with self.lease():
            remaining_df = self._without(self.read(days), df, self.table.columns)
            self.replace_days(
                remaining_df, self._day_folders() if days is None else days
            )

    def recover(self) -> None:
        """Replay any unfinished journal entries and pick up changes made by other writers."""
        if self._journal().unfinished():
            with self.lease():
                self._journal().complete()
        self._changed()

    def _changed(self) -> None:
        """Hook called after the table's files have changed."""

    def _day_folders(self) -> dict[date, str]:
        return files.list_day_partitions(self.spark, self.path, self.table.day)

    def _without(
        self, df: DataFrame, other_df: DataFrame, join_keys: Collection[str]
    ) -> DataFrame:
        def build_join_condition(name: str) -> Column:
            left, right = F.col(name), F.col(f"other_{name}")
            return (
                left.eqNullSafe(right) if name in self.table.optional else left == right
            )

        renamed_df = other_df.select(
            *(F.col(name).alias(f"other_{name}") for name in join_keys)
        )
        return df.join(
            renamed_df, [build_join_condition(name) for name in join_keys], "left_anti"
        )

    def _journal(self) -> Journal:
        def apply_entry(entry: str) -> None:
            days = map(
                date.fromisoformat, files.read_text(self.spark, f"{entry}/days").split()
            )
            self.overwrite_days(
                self.spark.read.schema(self.table.ddl).parquet(f"{entry}/rows"), days
            )

        # Overwriting an unpartitioned table clears its whole folder, so its journal is stored outside it.
        path = (
            f"{self.path}/_journal"
            if self.table.day
            else f"{self.folder}/_journals/{self.table.name}"
        )
        return Journal(self.spark, path, apply_entry)

    def _empty_day(self, day: date, folder: str) -> None:
        create_empty_df(self.spark, self.table).drop(self.table.day).write.mode(
            "overwrite"
        ).parquet(folder)

    def _save(self, df: DataFrame, mode: str) -> None:
        self._writer(df).options(**write_options()).mode(mode).parquet(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_columns = [self.table.day] if self.table.day else []
        # Rebalancing writes a small partition as one file and splits a large one across tasks. Sorting by key lets
        # lookups skip most of each file.
        sorted_df = (
            df.select(*self.table.columns)
            .hint("rebalance", self.table.day or self.table.key[-1])
            .sortWithinPartitions(*partition_columns, *self.table.key)
        )
        return sorted_df.write.partitionBy(*partition_columns)


def write_options() -> dict[str, str]:
    """Return the options for a single write to a stored table."""
    # With the default attempt ID, Hadoop would also commit task output left behind by a killed run.
    attempt_id = 1 + secrets.randbelow(2**30)
    return {
        "partitionOverwriteMode": "dynamic",
        "mapreduce.job.application.attempt.id": str(attempt_id),
    }
