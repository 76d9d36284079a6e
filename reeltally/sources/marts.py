"""Published marts, stored as delimited files with headers that round-trip every string exactly.

Published files are immutable. A release writes new data to its own folder, lists all active parts in its manifest,
and commits atomically. Readers therefore see a consistent snapshot, even if a writer fails partway through.

Long-format marts repeat their IDs and labels on every row, so their files are compressed with gzip.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.days import day_partition_filter
from reeltally.operators.reshape import union_by_name
from reeltally.schemas import MARTS, VIDEO_DIRECTORY, Table
from reeltally.session import run_concurrently, under_settings
from reeltally.sources import files
from reeltally.sources.manifest import UNPARTITIONED, Manifest, Lineage, Part
from reeltally.sources.releases import Releases
from reeltally.sources.tables import create_empty_df

_MANIFEST = "_manifest.json"
# String columns whose values are defined by this library.
_LABEL_COLUMNS = ("attribute", "analysis_type")

# Gzipped and multiline files are not splittable, so each is read by a single task. This limit keeps them small.
_ROWS_PER_FILE = 1_000_000

# Spark cannot tell that long-format rows are still clustered by day, and would buffer them all to sort them again.
# With concurrent writers, a task keeps one file open per day up to this limit, and only then sorts the remaining rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


@dataclass(frozen=True)
class DayPartitionedRows:
    """Rows to publish partitioned by day. Cluster them by day first, or every task writes a file for each day.

    They overwrite the partitions in `replacing`, dropping any that have no rows, or the whole table if it is None.
    """

    rows: DataFrame
    replacing: Collection[date] | None = None


@dataclass(frozen=True)
class Release:
    """A point-in-time snapshot of the marts, unaffected by later releases."""

    spark: SparkSession
    root: str
    manifest: Manifest

    def has(self, table: Table) -> bool:
        return table.name in self.manifest.parts

    def is_by_day(self, table: Table) -> bool:
        """Return whether the published table is partitioned by day."""
        return UNPARTITIONED not in self.parts(table)

    def days(self, table: Table) -> list[date]:
        """List the table's day partitions in ascending order, without reading any data."""
        return sorted(
            date.fromisoformat(day) for day in self.parts(table) if day != UNPARTITIONED
        )

    def parts(self, table: Table) -> Mapping[str, Part]:
        if not self.has(table):
            raise FileNotFoundError(
                f"{table.name} has not been published in {self.root}"
            )
        return self.manifest.parts[table.name]

    def read(self, table: Table, days: Iterable[date] | None = None) -> DataFrame:
        """Read the table, optionally filtered to `days`. Other day partitions are pruned before file listing."""
        parts = self.parts(table)
        if days is None:
            return self._read(table, parts.values())
        if not self.is_by_day(table):
            return self.read(table).filter(day_partition_filter(days, table.day))
        return self._read(
            table,
            [parts[day] for day in sorted(parts.keys() & map(date.isoformat, days))],
        )

    def _read(self, table: Table, parts: Iterable[Part]) -> DataFrame:
        paths_by_multi_line: dict[bool, list[str]] = {}
        for part in parts:
            paths_by_multi_line.setdefault(part.multi_line, []).append(
                f"{self.root}/{part.folder}"
            )
        dfs = [
            self._scan(table, paths, multi_line)
            for multi_line, paths in paths_by_multi_line.items()
        ]
        return union_by_name(dfs) if dfs else create_empty_df(self.spark, table)

    def _scan(self, table: Table, paths: list[str], multi_line: bool) -> DataFrame:
        reader = self.spark.read.schema(table.ddl).option("recursiveFileLookup", True)
        if table not in MARTS:
            return reader.parquet(*paths)
        options = {
            # Without multiline records, Spark can split an uncompressed file across tasks.
            "multiLine": multi_line,
            # Fail if a header does not match the declared columns.
            "enforceSchema": False,
            # Null is written as an empty field and an empty string as "". Spark reads both as null unless
            # nullValue is a sentinel that never occurs in the data.
            "nullValue": uuid4().hex,
            # Selects Spark's fast parser for ISO dates over the one for arbitrary patterns.
            "preferDate": False,
        }
        return reader.options(**_get_csv_options(table), **options).csv(paths)


@dataclass(frozen=True)
class MartStore:
    """A folder of marts. The video directory is tab-separated, and all others are comma-separated."""

    spark: SparkSession
    path: str

    def current(self) -> Release:
        """Return the current release, empty if nothing is published. Read related marts from the same release."""
        manifest_path = next(self._releases.versions(_MANIFEST), None)
        return (
            self._release(manifest_path)
            if manifest_path
            else Release(self.spark, self.path, Manifest())
        )

    def release(self, number: int) -> Release:
        """Return a release by number. It stays readable for as long as its files are retained."""
        return self._release(f"{self._releases.published(number)}/{_MANIFEST}")

    def read(self, mart: Table, days: Iterable[date] | None = None) -> DataFrame:
        """Read a mart from the current release, optionally filtered to `days`."""
        return self.current().read(mart, days)

    def lease(self) -> AbstractContextManager[None]:
        """Hold the exclusive write lease, for example between reading a release and publishing changes to it."""
        return self._releases.lease()

    def publish(
        self,
        contents: Mapping[Table, DataFrame | DayPartitionedRows],
        pseudonymized: bool = False,
        lineage: Lineage | None = None,
    ) -> Release:
        """Atomically replace the given tables or day partitions. A release cannot mix pseudonymized and raw marts.

        Any table other than the four marts is an index and is stored as Parquet.
        """
        with self.lease():
            previous = self.current().manifest
            parts = _get_retained_parts(previous, contents)
            retained_marts = [mart.name for mart in MARTS if mart.name in parts]
            if retained_marts and previous.pseudonymized != pseudonymized:
                raise ValueError(
                    f"{', '.join(retained_marts)} in {self.path} would not match in their use of pseudonyms"
                )
            with self._releases.publish() as folder:
                writes = (
                    partial(_write, table, content, folder, pseudonymized)
                    for table, content in contents.items()
                )
                for table, new_parts in zip(
                    contents, run_concurrently(self.spark, writes)
                ):
                    parts[table.name] = {**parts.get(table.name, {}), **new_parts}
                manifest = Manifest(parts, pseudonymized, lineage or Lineage())
                files.write_text(
                    self.spark, f"{folder}/{_MANIFEST}", manifest.to_json()
                )
        return Release(self.spark, self.path, manifest)

    def roll_back(self, number: int) -> Release:
        """Restore an earlier release by republishing its manifest as a new release. No rows are read or written.

        The next update starts from the restored release's lineage. The rollback fails if retention has deleted any
        of its folders, or if it would replace pseudonymized data with raw values.
        """
        with self.lease():
            target = self.release(number)
            if (
                self.current().manifest.pseudonymized
                and not target.manifest.pseudonymized
            ):
                raise ValueError(
                    f"release {number} would put real values in place of pseudonyms"
                )
            missing = [
                name
                for name in target.manifest.folders()
                if not files.exists(self.spark, f"{self.path}/{name}")
            ]
            if missing:
                raise FileNotFoundError(
                    f"release {number} has lost {len(missing)} of its folders, such as {min(missing)}"
                )
            with self._releases.publish() as folder:
                files.write_text(
                    self.spark, f"{folder}/{_MANIFEST}", target.manifest.to_json()
                )
        return target

    def superseded(self, keep: int = 1) -> list[str]:
        """List folders used only by releases older than the latest `keep`. A retention policy may delete them."""
        if keep < 1:
            raise ValueError("the release in force must be kept")
        used = [
            self._release(path).manifest.folders()
            for path in self._releases.versions(_MANIFEST)
        ]
        return [
            f"{self.path}/{folder}"
            for folder in sorted(set().union(*used[keep:]).difference(*used[:keep]))
        ]

    @property
    def _releases(self) -> Releases:
        return Releases(self.spark, self.path)

    def _release(self, manifest_path: str) -> Release:
        return Release(
            self.spark,
            self.path,
            Manifest.from_json(files.read_text(self.spark, manifest_path)),
        )


def index_name(mart: Table) -> str:
    """Return the name of a mart's index. Overwriting the whole mart drops the index unless it is also republished."""
    return f"_index/{mart.name}"


def _get_retained_parts(
    previous: Manifest, contents: Mapping[Table, DataFrame | DayPartitionedRows]
) -> dict[str, Mapping[str, Part]]:
    parts = dict(previous.parts)
    for table, content in contents.items():
        table_parts = parts.pop(table.name, {})
        if not isinstance(content, DayPartitionedRows) or content.replacing is None:
            parts.pop(index_name(table), None)
        elif UNPARTITIONED in table_parts:
            raise ValueError(f"{table.name} was not published by day")
        else:
            parts[table.name] = {
                day: table_parts[day]
                for day in table_parts.keys() - map(date.isoformat, content.replacing)
            }
    return parts


def _write(
    table: Table,
    content: DataFrame | DayPartitionedRows,
    release: str,
    pseudonymized: bool,
) -> dict[str, Part]:
    """Write a table to a release folder and return its parts, detecting multiline strings in the same pass."""
    is_partitioned = isinstance(content, DayPartitionedRows)
    rows = (content.rows if is_partitioned else content).select(*table.columns)
    path = f"{release}/{table.name}"
    observation = Observation() if table in MARTS and not pseudonymized else None
    with (
        under_settings(rows, _CONCURRENT_WRITER_SETTINGS)
        if is_partitioned and table in MARTS
        else nullcontext(rows)
    ) as rows:
        if observation:
            string_columns = [
                name
                for name, data_type in table.columns.items()
                if data_type == "string" and name not in _LABEL_COLUMNS
            ]
            has_line_break = reduce(
                or_,
                (
                    F.col(name).contains(line_break)
                    for name in string_columns
                    for line_break in "\n\r"
                ),
            )
            rows = rows.observe(observation, F.count_if(has_line_break).alias("rows"))
        (_write_day_partitions if is_partitioned else _write_whole)(table, rows, path)

    partitions = files.list_day_partitions(
        rows.sparkSession, path, _get_partition_column(table)
    )
    folders = (
        {day.isoformat(): folder for day, folder in partitions.items()}
        if is_partitioned
        else {UNPARTITIONED: path}
    )
    root = release.rpartition("/")[0]
    multi_line = bool(observation and observation.get["rows"])
    return {
        day: Part(folder.removeprefix(f"{root}/"), multi_line)
        for day, folder in folders.items()
    }


def _write_whole(table: Table, rows: DataFrame, path: str) -> None:
    _writer(table, rows).save(path)


def _write_day_partitions(table: Table, rows: DataFrame, path: str) -> None:
    # Partition by a copy of the day column so that every file keeps the table's full schema.
    partition_column = _get_partition_column(table)
    _writer(table, rows.withColumn(partition_column, F.col(table.day))).partitionBy(
        partition_column
    ).save(path)


def _get_partition_column(table: Table) -> str:
    return "day" if table in MARTS else "since"


def _writer(table: Table, rows: DataFrame) -> DataFrameWriter:
    if table not in MARTS:
        return rows.write.format("parquet")
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    file_options = {
        "compression": "gzip" if table.day else "none",
        "maxRecordsPerFile": _ROWS_PER_FILE,
    }
    return rows.write.format("csv").options(
        **_get_csv_options(table), **whitespace_options, **file_options
    )


def _get_csv_options(mart: Table) -> dict:
    return {
        "header": True,
        "sep": "\t" if mart is VIDEO_DIRECTORY else ",",
        "escape": '"',
        "lineSep": "\n",
    }
