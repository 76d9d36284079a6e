"""The warehouse: a catalog database of four Parquet tables, with the fact tables partitioned by day.

Tables can also be bucketed by channel or video, which avoids a shuffle when joining facts to dimensions and when
sorting each time series.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.days import day_partition_filter
from reeltally.schemas import WAREHOUSE_TABLES, Table
from reeltally.session import run_concurrently
from reeltally.sources import files
from reeltally.sources.buckets import (
    read_bucket_count,
    get_database_location,
    write_bucket_count,
)
from reeltally.sources.stored import StoredTable, write_options

_CONSTRAINTS_PROPERTY = "reeltally.constraints"


@dataclass(frozen=True)
class WarehouseTable(StoredTable):
    """A stored table registered in the catalog, queryable in SQL as `database.name`."""

    database: str

    @property
    def name(self) -> str:
        return f"`{self.database}`.{self.table.name}"

    def create(self) -> None:
        """Register the table in the catalog if it is missing, and pick up any existing data in its folder."""
        table = self.table
        constraints = json.dumps(
            {"key": table.key, "required": table.required, "limits": table.limits}
        )
        files.make_folder(self.spark, self.path)
        properties = (
            f"TBLPROPERTIES ('{_CONSTRAINTS_PROPERTY}' = {_quote_literal(constraints)})"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} {self._definition()} {properties}"
        )
        # Only managed tables can be truncated, but Spark will not create one over existing files. Setting the
        # location afterwards keeps the table managed and lets a new catalog open an existing warehouse.
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {_quote_literal(files.get_qualified_path(self.spark, self.path))}"
        )
        self.recover()

    def constraints(self) -> dict:
        """Return the `key`, `required` columns and length `limits` from the catalog. Load jobs enforce them."""
        return json.loads(
            self.spark.sql(
                f"SHOW TBLPROPERTIES {self.name} ('{_CONSTRAINTS_PROPERTY}')"
            ).first()["value"]
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        df = self.spark.table(self.name).select(*self.table.columns)
        return (
            df
            if days is None
            else df.filter(day_partition_filter(days, self.table.day))
        )

    def delete_days(self, days: Iterable[date]) -> None:
        """Drop the partitions for `days` without reading or rewriting rows. Missing partitions are ignored."""
        if self.table.day is None:
            raise ValueError(f"{self.table.name} is not kept by day")
        partitions = self._partitions(days)
        if partitions:
            with self.lease():
                self.recover()
                self.spark.sql(
                    f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(partitions)}"
                )

    def truncate(self) -> None:
        """Remove all rows and keep the table definition."""
        with self.lease():
            self.recover()
            self.spark.sql(f"TRUNCATE TABLE {self.name}")

    def _definition(self) -> str:
        table = self.table
        buckets = read_bucket_count(self.spark, self.folder)
        columns = ", ".join(
            (
                f"{name} varchar({table.limits[name]})"
                if name in table.limits
                else f"{name} {data_type}"
            )
            for name, data_type in table.columns.items()
        )
        partition_clause = f"PARTITIONED BY ({table.day})" if table.day else ""
        bucket_clause = f"CLUSTERED BY ({table.entity}) SORTED BY ({table.entity}) INTO {buckets} BUCKETS"
        return f"({columns}) USING parquet {partition_clause} {bucket_clause if buckets else ''}"

    def _save(self, df: DataFrame, mode: str) -> None:
        buckets = read_bucket_count(self.spark, self.folder)
        if buckets is None:
            return super()._save(df, mode)
        # Spark only writes bucketed data to a catalog table, and takes the write options from that table. Each write
        # therefore uses its own temporary external table at the same location. Dropping it leaves the files intact.
        temp_table = f"`{self.database}`.writing_{uuid4().hex}"
        options = ", ".join(
            f"'{name}' = '{value}'" for name, value in write_options().items()
        )
        location = _quote_literal(files.get_qualified_path(self.spark, self.path))
        self.spark.sql(
            f"CREATE EXTERNAL TABLE {temp_table} {self._definition()} OPTIONS ({options}) LOCATION {location}"
        )
        try:
            bucketed_df = df.withColumn(
                "bucket", F.pmod(F.hash(self.table.entity), F.lit(buckets))
            )
            rebalanced_df = bucketed_df.hint(
                "rebalance", *filter(None, [self.table.day, "bucket"])
            )
            rebalanced_df.select(*self.spark.table(self.name).columns).write.mode(
                mode
            ).insertInto(temp_table)
        finally:
            self.spark.sql(f"DROP TABLE {temp_table}")

    def _empty_day(self, day: date, folder: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} DROP {self._partitions([day])[0]}")

    def _changed(self) -> None:
        # Register only the partitions missing from the catalog, rather than the full history after every write.
        stored_days = self._day_folders().keys() if self.table.day else set()
        if stored_days and (
            missing_partitions := self._partitions(stored_days - self._listed_days())
        ):
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(missing_partitions)}"
            )
        self.spark.catalog.refreshTable(self.name)

    def _listed_days(self) -> set[date]:
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {
            date.fromisoformat(partition.removeprefix(f"{self.table.day}="))
            for (partition,) in partition_rows
        }

    def _partitions(self, days: Iterable[date]) -> list[str]:
        return [
            f"PARTITION ({self.table.day} = '{day.isoformat()}')"
            for day in sorted(set(days))
        ]


@dataclass(frozen=True)
class Warehouse:
    """The database `name`, with its tables stored under `path`. Call `create` or `open` before use."""

    spark: SparkSession
    name: str
    path: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.name, re.ASCII):
            raise ValueError(
                f"a warehouse name consists of letters, digits and underscores, unlike {self.name!r}"
            )

    def __getitem__(self, table: Table) -> WarehouseTable:
        return WarehouseTable(self.spark, self.path, table, self.name)

    def create(self, drop: bool = False, buckets: int | None = None) -> Warehouse:
        """Create the database and tables if missing, preserving existing data. With `drop`, recreate the tables empty.

        `buckets` can only be set for a new warehouse and cannot be changed later. One task reads a bucket across all
        days, and each day partition has a file per bucket, so choose a few buckets per cluster core.
        """
        location = get_database_location(self.spark, self.path)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {_quote_literal(location)}"
        )
        catalog_location = unquote(
            self.spark.catalog.getDatabase(self.name).locationUri
        )
        if files.get_qualified_path(self.spark, catalog_location) != location:
            raise ValueError(
                f"the database {self.name} already exists elsewhere, at {catalog_location}"
            )
        if buckets is not None and buckets != read_bucket_count(self.spark, self.path):
            if buckets < 1 or self._exists():
                raise ValueError(
                    "only a new warehouse takes a positive number of buckets; move the history into one"
                )
            write_bucket_count(self.spark, self.path, buckets)
        run_concurrently(self.spark, (self[table].create for table in WAREHOUSE_TABLES))
        if drop:
            for table in WAREHOUSE_TABLES:
                with self[table].lease():
                    self.spark.sql(f"DROP TABLE {self[table].name}")
                    self[table].create()
        return self

    def open(self) -> Warehouse:
        """Open an existing warehouse, registering it in the catalog if necessary."""
        if not self._exists():
            raise FileNotFoundError(
                f"there is no warehouse in {self.path}; create it first"
            )
        return self.create()

    def read(self) -> dict[Table, DataFrame]:
        """Read all four tables."""
        return {table: self[table].read() for table in WAREHOUSE_TABLES}

    def versions(self) -> dict[str, dict[str, str]]:
        """Return the versions of all four tables, keyed by table name."""
        return {table.name: self[table].versions() for table in WAREHOUSE_TABLES}

    @contextmanager
    def writing(self, tables: Iterable[Table] = WAREHOUSE_TABLES) -> Iterator[None]:
        """Hold exclusive write leases on `tables`. Earlier writes by other writers are visible inside the block."""
        # Always acquire leases in the same order to avoid deadlocks.
        ordered_tables = [
            self[table] for table in sorted(tables, key=WAREHOUSE_TABLES.index)
        ]
        with ExitStack() as leases:
            for table in ordered_tables:
                leases.enter_context(table.lease())
            run_concurrently(self.spark, (table.recover for table in ordered_tables))
            yield

    def _exists(self) -> bool:
        return any(
            files.exists(self.spark, self[table].path) for table in WAREHOUSE_TABLES
        )


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
