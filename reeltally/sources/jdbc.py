"""Warehouse tables in a relational database, written and read in parallel over JDBC."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.days import get_distinct_days, day_partition_filter
from reeltally.schemas import Table
from reeltally.session import is_local
from reeltally.sources.dialects import DIALECTS, Dialect
from reeltally.sources.scratch import materialize

log = logging.getLogger(__name__)

CONFIG_PREFIX = "spark.reeltally.jdbc"

# Every primary key is prefixed with checksums of its ID columns, starting with this one for the channel or video ID.
# This keeps IDs that differ only in case or trailing spaces distinct under any collation. It also provides a uniformly
# distributed, indexed column for partitioning reads and joining facts to their dimensions.
CHECKSUM_COLUMN = "key_checksum"
_CHECKSUM_RANGE = 2**32

ROWS_PER_TRANSACTION = 500_000


@dataclass(frozen=True)
class Database:
    """A JDBC database. It must be reachable from every executor, with its driver on Spark's classpath.

    Attributes:
        credentials: The `user` and `password`, if any.
        connections: The maximum number of concurrent connections.
    """

    spark: SparkSession
    url: str = field(repr=False)
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession) -> Database | None:
        """Return the database configured by `spark.reeltally.jdbc.{url,user,password,connections}`, if any."""
        url = spark.conf.get(f"{CONFIG_PREFIX}.url", None)
        if not url:
            return None
        settings = {
            name: spark.conf.get(f"{CONFIG_PREFIX}.{name}", None)
            for name in ("user", "password")
        }
        credentials = {
            name: value for name, value in settings.items() if value is not None
        }
        return cls(
            spark,
            url,
            credentials,
            int(spark.conf.get(f"{CONFIG_PREFIX}.connections", str(cls.connections))),
        )

    @classmethod
    def in_process(cls, spark: SparkSession) -> Database:
        """Create an empty in-memory Derby database for testing. Requires a local session."""
        if not is_local(spark.sparkContext.master):
            raise RuntimeError(
                f"set {CONFIG_PREFIX}.url to a database that every executor can reach"
            )
        log.warning("using an in-memory database that only this process sees")
        system = spark._jvm.java.lang.System
        if system.getProperty("derby.stream.error.method") is None:
            system.setProperty(
                "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
            )
        return cls(spark, f"jdbc:derby:memory:reeltally_{uuid4().hex};create=true")

    @property
    def dialect(self) -> Dialect:
        """The SQL dialect, inferred from the JDBC URL."""
        subprotocol = self.url.split(":")[1]
        if subprotocol not in DIALECTS:
            raise ValueError(
                f"the SQL of {subprotocol} databases is not known, only that of {', '.join(DIALECTS)}"
            )
        return DIALECTS[subprotocol]

    def create_table(self, table: Table) -> None:
        """Create a table with its primary key and NOT NULL constraints if it does not exist."""
        with self._connection() as connection:
            if connection.has_table(table.name):
                return
            column_defs = [
                f"{connection.quote(name)} BIGINT NOT NULL"
                for name in _get_checksum_columns(table)
            ] + [
                f"{connection.quote(name)} {_sql_type(table, name)}{'' if name in table.optional else ' NOT NULL'}"
                for name in table.columns
            ]
            primary_key = connection.quote(*_get_checksum_columns(table), *table.key)
            connection.execute(
                f"CREATE TABLE {table.name} ({', '.join(column_defs)}, PRIMARY KEY ({primary_key}))"
            )

    def insert_unseen(
        self,
        table: Table,
        df: DataFrame,
        rows_per_transaction: int = ROWS_PER_TRANSACTION,
    ) -> None:
        """Insert rows whose key is not yet in the table. Rerunning after a failure inserts the remaining rows.

        For a fact table, existing keys are read only for the days in `df`. Spark retries tasks that are lost after
        committing, so tasks write to a staging table with no primary key. Staged rows are then deduplicated and
        inserted into the target table, batched by checksum range to keep each transaction small.
        """
        existing_df = self.read(table)
        if table.day:
            existing_df = existing_df.filter(
                day_partition_filter(get_distinct_days(df, table.day), table.day)
            )
        new_df = materialize(
            df.select(*table.columns).join(existing_df, list(table.key), "left_anti")
        )
        num_transactions = math.ceil(new_df.count() / rows_per_transaction)
        if not num_transactions:
            return
        staging = f"staged_{uuid4().hex[:20]}"
        stride = math.ceil(_CHECKSUM_RANGE / num_transactions)
        try:
            self._stage(table, new_df, staging)
            with self._connection() as connection:
                connection.execute(
                    f"CREATE INDEX {staging}_i ON {staging} ({connection.quote(CHECKSUM_COLUMN)})"
                )
                for start in range(0, _CHECKSUM_RANGE, stride):
                    connection.execute(
                        _build_insert_from_staging(
                            table,
                            staging,
                            connection.quote,
                            range(start, start + stride),
                        )
                    )
        finally:
            with self._connection() as connection:
                if connection.has_table(staging):
                    connection.execute(f"DROP TABLE {staging}")

    def read(self, table: Table) -> DataFrame:
        """Read a table in parallel over all connections, with predicate pushdown and column pruning."""
        return self._read(table.name, CHECKSUM_COLUMN, range(_CHECKSUM_RANGE)).select(
            *table.columns
        )

    def query(
        self,
        sql: str,
        split_by: str | None = CHECKSUM_COLUMN,
        spread: range = range(_CHECKSUM_RANGE),
    ) -> DataFrame:
        """Run a SELECT statement in the database's own dialect. It is wrapped in a subquery, so it is read-only.

        The read is partitioned on the integer column `split_by`, with `spread` as its approximate bounds. The
        default is `key_checksum`, which every table has and the statement must then select. If `split_by` is None,
        a single connection reads everything, which is only suitable for small results.
        """
        return self._read(f"({sql}) query_result", split_by, spread)

    def _read(self, source: str, split_by: str | None, spread: range) -> DataFrame:
        partition_options = {
            "partitionColumn": split_by,
            "lowerBound": spread.start,
            "upperBound": spread.stop,
        }
        reader = self.spark.read.format("jdbc").options(
            **self._options(source), fetchsize=10_000
        )
        return reader.options(**partition_options if split_by else {}).load()

    def _stage(self, table: Table, df: DataFrame, staging: str) -> None:
        # Some databases reject the nulls Spark sends for string columns, so stage them as a flag and an empty string.
        null_flags = {
            _absent(name): F.isnull(name).cast("int") for name in table.optional
        }
        checksums = {
            name: F.crc32(column)
            for name, column in _get_checksum_columns(table).items()
        }
        staged_df = df.withColumns(checksums | null_flags).fillna("")
        sorted_df = staged_df.repartition(
            self.connections, CHECKSUM_COLUMN
        ).sortWithinPartitions(CHECKSUM_COLUMN, *table.key)
        varchar_types = ", ".join(
            f"{name} {_sql_type(table, name)}" for name in table.limits
        )
        options = self._options(staging) | {
            "createTableColumnTypes": varchar_types,
            "batchsize": 10_000,
        }
        sorted_df.write.format("jdbc").options(**options).save()

    def _options(self, table_name: str) -> dict:
        return {
            "url": self.url,
            "dbtable": table_name,
            "numPartitions": self.connections,
            **self.credentials,
        }

    @contextmanager
    def _connection(self) -> Iterator[_Connection]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.credentials.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield _Connection(connection)


class _Connection:
    """An open JDBC connection, for the statements that Spark's reader and writer cannot issue."""

    def __init__(self, connection) -> None:
        self._connection = connection
        self._metadata = connection.getMetaData()

    def quote(self, *names: str) -> str:
        quote_char = self._metadata.getIdentifierQuoteString()
        return ", ".join(f"{quote_char}{name}{quote_char}" for name in names)

    def has_table(self, name: str) -> bool:
        normalized_name = (
            name.upper() if self._metadata.storesUpperCaseIdentifiers() else name
        )
        catalog = self._connection.getCatalog()
        schema = self._connection.getSchema()
        with closing(
            self._metadata.getTables(catalog, schema, normalized_name, None)
        ) as result_set:
            return result_set.next()

    def execute(self, sql: str) -> None:
        with closing(self._connection.createStatement()) as statement:
            statement.execute(sql)


def _build_insert_from_staging(
    table: Table, staging: str, quote: Callable[..., str], checksums: range
) -> str:
    columns = [*_get_checksum_columns(table), *table.columns]
    select_list = ", ".join(
        (
            f"CASE WHEN {quote(_absent(name))} = 0 THEN {quote(name)} END"
            if name in table.optional
            else quote(name)
        )
        for name in columns
    )
    predicate = f"{quote(CHECKSUM_COLUMN)} >= {checksums.start} AND {quote(CHECKSUM_COLUMN)} < {checksums.stop}"
    return f"INSERT INTO {table.name} ({quote(*columns)}) SELECT DISTINCT {select_list} FROM {staging} WHERE {predicate}"


def _get_checksum_columns(table: Table) -> dict[str, str]:
    """Map each of the table's checksum columns to the ID column it is computed from."""
    other_key_columns = (
        name for name in table.key if name not in (table.entity, table.day)
    )
    return {CHECKSUM_COLUMN: table.entity} | {
        f"{name}_checksum": name for name in other_key_columns
    }


def _absent(column: str) -> str:
    return f"{column}_absent"


def _sql_type(table: Table, column: str) -> str:
    # Some databases measure length in UTF-16 code units, and one code point can take two.
    return (
        f"VARCHAR({2 * table.limits[column]})"
        if column in table.limits
        else table.columns[column].upper()
    )
