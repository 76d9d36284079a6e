"""Quarantine tables that store rejected records with the reason, so that nothing is silently dropped."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reeltally.schemas import BUNDLE_LINE_COLUMNS, WATCHLISTS, Table
from reeltally.sources.stored import StoredTable

# Sentinel `item_nr` for a record that represents an entire response. Items within a response are numbered from 1.
WHOLE_RESPONSE = 0

_REASON_COLUMN = {"reason": "string"}


@dataclass(frozen=True)
class Quarantine:
    """One table of rejected records per source. Quarantining a record again does not create a duplicate.

    Lines and responses are partitioned by day, so an append reads only the affected partitions, not the full history.
    """

    spark: SparkSession
    path: str

    def lines(self, table: Table) -> StoredTable:
        """Return the table of bundle lines rejected for a warehouse table, stored as is with an added `reason`."""
        columns = {**BUNDLE_LINE_COLUMNS, **table.columns, **_REASON_COLUMN}
        rejects = Table(
            table.name, columns, key=("bundle_file", "row_id"), day="snapshot_day"
        )
        return StoredTable(self.spark, self.path, rejects)

    def responses(self, log_table: Table) -> StoredTable:
        """Return the table of a log's invalid responses, with their raw `body`, and its invalid items as JSON."""
        columns = {
            "run_day": "date",
            "response_id": "bigint",
            "item_nr": "bigint",
            "body": "string",
            **_REASON_COLUMN,
        }
        rejects = Table(
            log_table.name, columns, key=("item_nr", "response_id"), day="run_day"
        )
        return StoredTable(self.spark, self.path, rejects)

    def watchlists(self) -> StoredTable:
        """Return the table of watchlists that could not be parsed, and whose channels were therefore not tracked."""
        columns = {**WATCHLISTS.columns, **_REASON_COLUMN}
        return StoredTable(
            self.spark,
            self.path,
            Table(WATCHLISTS.name, columns, key=("watchlist_id",)),
        )

    def files(self, log_table: Table) -> StoredTable:
        """Return the table of a log's import failures: the source `file` and the `body` of the line or file."""
        columns = {"file": "string", "body": "string", **_REASON_COLUMN}
        return StoredTable(
            self.spark,
            self.path,
            Table(f"{log_table.name}_files", columns, key=("body", "file")),
        )

    def add_lines(self, table: Table, validated_df: DataFrame) -> None:
        """Quarantine the lines with a non-null `reason`."""
        self.lines(table).append_unseen(_filter_rejected(validated_df))

    def add_responses(self, log_table: Table, validated_df: DataFrame) -> None:
        """Quarantine the responses and items with a non-null `reason`, deduplicating repeated deliveries."""
        rejects = self.responses(log_table)
        rejects.append_unseen(
            _filter_rejected(validated_df).select(*rejects.table.columns).distinct()
        )

    def add_watchlists(self, validated_df: DataFrame) -> None:
        """Quarantine the watchlists with a non-null `reason`."""
        self.watchlists().append_unseen(_filter_rejected(validated_df))

    def add_files(self, log_table: Table, validated_df: DataFrame) -> None:
        """Quarantine the imported lines and files with a non-null `reason`."""
        rejects = self.files(log_table)
        rejects.append_unseen(
            _filter_rejected(validated_df).select(*rejects.table.columns).distinct()
        )


def _filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(validated_df["reason"].isNotNull())
