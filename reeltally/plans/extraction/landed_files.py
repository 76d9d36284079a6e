"""Import plain JSON files into the four landing tables read by the extraction, and export those tables as files.

The source folder has one optional subfolder per table, with files nested at any depth:

    watchlists/news.json                                       one watchlist
    video_responses/run_day=2023-03-11/video_id=abc.json       one response body, possibly multiline
    playlist_pages/crawler-7.jsonl                             one response per line, as an object keyed by column

For a file containing a single body, the other columns are parsed from `name=value` path segments, which are separated
by `/` or `&` and may be percent-encoded. Values missing from the path or line are inferred: the fetch time from the
file's modification time, the run day from the fetch time, the requested ids from the body's first item, and the
response id from a hash of the file path and the known column values.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.parsing import parse_json_object
from reeltally.operators.days import get_distinct_days
from reeltally.operators.picks import first_by
from reeltally.operators.reshape import union_by_name, with_columns_evaluated_once
from reeltally.plans.extraction.responses import parse_responses
from reeltally.plans.extraction.watchlists import parse_watchlists
from reeltally.plans.sandbox import Sandbox
from reeltally.schemas import LANDED_TABLES, RESPONSE_LOGS, WATCHLISTS, Table
from reeltally.session import run_concurrently
from reeltally.sources import files
from reeltally.sources.quarantine import Quarantine
from reeltally.sources.scratch import materialize, workbench
from reeltally.sources.stored import StoredTable
from reeltally.sources.tables import read_table, read_tables
from reeltally.sources.text_files import TextFolder, percent_decode, write_whole_files

log = logging.getLogger(__name__)

# JSON paths at which a response body echoes the request parameters.
_REQUEST_FIELD_JSON_PATHS = {
    "playlist_id": "$.items[0].snippet.playlistId",
    "channel_id": "$.items[0].snippet.channelId",
    "video_id": "$.items[0].id",
}


def import_files(
    spark: SparkSession,
    source: str,
    landing_path: str,
    quarantine: Quarantine,
    run_day: date | None = None,
) -> None:
    """Import a folder of files, or a single watchlist file with any name, into the tables under `landing_path`.

    Bodies are stored verbatim, even if empty or malformed; the extraction validates them. The import is idempotent:
    a response is skipped if its id already exists for its run day, and watchlists are upserted, so an edited one
    replaces its previous version. `run_day` is the default for responses that do not specify one. Lines that are not
    JSON objects, and empty files whose run day cannot be inferred, are quarantined.
    """
    is_single_file = files.is_file(spark, source)
    if not is_single_file and {table.name for table in LANDED_TABLES}.isdisjoint(
        files.names(spark, source)
    ):
        raise FileNotFoundError(
            f"{source} has no subfolder {' or '.join(table.name for table in LANDED_TABLES)}"
        )

    def import_watchlists() -> None:
        texts = (
            _read_single_file(spark, source)
            if is_single_file
            else TextFolder(spark, f"{source}/watchlists").whole_files()
        )
        _upsert_watchlists(
            as_watchlists(texts),
            StoredTable(
                spark, landing_path, replace(WATCHLISTS, key=("watchlist_id",))
            ),
        )

    def import_responses(table: Table) -> None:
        responses = materialize(
            read_responses(TextFolder(spark, f"{source}/{table.name}"), table, run_day)
        )
        quarantine.add_files(table, responses)
        valid_responses = responses.filter(F.isnull("reason")).select(*table.columns)
        target = StoredTable(
            spark, landing_path, replace(table, key=("response_id",), day="run_day")
        )
        target.append_unseen(
            first_by(valid_responses, ["response_id"], ["fetched_at"]),
            get_distinct_days(valid_responses, "run_day"),
        )

    with workbench(spark):
        run_concurrently(
            spark,
            [
                import_watchlists,
                *(
                    partial(import_responses, table)
                    for table in RESPONSE_LOGS
                    if not is_single_file
                ),
            ],
        )
    for table in LANDED_TABLES:
        files.make_folder(spark, f"{landing_path}/{table.name}")
    log.info("imported %s into %s", source, landing_path)


def as_watchlists(texts: DataFrame) -> DataFrame:
    """Convert whole files to watchlist rows. `7.json` gets id 7; a non-numeric name gets a hash of the file path."""
    numeric_id = F.regexp_extract("file", r"^(0|-?[1-9]\d*)\.json\z", 1).try_cast(
        "bigint"
    )
    return texts.select(
        F.coalesce(numeric_id, F.xxhash64("file")).alias("watchlist_id"),
        F.col("text").alias("body"),
    )


def read_responses(
    folder: TextFolder, table: Table, run_day: date | None = None
) -> DataFrame:
    """Read a folder's responses into the log table's columns, plus the source `file` and a `reason` if invalid."""
    metadata_columns = [name for name in table.columns if name != "body"]
    bodies = folder.whole_files().withColumnRenamed("text", "body")
    bodies = bodies.withColumns(
        {name: _extract_path_value(name) for name in metadata_columns}
    )

    record_schema = f"struct<{','.join(f'{name}:string' for name in table.columns)}>"
    lines = with_columns_evaluated_once(
        folder.lines(), record=parse_json_object(F.col("text"), record_schema)
    )
    is_malformed = F.isnull("record")
    body = (
        F.when(is_malformed, F.col("text"))
        .otherwise(F.coalesce("record.body", F.lit("")))
        .alias("body")
    )
    fields = (F.col("record")[name].alias(name) for name in metadata_columns)
    lines = lines.select(
        "file",
        "modified_at",
        *fields,
        body,
        F.when(is_malformed, "not_json").alias("reason"),
    )

    responses = union_by_name([bodies, lines]).withColumns(
        {name: F.col(name).try_cast(table.columns[name]) for name in metadata_columns}
    )
    return _fill_missing_metadata(responses, table, run_day).select(
        *table.columns, "file", "reason"
    )


def export_files(tables: Mapping[Table, DataFrame], folder: str) -> None:
    """Export landing tables to a new folder in the format `import_files` reads. Null bodies become empty strings."""

    def export_table(table: Table) -> None:
        df = tables[table].fillna({"body": ""})
        path = f"{folder}/{table.name}"
        if table is WATCHLISTS:
            write_whole_files(
                df.selectExpr("concat(watchlist_id, '.json') AS name", "body AS text"),
                path,
            )
        else:
            # Cast the timestamp to a string to preserve microsecond precision.
            df.withColumn("fetched_at", F.col("fetched_at").cast("string")).write.json(
                f"{path}/responses.jsonl"
            )

    run_concurrently(
        next(iter(tables.values())).sparkSession,
        (partial(export_table, table) for table in tables),
    )


def read_landed_records(spark: SparkSession, landing_path: str) -> DataFrame:
    """Union the four landing tables. `entries` is each row's count of ids or items, or null if unparseable."""

    def read_records(table: Table) -> DataFrame:
        df = read_table(spark, landing_path, table)
        parsed = parse_watchlists(df) if table is WATCHLISTS else parse_responses(df)
        entry_count = (
            F.array_size("entries" if table is WATCHLISTS else "items")
            .cast("bigint")
            .alias("entries")
        )
        return parsed.select(
            F.lit(table.name).alias("source_table"), *table.columns, entry_count
        )

    record_id = F.coalesce("watchlist_id", "response_id").alias("record_id")
    request_columns = (
        "run_day",
        "fetched_at",
        "playlist_id",
        "page_token",
        "channel_id",
        "video_id",
    )
    return union_by_name(map(read_records, LANDED_TABLES)).select(
        "source_table", record_id, *request_columns, "body", "entries"
    )


def _read_single_file(spark: SparkSession, path: str) -> DataFrame:
    """Read one file directly, because Spark's readers skip some file names and treat others as glob patterns."""
    name = path.rpartition("/")[2]
    text = files.read_text(spark, path)
    return spark.range(0, 1, 1, 1).select(
        F.lit(name).alias("file"), F.lit(text).alias("text")
    )


def _upsert_watchlists(watchlists: DataFrame, target: StoredTable) -> None:
    with target.lease():
        target.recover()
        updates = materialize(watchlists.subtract(target.read()))
        if not updates.isEmpty():
            target.replace_all(
                target.read()
                .join(updates, "watchlist_id", "left_anti")
                .unionByName(updates)
            )


def _extract_path_value(name: str) -> Column:
    value = F.regexp_extract(
        "file", rf"(?:^|[/&]){name}=([^/&]*?)(?:[/&]|(?:\.json)?\z)", 1
    )
    return percent_decode(F.nullif(value, F.lit("")))


def _fill_missing_metadata(
    responses: DataFrame, table: Table, run_day: date | None
) -> DataFrame:
    resolved_day = F.coalesce(
        "run_day", F.lit(run_day), F.coalesce("fetched_at", "modified_at").cast("date")
    )
    request_fields = {
        name: F.coalesce(name, F.get_json_object("body", path), F.lit(""))
        for name, path in _REQUEST_FIELD_JSON_PATHS.items()
        if name in table.columns
    }
    inferred_fields = {
        # Exclude the file's modification time from the hash so that a copy of a dated file gets the same response id.
        "response_id": F.coalesce("response_id", F.xxhash64("file", *table.columns)),
        "fetched_at": F.coalesce(
            "fetched_at", "modified_at", F.col("run_day").cast("timestamp_ntz")
        ),
        "reason": F.coalesce("reason", F.when(F.isnull("run_day"), "undated")),
    }
    return responses.withColumns(
        {"run_day": resolved_day, **request_fields}
    ).withColumns(inferred_fields)


def landed_files_import(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the watchlists and responses through plain files and return the four re-imported tables."""
    sandbox = Sandbox(spark)
    export_files(read_tables(spark, folder, LANDED_TABLES), f"{sandbox.path}/files")
    import_files(
        spark, f"{sandbox.path}/files", f"{sandbox.path}/landing", sandbox.quarantine
    )
    return read_landed_records(spark, f"{sandbox.path}/landing")
