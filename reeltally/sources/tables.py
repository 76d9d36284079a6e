"""Read a job's input tables from a single folder."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reeltally import schemas
from reeltally.schemas import Table
from reeltally.sources import files
from reeltally.sources.buckets import find_bucketed_database


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read `NAME.parquet` from a folder, falling back to `NAME`, to support both exports and a live warehouse.

    An open bucketed warehouse is read through the catalog so that Spark can use its bucketing.
    """
    path = f"{folder}/{table.name}"
    if files.exists(spark, f"{path}.parquet"):
        path = f"{path}.parquet"
    elif table in schemas.WAREHOUSE_TABLES and (
        database := find_bucketed_database(spark, folder)
    ):
        return spark.table(f"`{database}`.{table.name}").select(*table.columns)
    return spark.read.schema(table.ddl).parquet(path).select(*table.columns)


def read_tables(
    spark: SparkSession, folder: str, tables: Iterable[Table]
) -> dict[Table, DataFrame]:
    """Read multiple tables from a folder."""
    return {table: read_table(spark, folder, table) for table in tables}


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema. Spark optimizes away joins and unions with it."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in table.columns.items()
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def _table_property(table: Table) -> cached_property:
    return cached_property(
        lambda tables: read_table(tables.spark, tables.folder, table)
    )


@dataclass
class Tables:
    """Lazy access to a folder's Parquet tables by name. Only the tables that a job accesses need to exist."""

    spark: SparkSession
    folder: str

    watchlists = _table_property(schemas.WATCHLISTS)
    channel_responses = _table_property(schemas.CHANNEL_RESPONSES)
    playlist_pages = _table_property(schemas.PLAYLIST_PAGES)
    video_responses = _table_property(schemas.VIDEO_RESPONSES)
    bundle_channels = _table_property(schemas.BUNDLE_CHANNELS)
    bundle_videos = _table_property(schemas.BUNDLE_VIDEOS)
    channel_details = _table_property(schemas.CHANNEL_DETAILS)
    channel_evolution = _table_property(schemas.CHANNEL_EVOLUTION)
    video_statics = _table_property(schemas.VIDEO_STATICS)
    video_variables = _table_property(schemas.VIDEO_VARIABLES)
    stop_words = _table_property(schemas.STOP_WORDS)
    dashboard_selections = _table_property(schemas.DASHBOARD_SELECTIONS)
