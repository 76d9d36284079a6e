"""Metadata for warehouses bucketed by channel and video. Spark can only use bucketing through catalog tables."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession

from reeltally.sources import files

_BUCKETS = "_BUCKETS"


def read_bucket_count(spark: SparkSession, warehouse_path: str) -> int | None:
    """Return the bucket count the warehouse was created with, or None if it is not bucketed."""
    metadata_path = f"{warehouse_path}/{_BUCKETS}"
    return (
        int(files.read_text(spark, metadata_path))
        if files.exists(spark, metadata_path)
        else None
    )


def write_bucket_count(
    spark: SparkSession, warehouse_path: str, num_buckets: int
) -> None:
    """Persist the bucket count in the warehouse folder, for any catalog that registers the warehouse later."""
    files.write_text(spark, f"{warehouse_path}/{_BUCKETS}", str(num_buckets))


def get_database_location(spark: SparkSession, warehouse_path: str) -> str:
    """Return the database location used to register the warehouse in a catalog."""
    return files.get_qualified_path(spark, f"{warehouse_path}/_database")


def find_bucketed_database(spark: SparkSession, warehouse_path: str) -> str | None:
    """Return the warehouse's database name, or None if it is not bucketed or not in the session's catalog."""
    if read_bucket_count(spark, warehouse_path) is None:
        return None
    names_by_location = {
        files.get_qualified_path(spark, unquote(db.locationUri)): db.name
        for db in spark.catalog.listDatabases()
    }
    return names_by_location.get(get_database_location(spark, warehouse_path))
