"""Pre-load data quality checks and profiling for bundles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.constraints import Check, find_violations, missing, too_long
from reeltally.operators.days import latest_day
from reeltally.operators.joins import join_skewed
from reeltally.operators.reshape import union_by_name
from reeltally.plans.loading.rules import get_required_bundle_columns
from reeltally.plans.sandbox import Sandbox
from reeltally.schemas import (
    BUNDLE_CHANNELS,
    BUNDLE_VIDEOS,
    CHANNEL_TABLES,
    FACT_TABLES,
    VIDEO_TABLES,
    Table,
)
from reeltally.sources.bundles import LinesByTable, read_bundles
from reeltally.sources.tables import read_table


def find_column_violations(bundle_df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return the `missing` and `too_long` violations in raw, uncleaned bundle rows destined for `tables`."""
    required_cols = dict.fromkeys(
        name for table in tables for name in get_required_bundle_columns(table)
    )
    max_lengths = {
        name: limit for table in tables for name, limit in table.limits.items()
    }
    return find_violations(
        bundle_df, "row_id", missing(required_cols) + too_long(max_lengths)
    )


def find_key_violations(
    bundle_df: DataFrame, existing_df: DataFrame, fact_table: Table
) -> DataFrame:
    """Return bundle rows whose fact key is duplicated (`repeated_key`) or already in the table (`stored_key`)."""
    key_cols = list(fact_table.key)
    entity_col = fact_table.key[0]
    keys_df = bundle_df.select("row_id", *key_cols).dropna()
    is_duplicate = F.col("offers") > 1
    is_stored = (F.col("offers") > 0) & (F.col("holders") > F.col("offers"))
    conflicts_df = (
        union_by_name([keys_df, existing_df.select(*key_cols)])
        .groupBy(*key_cols)
        .agg(F.count("row_id").alias("offers"), F.count("*").alias("holders"))
        .filter(is_duplicate | is_stored)
    )
    checks = [
        Check("repeated_key", entity_col, is_duplicate),
        Check("stored_key", entity_col, is_stored),
    ]
    return find_violations(
        join_skewed(keys_df, conflicts_df, key_cols), "row_id", checks
    )


def profile(lines_by_table: LinesByTable) -> DataFrame:
    """Count rows, distinct rows and null values per table and `snapshot_day`."""

    def profile_table(table: Table, df: DataFrame) -> DataFrame:
        null_count = sum(F.isnull(name).cast("int") for name in table.columns)
        # Text columns dominate the row size, and a row hash distinguishes rows just as well.
        group_cols = (
            [_row_hash(table).alias("digest")]
            if "descr" in table.columns
            else table.columns
        )
        return (
            df.groupBy("snapshot_day", *group_cols, null_count.alias("nulls"))
            .count()
            .groupBy(F.lit(table.name).alias("table_name"), "snapshot_day")
            .agg(
                F.sum("count").alias("row_count"),
                F.count("*").alias("distinct_rows"),
                F.sum(F.col("count") * F.col("nulls")).alias("null_cells"),
            )
        )

    return union_by_name(
        profile_table(table, df) for table, df in lines_by_table.items()
    )


def _row_hash(table: Table) -> Column:
    """Return a row's SHA-256 hash. Values are length-prefixed so nulls and shifted column boundaries cannot collide."""
    string_cols = (F.col(name).cast("string") for name in table.columns)
    encoded_cols = (
        F.coalesce(
            F.concat(F.octet_length(col).cast("string"), F.lit(":"), col), F.lit("-")
        )
        for col in string_cols
    )
    return F.unhex(F.sha2(F.concat(*encoded_cols), 256))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return all violations of the warehouse's key, required-column and length constraints in pending bundle rows."""

    def validate_source(
        source_table: Table, dim_table: Table, fact_table: Table
    ) -> DataFrame:
        bundle_df = read_table(spark, folder, source_table)
        existing_df = read_table(spark, folder, fact_table)
        violations_df = union_by_name(
            [
                find_column_violations(bundle_df, (dim_table, fact_table)),
                find_key_violations(bundle_df, existing_df, fact_table),
            ]
        )
        return violations_df.select(F.lit(source_table.name).alias("source_table"), "*")

    return union_by_name(
        [
            validate_source(BUNDLE_CHANNELS, *CHANNEL_TABLES),
            validate_source(BUNDLE_VIDEOS, *VIDEO_TABLES),
        ]
    )


def snapshot_folder_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write the bundles to a date-partitioned folder, write the latest day a second time, and profile the folder."""
    lines_by_table = read_bundles(spark, folder)
    bundle_store = Sandbox(spark).bundles
    bundle_store.write(lines_by_table)
    max_day = latest_day(
        union_by_name(
            lines_by_table[table].select("snapshot_day") for table in FACT_TABLES
        ),
        "snapshot_day",
    )
    bundle_store.write(
        {
            table: df.filter(F.col("snapshot_day") == max_day)
            for table, df in lines_by_table.items()
        }
    )
    return profile(bundle_store.read())
