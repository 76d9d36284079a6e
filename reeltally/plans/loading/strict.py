"""Strict loading: each bundle's facts are loaded atomically, as in a database transaction."""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.days import get_distinct_days
from reeltally.operators.joins import join_skewed
from reeltally.operators.picks import first_by
from reeltally.operators.reshape import union_by_name
from reeltally.plans.loading.rules import rejection_reason
from reeltally.plans.sandbox import Sandbox
from reeltally.schemas import (
    CHANNEL_EVOLUTION,
    DAY,
    FACT_TABLES,
    VIDEO_VARIABLES,
    Table,
)
from reeltally.session import run_concurrently
from reeltally.sources.bundles import LinesByTable, read_bundles
from reeltally.sources.journal import Journal
from reeltally.sources.quarantine import Quarantine
from reeltally.sources.scratch import materialize
from reeltally.sources.tables import read_table
from reeltally.sources.warehouse import Warehouse

# Reasons for rejecting a bundle, most severe first.
REJECTION_OUTCOMES = ("invalid", "repeated", "conflict")
LOADED = "loaded"

_FACT_KEY = ["table_name", "entity_id", DAY]
_FACT_COUNT_COLUMNS = {
    CHANNEL_EVOLUTION: "channel_facts",
    VIDEO_VARIABLES: "video_facts",
}


def load_strictly(
    lines_by_table: LinesByTable, warehouse: Warehouse, quarantine: Quarantine
) -> DataFrame:
    """Load each bundle file's facts in arrival order, and return its `outcome` and inserted fact counts.

    A bundle is rejected as `invalid` if any fact fails validation, as `repeated` if it has a duplicate key, and as a
    `conflict` if a key is already stored or was loaded from an earlier bundle. One violating row per rejected bundle
    is quarantined. If a load is interrupted while writing, the next strict load completes it first.
    """
    spark = warehouse.spark

    def map_fact_tables(func: Callable, *args: object) -> list:
        return run_concurrently(
            spark, (partial(func, table, *args) for table in FACT_TABLES)
        )

    def build_claims(table: Table) -> DataFrame:
        return _build_key_claims(
            lines_by_table[table],
            warehouse[table].read(get_distinct_days(lines_by_table[table])),
            table,
        )

    def stage_rows(table: Table, results_df: DataFrame, entry: str) -> None:
        quarantine.add_lines(
            table, _get_violating_lines(results_df, lines_by_table[table], table)
        )
        accepted_df = lines_by_table[table].join(
            results_df.filter(F.isnull("offence")), "bundle_file", "left_semi"
        )
        accepted_df.select(*table.columns).write.parquet(f"{entry}/{table.name}")

    def append_staged_rows(table: Table, entry: str) -> None:
        accepted_df = read_table(spark, entry, table)
        warehouse[table].append_unseen(accepted_df, get_distinct_days(accepted_df))

    journal = Journal(
        spark,
        f"{warehouse.path}/_strict_loads",
        partial(map_fact_tables, append_staged_rows),
    )
    with warehouse.writing(FACT_TABLES), journal.change() as entry:
        results_df = _evaluate_bundles(
            materialize(union_by_name(map_fact_tables(build_claims)))
        )
        map_fact_tables(stage_rows, results_df, entry)

    inserted_counts = (
        F.when(F.isnull("offence"), F.col(name)).otherwise(0).alias(name)
        for name in _FACT_COUNT_COLUMNS.values()
    )
    return results_df.select(
        "bundle_file",
        F.coalesce("offence.outcome", F.lit(LOADED)).alias("outcome"),
        *inserted_counts,
    )


def _build_key_claims(
    bundle_df: DataFrame, existing_df: DataFrame, table: Table
) -> DataFrame:
    """Return the key claims: one row per bundle and fact key that it would insert."""
    claims_df = bundle_df.groupBy("bundle_file", *table.key).agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count("*").alias("lines"),
        F.max("row_id").alias("row_id"),
        F.min(F.when(rejection_reason(table).isNotNull(), F.col("row_id"))).alias(
            "invalid_row_id"
        ),
    )
    return (
        claims_df.join(
            existing_df.select(*table.key, F.lit(True).alias("stored")),
            list(table.key),
            "left",
        )
        .withColumnRenamed(table.key[0], "entity_id")
        .withColumn("table_name", F.lit(table.name))
    )


def _evaluate_bundles(claims_df: DataFrame) -> DataFrame:
    """Return one row per bundle with its fact counts and most severe violation (`offence`, null if accepted)."""
    row_violation = (
        F.when(
            F.isnotnull("invalid_row_id"),
            _violation_struct("invalid", "invalid_row_id"),
        )
        .when(F.col("lines") > 1, _violation_struct("repeated"))
        .when(F.col("stored"), _violation_struct("conflict"))
    )
    fact_counts = (
        F.sum(
            F.when(F.col("table_name") == table.name, F.col("lines")).otherwise(0)
        ).alias(name)
        for table, name in _FACT_COUNT_COLUMNS.items()
    )
    summary_df = materialize(
        claims_df.groupBy("bundle_file").agg(
            F.min("arrived_at").alias("arrived_at"),
            F.min(row_violation).alias("own_offence"),
            *fact_counts,
        )
    )
    valid_bundles_df = summary_df.filter(F.isnull("own_offence")).select(
        "bundle_file", "arrived_at"
    )
    valid_claims_df = claims_df.select("bundle_file", *_FACT_KEY, "row_id").join(
        valid_bundles_df, "bundle_file"
    )
    results_df = summary_df.join(
        union_by_name(
            _find_conflicting_bundles(
                materialize(_deduplicate_conflicts(valid_claims_df))
            )
        ),
        "bundle_file",
        "left",
    )
    return materialize(
        results_df.withColumn("offence", F.coalesce("own_offence", "offence"))
    )


def _deduplicate_conflicts(claims_df: DataFrame) -> DataFrame:
    """Keep the claims on one key per set of conflicting bundles, as the set's other keys give the same outcome.

    This is the last shuffle of fact data, however long the conflict chain. A key has at most one claim per bundle.
    """
    claims_array = F.sort_array(
        F.collect_list(F.struct("bundle_file", "arrived_at", "row_id"))
    ).alias("claimants")
    conflicts_df = (
        claims_df.groupBy(*_FACT_KEY).agg(claims_array).filter(F.size("claimants") > 1)
    )
    deduplicated_df = first_by(
        conflicts_df.withColumn("bundles", F.col("claimants.bundle_file")),
        ["bundles"],
        _FACT_KEY,
    )
    return deduplicated_df.select(*_FACT_KEY, F.inline("claimants"))


def _find_conflicting_bundles(claims_df: DataFrame) -> Iterator[DataFrame]:
    """Yield the otherwise valid bundles that share a key with an earlier accepted bundle.

    A bundle that is earliest for all its keys is accepted, and later bundles sharing those keys are rejected. A bundle
    blocked only by other blocked bundles is re-evaluated in the next iteration, which excludes those already resolved.
    """
    pending_claims_df = claims_df
    while True:
        conflicts_df = (
            pending_claims_df.groupBy(*_FACT_KEY)
            .agg(
                F.min(F.struct("arrived_at", "bundle_file")).bundle_file.alias(
                    "leader"
                ),
                F.count("*").alias("rivals"),
            )
            .filter(F.col("rivals") > 1)
        )
        blocked_claims_df = materialize(
            join_skewed(pending_claims_df, conflicts_df, _FACT_KEY).filter(
                F.col("bundle_file") != F.col("leader")
            )
        )
        blocked_bundles_df = blocked_claims_df.select(
            F.col("bundle_file").alias("leader"), F.lit(True).alias("leader_waits")
        ).distinct()
        results_df = materialize(
            join_skewed(blocked_claims_df, blocked_bundles_df, ["leader"], "left")
            .groupBy("bundle_file")
            .agg(
                F.min(
                    F.when(F.isnull("leader_waits"), _violation_struct("conflict"))
                ).alias("offence")
            )
        )
        yield results_df.dropna(subset="offence")
        unresolved_df = results_df.filter(F.isnull("offence"))
        if unresolved_df.isEmpty():
            return
        pending_claims_df = claims_df.join(unresolved_df, "bundle_file", "left_semi")


def _violation_struct(outcome: str, row_id_col: str = "row_id") -> Column:
    severity_rank = F.lit(REJECTION_OUTCOMES.index(outcome)).alias("gravity")
    return F.struct(
        severity_rank,
        F.lit(outcome).alias("outcome"),
        "table_name",
        F.col(row_id_col).alias("row_id"),
    )


def _get_violating_lines(
    results_df: DataFrame, bundle_df: DataFrame, table: Table
) -> DataFrame:
    violations_df = results_df.filter(F.col("offence.table_name") == table.name).select(
        "bundle_file",
        "offence.row_id",
        F.concat(F.lit("bundle_refused:"), "offence.outcome").alias("reason"),
    )
    return bundle_df.join(violations_df, ["bundle_file", "row_id"])


def bulk_load_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Run a strict load into a copy of the fact tables, and return each bundle's outcome."""
    sandbox = Sandbox(spark)
    warehouse = sandbox.copy_warehouse(folder, FACT_TABLES)
    return load_strictly(
        read_bundles(spark, folder, FACT_TABLES), warehouse, sandbox.quarantine
    )
