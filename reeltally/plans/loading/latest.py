"""Maintain a table of each video's latest counters by upserting bundles into it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.days import get_distinct_days, day_partition_filter
from reeltally.operators.reshape import union_by_name
from reeltally.operators.series import get_latest_snapshots
from reeltally.plans.loading.rules import ARRIVAL_ORDER, filter_valid_lines
from reeltally.plans.sandbox import Sandbox
from reeltally.schemas import DAY, VIDEO_COUNTERS, VIDEO_VARIABLES, Table
from reeltally.sources.releases import Releases
from reeltally.sources.tables import Tables, create_empty_df

# Each row tracks its source bundle row so that older data cannot overwrite it. Warehouse facts have no source row.
VIDEO_LATEST = Table(
    "video_latest",
    {
        **VIDEO_VARIABLES.columns,
        "arrived_at": "timestamp_ntz",
        "row_id": "bigint",
        "was_stored": "boolean",
    },
    key=("video_id",),
)


@dataclass(frozen=True)
class LatestCounters:
    """Latest counters, one row per video. Daily bundles update nearly every video, so each merge writes a full release."""

    releases: Releases

    def start(self, facts_df: DataFrame) -> None:
        """Reinitialize the table from each video's latest stored fact."""
        latest_df = get_latest_snapshots(facts_df, "video_id").withColumn(
            "was_stored", F.lit(True)
        )
        self._write(
            union_by_name(
                [create_empty_df(facts_df.sparkSession, VIDEO_LATEST), latest_df]
            )
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch of bundle rows. The merge is idempotent and independent of batch order.

        The latest day is kept. Within a day, bundle rows override the stored fact, and later arrivals override earlier ones.
        """
        updates_df = filter_valid_lines(batch_df, VIDEO_VARIABLES).withColumn(
            "was_stored", F.lit(False)
        )
        merged_df = (
            self._stored()
            .unionByName(updates_df.select(*VIDEO_LATEST.columns))
            .groupBy("video_id")
            .agg(
                F.max(F.struct(DAY, *ARRIVAL_ORDER, *VIDEO_COUNTERS)).alias("winner"),
                F.bool_or("was_stored").alias("was_stored"),
            )
        )
        self._write(merged_df.select("video_id", "winner.*", "was_stored"))

    def read(self) -> DataFrame:
        """Return each video's latest counters and merge outcome: `inserted`, `updated` or `kept`."""
        outcome = (
            F.when(~F.col("was_stored"), "inserted")
            .when(F.isnotnull("row_id"), "updated")
            .otherwise("kept")
        )
        return self._stored().select(*VIDEO_VARIABLES.columns, outcome.alias("outcome"))

    def _stored(self) -> DataFrame:
        return self.releases.spark.read.schema(VIDEO_LATEST.ddl).parquet(
            self.releases.current(VIDEO_LATEST.name)
        )

    def _write(self, df: DataFrame) -> None:
        with self.releases.publish() as release_path:
            df.select(*VIDEO_LATEST.columns).write.parquet(
                f"{release_path}/{VIDEO_LATEST.name}"
            )


def video_latest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize from the stored facts, upsert the bundles in two batches by arrival day, and return the table."""
    tables = Tables(spark, folder)
    counters = LatestCounters(Releases(spark, Sandbox(spark).path))
    counters.start(tables.video_variables)
    bundle_df = tables.bundle_videos.withColumn("arrival_day", F.to_date("arrived_at"))
    days = get_distinct_days(bundle_df, "arrival_day")
    for batch_days in (days[: len(days) // 2], days[len(days) // 2 :]):
        counters.merge(
            bundle_df.filter(day_partition_filter(batch_days, "arrival_day"))
        )
    return counters.read()
