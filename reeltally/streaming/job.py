"""Base class for streaming jobs, with shared logic for reading landing files and replaying historical data."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reeltally.operators.reshape import union_by_name
from reeltally.schemas import Table
from reeltally.session import run_concurrently
from reeltally.sources.scratch import cached, make_scratch_folder
from reeltally.sources.tables import read_table

_ARRIVAL_COLUMN = "arrived_at"


class StreamJob(ABC):
    """A job that streams Parquet files from `landing_dir/NAME`, with one folder for each of its `inputs`.

    Spark can reprocess the last micro-batch after a restart, so every job must be idempotent.
    """

    inputs: Sequence[Table]

    # Whether to cache each micro-batch while it is processed. Worthwhile when `prepare` parses JSON.
    caches_batches = False

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Parse, filter and project the input streams into a single stream."""
        return union_by_name(streams)

    @abstractmethod
    def absorb(self, batch_df: DataFrame) -> None:
        """Update the job's tables with one micro-batch of prepared rows."""

    def start(
        self,
        spark: SparkSession,
        landing_dir: str,
        checkpoint_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from `checkpoint_dir`.

        `every` is the trigger interval, such as `5 minutes`. If omitted, process all available data and stop.
        """
        rate_limit_options = (
            {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
        )
        paths = {table: f"{landing_dir}/{table.name}" for table in self.inputs}
        streams = [
            spark.readStream.schema(table.ddl)
            .options(**rate_limit_options)
            .parquet(path)
            for table, path in paths.items()
        ]
        # `maxFilesPerTrigger` can split a bundle across micro-batches, and files from the same write are unordered.
        may_split_bundles = (
            files_per_batch is not None and _ARRIVAL_COLUMN in self.inputs[0].columns
        )

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            if may_split_bundles:
                landing_dfs = (
                    spark.read.schema(table.ddl).parquet(path)
                    for table, path in paths.items()
                )
                batch_df = self.prepare(
                    *(_read_rows_up_to_batch(df, batch_df) for df in landing_dfs)
                )
            with cached(batch_df) if self.caches_batches else nullcontext():
                self.absorb(batch_df)

        stream_df = (
            streams[0].select(_ARRIVAL_COLUMN, _landed_at())
            if may_split_bundles
            else self.prepare(*streams)
        )
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = stream_df.writeStream.foreachBatch(process_batch)
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def replay(self, spark: SparkSession, folder: str, deliveries: int = 2) -> None:
        """Replay the tables in `folder` through the job in arrival order, for example to run a backfill.

        The input is split into `deliveries` chunks. The job stops after each and resumes from its checkpoint.
        """
        scratch_dir = make_scratch_folder(spark, "replay")
        landing_dir = f"{scratch_dir}/landing"
        input_chunks = run_concurrently(
            spark,
            (
                partial(_split_by_arrival, spark, folder, table, deliveries)
                for table in self.inputs
            ),
        )
        for chunk_dfs in zip(*input_chunks):
            writes = (
                partial(
                    df.write.mode("append").parquet,
                    f"{landing_dir}/{table.name}",
                    compression="zstd",
                )
                for table, df in zip(self.inputs, chunk_dfs)
            )
            run_concurrently(spark, writes)
            self.start(
                spark, landing_dir, f"{scratch_dir}/checkpoint"
            ).awaitTermination()


def _landed_at() -> Column:
    return F.unix_millis("_metadata.file_modification_time").alias("landed_at")


def _read_rows_up_to_batch(landing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the batch's rows, plus rows from pending files up to the batch's latest arrival time.

    Later batches reprocess the extra rows, which is safe because jobs are idempotent.
    """
    max_arrived_at, min_landed_at = batch_df.agg(
        F.max(_ARRIVAL_COLUMN).cast("string"), F.min("landed_at")
    ).first()
    # Files are consumed in modification time order, so older ones are already processed and can be pruned.
    pending_df = landing_df.filter(_landed_at() >= F.lit(min_landed_at).cast("bigint"))
    return pending_df.filter(
        F.col(_ARRIVAL_COLUMN) <= F.lit(max_arrived_at).cast("timestamp_ntz")
    )


def _split_by_arrival(
    spark: SparkSession, folder: str, table: Table, parts: int
) -> list[DataFrame]:
    """Split a table by arrival order into contiguous chunks of roughly equal size."""
    df = read_table(spark, folder, table)
    order_col = "response_id" if "response_id" in table.columns else _ARRIVAL_COLUMN
    quantiles = F.percentile_approx(order_col, [(i + 1) / parts for i in range(parts)])
    # Collect timestamps as strings to avoid Python's local time zone conversion.
    upper_bounds = df.agg(quantiles.cast("array<string>")).first()[0] or []
    exceeds_bound_flags = (
        (F.col(order_col) > F.lit(bound).cast(table.columns[order_col])).cast("int")
        for bound in upper_bounds[:-1]
    )
    chunk_index = sum(exceeds_bound_flags, F.lit(0))
    return [df.filter(chunk_index == i) for i in range(parts)]
