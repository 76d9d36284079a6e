"""Utilities for running this package's Python functions in Spark tasks."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Number of rows converted to Python objects at a time.
_ROWS_PER_BATCH = 256


def ensure_importable_on_workers(spark: SparkSession) -> None:
    """Add the library to `PYTHONPATH` so local Python workers can import it even if it is not installed.

    Remote workers get it from `--py-files` or their own installation.
    """
    environment = spark.sparkContext.environment
    existing_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(
        dict.fromkeys([*existing_paths, str(Path(__file__).resolve().parents[2])])
    )


def map_rows(
    df: DataFrame, func: Callable[..., tuple], input_cols: list[str], output_schema: str
) -> DataFrame:
    """Replace `input_cols` in each row with the result of `func`, a tuple matching the DDL `output_schema`.

    Rows are transferred in Arrow batches, and the other columns pass through without conversion.
    """
    ensure_importable_on_workers(df.sparkSession)
    passthrough_fields = [field for field in df.schema if field.name not in input_cols]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(output_schema)])
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
                chunk = batch.slice(start, _ROWS_PER_BATCH)
                results = zip(
                    *map(func, *(chunk[name].to_pylist() for name in input_cols))
                )
                yield pa.record_batch(
                    [*(chunk[field.name] for field in passthrough_fields), *results],
                    schema=arrow_schema,
                )

    return df.mapInArrow(map_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[tuple]], output_schema: str
) -> DataFrame:
    """Apply `func` to each non-empty Arrow batch. It must yield tuples of columns matching the DDL `output_schema`.

    A scalar string, integer or None in place of a column is repeated for every row.
    """
    ensure_importable_on_workers(df.sparkSession)
    schema = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(schema)

    def build_record_batch(columns: tuple) -> pa.RecordBatch:
        scalar_mask = [isinstance(column, str | int | None) for column in columns]
        num_rows = len(columns[scalar_mask.index(False)])
        arrays = [
            pa.repeat(pa.scalar(column, field.type), num_rows) if is_scalar else column
            for column, field, is_scalar in zip(columns, arrow_schema, scalar_mask)
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            build_record_batch(columns)
            for batch in batches
            if batch.num_rows
            for columns in func(batch)
        )

    return df.mapInArrow(map_partition, schema)


def spread(df: DataFrame, *key: str) -> DataFrame:
    """Repartition across all shuffle partitions so that Spark does not coalesce small but compute-heavy data."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )
