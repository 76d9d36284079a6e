"""Helpers for building small test tables and comparing results."""

from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reeltally import schemas

INPUT_TABLES = (
    schemas.WATCHLISTS,
    schemas.CHANNEL_RESPONSES,
    schemas.PLAYLIST_PAGES,
    schemas.VIDEO_RESPONSES,
    schemas.BUNDLE_CHANNELS,
    schemas.BUNDLE_VIDEOS,
    *schemas.WAREHOUSE_TABLES,
    schemas.STOP_WORDS,
    schemas.DASHBOARD_SELECTIONS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def day(day_number):
    """Return the date for a day number, where day 1 is 2023-01-01."""
    return date(2022, 12, 31) + timedelta(days=day_number)


def make_timestamp(day_number, minutes=0):
    return datetime(2022, 12, 31) + timedelta(days=day_number, minutes=minutes)


def make_arrow_table(table, rows):
    """Build an Arrow table from tuples in column order or from dicts. Missing columns are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def populate_warehouse(warehouse, rows_by_table):
    """Append rows to the tables of a warehouse."""
    for table, rows in rows_by_table.items():
        warehouse[table].append(make_dataframe(warehouse.spark, table, rows))


def write_tables(folder, rows_by_table):
    """Write all input tables to a folder as Parquet. Tables missing from `rows_by_table` are written empty."""
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            f"{folder}/{table.name}.parquet",
        )
    return str(folder)


def make_channel_row(row_id, channel_id, day_number, views=1, **overrides):
    """Build a `bundle_channels` row with valid defaults, then apply `overrides`."""
    details = {
        "channel_id": channel_id,
        "channel_name": "name",
        "created_on": day(-100),
        "upload_playlist": "list",
    }
    return (
        _make_bundle_metadata(row_id, day_number)
        | details
        | {"views": views, "subscribers": 1, "video_nr": 1}
        | overrides
    )


def make_video_row(row_id, video_id, day_number, views=1, **overrides):
    """Build a `bundle_videos` row with valid defaults, then apply `overrides`."""
    details = {
        "channel_id": "c",
        "video_id": video_id,
        "created_on": day(0),
        "title": "t",
        "descr": "d",
        "duration": 1,
    }
    return (
        _make_bundle_metadata(row_id, day_number)
        | details
        | {"view_count": views, "like_count": 0, "comment_count": 0}
        | overrides
    )


def _make_bundle_metadata(row_id, day_number):
    metadata = {
        "row_id": row_id,
        "bundle_file": f"bundle {day_number}",
        "snapshot_day": day(day_number),
    }
    return metadata | {
        "arrived_at": make_timestamp(day_number + 1),
        "extraction_day": day(day_number),
    }


def run_sql(folder, sql):
    """Run a DuckDB query over the tables in a folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, nulls first."""
    rows = (tuple(row) for row in df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order and float rounding."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(
                expected_col
            ), f"{field.name}: {actual_col.combine_chunks().diff(expected_col.combine_chunks())[:500]}"


def get_data_file_mtimes(path):
    """Map each data file under a local directory to its modification time."""
    return {
        str(file): file.stat().st_mtime_ns
        for file in Path(path.removeprefix("file:")).rglob("part-*")
    }


def corrupt_files(paths):
    for path in paths:
        with open(path, "w") as file:
            file.write("made up for the test: reading this would fail")


def get_final_plan(df):
    """Execute a DataFrame and return its physical plan after adaptive query execution (AQE)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def stopping_at(owner, method, when=lambda *args: True):
    """Simulate a crash in `method` when its positional arguments satisfy `when`, and expect the block to raise."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise InterruptedError("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
