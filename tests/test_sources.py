"""Tests for the storage layer: read/write round trips and recovery from interrupted writes."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from reeltally.schemas import (
    BUNDLE_VIDEOS,
    CHANNEL_DETAILS,
    CHANNEL_DIRECTORY,
    CHANNEL_EVOLUTION,
    VIDEO_DIRECTORY,
    VIDEO_STATICS,
    VIDEO_TABLES,
    VIDEO_VARIABLES,
)
from reeltally.sources import jdbc, marts
from reeltally.sources.bundles import read_bundles, split_lines
from reeltally.sources.marts import MartStore
from reeltally.sources.scratch import (
    materialize_with_cleanup,
    materialize,
    make_scratch_folder,
)
from reeltally.sources.stored import StoredTable
from reeltally.sources.tables import Tables
from reeltally.sources.warehouse import Warehouse
from tests.helpers import (
    make_arrow_table,
    get_data_file_mtimes,
    day,
    make_dataframe,
    collect_sorted_rows,
    settings,
    stopping_at,
    make_video_row,
)

FACTS = [("v", day(day_number), day_number, 0, 0) for day_number in (1, 2, 3)]
EDGE_CASE_CHARACTERS = st.sampled_from(",\t\"'\\\r\n #\0\ufeff\x85\u2028a😀")
EDGE_CASE_TEXT = st.text(
    EDGE_CASE_CHARACTERS | st.characters(codec="utf-8"), max_size=6
)


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.none() | EDGE_CASE_TEXT, min_size=60, max_size=120))
@example(texts=[None, "", " ", '"', '""', '\\"', "\\", "\r", "\r\n", "\n", "#", "\0"])
@example(texts=["nan", "NA", "null", "channel_id"])
def test_published_text_round_trips(spark, texts):
    dfs_by_mart = {
        CHANNEL_DIRECTORY: make_dataframe(
            spark, CHANNEL_DIRECTORY, [(text or "", text) for text in texts]
        ),
        VIDEO_DIRECTORY: make_dataframe(
            spark,
            VIDEO_DIRECTORY,
            [(text, "v", day(1), text, 1 / 3, text) for text in texts],
        ),
    }
    store = MartStore(spark, make_scratch_folder(spark, "test"))
    store.publish(dfs_by_mart)
    for mart, df in dfs_by_mart.items():
        assert collect_sorted_rows(store.read(mart)) == collect_sorted_rows(df)


def test_mart_file_is_splittable_only_without_multiline_values(spark, sandbox):
    edge_cases = [
        None,
        "",
        " ",
        '"',
        '""',
        '\\"',
        "\\",
        "#",
        "\0",
        "\t,",
        "\ufeff",
        "\x85\u2028",
        "channel_id",
        "null",
    ]
    rows = [
        (channel_id or "", channel_name)
        for channel_id in edge_cases
        for channel_name in edge_cases
    ] * 20
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        for extra_rows, is_split in (([], True), ([("id", "two\nlines")], False)):
            directory_df = make_dataframe(
                spark, CHANNEL_DIRECTORY, rows + extra_rows
            ).coalesce(1)
            actual_df = sandbox.marts.publish({CHANNEL_DIRECTORY: directory_df}).read(
                CHANNEL_DIRECTORY
            )
            assert (
                actual_df.select(F.spark_partition_id()).distinct().count() > 5
            ) == is_split
            assert collect_sorted_rows(actual_df) == collect_sorted_rows(directory_df)


def test_marts_are_replaced_atomically(spark, sandbox):
    def make_release(name):
        return {
            mart: make_dataframe(spark, mart, [{"channel_id": name}])
            for mart in (CHANNEL_DIRECTORY, VIDEO_DIRECTORY)
        }

    def read_published_channel_ids():
        return [
            sandbox.marts.read(mart).first().channel_id
            for mart in (CHANNEL_DIRECTORY, VIDEO_DIRECTORY)
        ]

    sandbox.marts.publish(make_release("old"))
    with stopping_at(marts, "_write_whole", lambda mart, *_: mart is VIDEO_DIRECTORY):
        sandbox.marts.publish(make_release("broken"))
    assert read_published_channel_ids() == ["old", "old"]

    sandbox.marts.publish(make_release("new"))
    assert read_published_channel_ids() == ["new", "new"]
    assert sandbox.marts.read(CHANNEL_DIRECTORY).count() == 1
    assert [Path(path).parent.name for path in sandbox.marts.superseded()] == [
        "release-000001"
    ] * 2


def test_mart_files_have_expected_headers_and_delimiters(spark, sandbox):
    sandbox.marts.publish(
        {
            mart: make_dataframe(spark, mart, [])
            for mart in (CHANNEL_DIRECTORY, VIDEO_DIRECTORY)
        }
    )
    assert {
        Path(file).read_text() for file in get_data_file_mtimes(sandbox.marts.path)
    } == {
        "channel_id,channel_name\n",
        "channel_id\tvideo_id\tcreated_on\ttitle\tminutes\tdescr\n",
    }


def test_warehouse_create_preserves_rows_unless_drop_is_set(spark, warehouse):
    warehouse[VIDEO_VARIABLES].append(make_dataframe(spark, VIDEO_VARIABLES, FACTS))
    warehouse.create()
    assert spark.table(f"{warehouse.name}.video_variables").count() == 3
    assert collect_sorted_rows(Tables(spark, warehouse.path).video_variables) == FACTS
    assert warehouse.create(drop=True)[VIDEO_VARIABLES].read().isEmpty()
    assert not get_data_file_mtimes(warehouse.path)


def test_warehouse_records_its_constraints(warehouse):
    assert warehouse[CHANNEL_DETAILS].constraints()["required"] == [
        "channel_id",
        "created_on",
    ]
    assert warehouse[VIDEO_STATICS].constraints()["limits"]["descr"] == 5000


def test_warehouse_folder_can_be_registered_under_another_name(spark, warehouse):
    warehouse[VIDEO_VARIABLES].append(make_dataframe(spark, VIDEO_VARIABLES, FACTS))
    fact_table = Warehouse(spark, f"{warehouse.name}_again", warehouse.path).open()[
        VIDEO_VARIABLES
    ]
    assert collect_sorted_rows(fact_table.read()) == FACTS
    fact_table.truncate()
    assert not get_data_file_mtimes(warehouse.path)


def test_warehouse_rejects_invalid_name_or_location(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="elsewhere"):
        Warehouse(spark, warehouse.name, str(tmp_path)).create(drop=True)
    with pytest.raises(ValueError, match="letters"):
        Warehouse(spark, "a`b", str(tmp_path))
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, "mistyped", str(tmp_path)).open()


def test_warehouse_path_supports_spaces_and_quotes(spark, tmp_path):
    fact_table = (
        Warehouse(spark, "odd_path", f"{tmp_path}/it's here")
        .create()
        .open()[VIDEO_VARIABLES]
    )
    fact_table.append(make_dataframe(spark, VIDEO_VARIABLES, FACTS))
    assert collect_sorted_rows(fact_table.read()) == FACTS


def test_delete_days_does_not_rewrite_other_partitions(spark, warehouse):
    fact_table = warehouse[VIDEO_VARIABLES]
    fact_table.append(make_dataframe(spark, VIDEO_VARIABLES, FACTS))
    expected_mtimes = {
        file: mtime
        for file, mtime in get_data_file_mtimes(fact_table.path).items()
        if str(day(2)) not in file
    }
    for _ in range(2):
        fact_table.delete_days([day(2), day(9)])
        assert collect_sorted_rows(warehouse.open()[VIDEO_VARIABLES].read()) == [
            FACTS[0],
            FACTS[2],
        ]
    assert get_data_file_mtimes(fact_table.path) == expected_mtimes


def test_stale_task_output_from_killed_run_is_not_committed(spark, tmp_path):
    fact_table = StoredTable(spark, str(tmp_path), VIDEO_VARIABLES)
    stale_output_dir = Path(
        fact_table.path,
        "_temporary/0/task_202301010000_0001_m_000007",
        f"extraction_day={day(1)}",
    )
    stale_output_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(VIDEO_VARIABLES, FACTS[:1]),
        stale_output_dir / "part-00007.parquet",
    )
    fact_table.append_unseen(make_dataframe(spark, VIDEO_VARIABLES, FACTS))
    assert collect_sorted_rows(fact_table.read()) == FACTS


def test_warehouse_open_recovers_interrupted_partition_overwrite(spark, warehouse):
    fact_table = warehouse[VIDEO_VARIABLES]
    replacement = ("w", day(2), 20, 0, 0)
    fact_table.append(make_dataframe(spark, VIDEO_VARIABLES, FACTS))
    with stopping_at(StoredTable, "overwrite_days"):
        fact_table.replace_days(make_dataframe(spark, VIDEO_VARIABLES, [replacement]))
    spark.sql(
        f"ALTER TABLE {fact_table.name} DROP PARTITION (extraction_day = '{day(2)}')"
    )
    assert collect_sorted_rows(warehouse.open()[VIDEO_VARIABLES].read()) == [
        FACTS[0],
        FACTS[2],
        replacement,
    ]

    fact_table.delete_days([day(2)])
    assert collect_sorted_rows(warehouse.open()[VIDEO_VARIABLES].read()) == [
        FACTS[0],
        FACTS[2],
    ]


def test_warehouse_open_recovers_interrupted_table_overwrite(spark, warehouse):
    details_table = warehouse[CHANNEL_DETAILS]
    rows = [("a", None, day(0), None), ("b", None, day(0), None)]
    details_table.append(make_dataframe(spark, CHANNEL_DETAILS, rows))
    with stopping_at(StoredTable, "overwrite_days"):
        details_table.remove(make_dataframe(spark, CHANNEL_DETAILS, rows[:1]))
    spark.sql(f"TRUNCATE TABLE {details_table.name}")
    assert collect_sorted_rows(warehouse.open()[CHANNEL_DETAILS].read()) == rows[1:]


def test_bundle_rewrite_overwrites_only_specified_days(spark, sandbox):
    def write_bundles(rows, days=()):
        sandbox.bundles.write(
            split_lines(make_dataframe(spark, BUNDLE_VIDEOS, rows), VIDEO_TABLES), days
        )

    write_bundles(
        [
            make_video_row(1, "a", 1),
            make_video_row(2, "b", 2),
            make_video_row(3, "c", 3),
        ]
    )
    write_bundles([make_video_row(4, "d", 2)], days=[day(2), day(3)])
    for bundle_df in read_bundles(spark, sandbox.bundles.path, VIDEO_TABLES).values():
        assert collect_sorted_rows(
            bundle_df, "row_id", "bundle_file", "snapshot_day", "video_id"
        ) == [
            (1, "bundle 1", day(1), "a"),
            (4, "bundle 2", day(2), "d"),
        ]


def test_read_bundles_unions_by_column_name(spark, tmp_path):
    for day_number, column_step in ((1, 1), (2, -1)):
        bundle_rows = make_arrow_table(
            BUNDLE_VIDEOS, [make_video_row(day_number, "v", day_number, views=7)]
        ).drop_columns("snapshot_day")
        partition_dir = tmp_path / f"video_variables/snapshot_day={day(day_number)}"
        partition_dir.mkdir(parents=True)
        pq.write_table(
            bundle_rows.select(bundle_rows.column_names[::column_step]),
            partition_dir / "lines.parquet",
        )
    bundle_rows = read_bundles(spark, str(tmp_path), [VIDEO_VARIABLES])[VIDEO_VARIABLES]
    assert collect_sorted_rows(bundle_rows, *VIDEO_VARIABLES.columns) == [
        ("v", day(1), 7, 0, 0),
        ("v", day(2), 7, 0, 0),
    ]
    with pytest.raises(FileNotFoundError):
        read_bundles(spark, str(tmp_path), [CHANNEL_EVOLUTION])


def test_jdbc_insert_deduplicates_within_and_across_batches(spark):
    details = [
        ("c", None, day(1), ""),
        ("c ", " ñ😀 ", day(1), None),
        ("C", "😀" * 50, day(1), "p"),
    ]
    # Dummy credentials, used only by this test.
    credentials = {"user": "tester", "password": "made-up"}
    jdbc_options = {
        "url": jdbc.Database.in_process(spark).url,
        "connections": "3",
        **credentials,
    }
    with settings(
        spark,
        {f"{jdbc.CONFIG_PREFIX}.{name}": value for name, value in jdbc_options.items()},
    ):
        database = jdbc.Database.configured(spark)
    assert "made-up" not in repr(database)
    # Duplicate every row in the first batch to simulate the staging table after a task retry.
    for batch in (details[:2] * 2, details, details):
        database.create_table(CHANNEL_DETAILS)
        database.insert_unseen(
            CHANNEL_DETAILS, make_dataframe(spark, CHANNEL_DETAILS, batch)
        )
    assert collect_sorted_rows(database.read(CHANNEL_DETAILS)) == sorted(
        details, key=lambda row: row[0]
    )


def test_jdbc_facts_inserted_in_range_batches_can_be_queried(spark):
    database = jdbc.Database.in_process(spark)
    facts = [(f"channel {n}", day(1 + n % 2), n, 0, 0) for n in range(40)]
    database.create_table(CHANNEL_EVOLUTION)
    for batch in (facts[:30:2], facts):
        database.insert_unseen(
            CHANNEL_EVOLUTION,
            make_dataframe(spark, CHANNEL_EVOLUTION, batch),
            rows_per_transaction=7,
        )
    filtered_df = database.query(
        'SELECT "key_checksum", "views" FROM channel_evolution WHERE "views" >= 5'
    )
    assert collect_sorted_rows(filtered_df, "views") == [(n,) for n in range(5, 40)]
    assert collect_sorted_rows(
        database.query("SELECT count(*) AS facts FROM channel_evolution", split_by=None)
    ) == [(40,)]


def test_scratch_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    with mock.patch.object(
        spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get
    ):
        assert Path(make_scratch_folder(spark, "test")).parent == tmp_path


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_dfs = []

    def build_doubled_ids():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].selectExpr("2 * id AS id")

    assert collect_sorted_rows(materialize_with_cleanup(spark, build_doubled_ids)) == [
        (0,),
        (2,),
        (4,),
    ]
    assert not any(
        Path(file.removeprefix("file:")).exists()
        for file in intermediate_dfs[0].inputFiles()
    )


def test_local_fallbacks_are_rejected_on_cluster():
    cluster_spark = mock.Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_folder(cluster_spark, "test")
    with pytest.raises(RuntimeError, match="jdbc.url"):
        jdbc.Database.in_process(cluster_spark)
