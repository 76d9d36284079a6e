"""End-to-end CLI tests covering the warehouse lifecycle."""

import pyarrow.parquet as pq
import pytest

from reeltally.cli import main
from reeltally.schemas import (
    BUNDLE_CHANNELS,
    BUNDLE_VIDEOS,
    CHANNEL_DIRECTORY,
    CHANNEL_EVOLUTION,
    VIDEO_MART,
    VIDEO_RESPONSES,
    VIDEO_STATICS,
    VIDEO_VARIABLES,
)
from reeltally.sources import jdbc
from reeltally.sources.marts import MartStore
from reeltally.sources.tables import Tables
from tests.helpers import (
    day,
    make_dataframe,
    collect_sorted_rows,
    settings,
    write_tables,
)
from tests.test_extraction import LANDING_ROWS


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that maps each named directory option to a same-named subdirectory of tmp_path."""

    def run_command(command, dir_names, *extra_args):
        dir_args = [f"--{name}={tmp_path}/{name}" for name in dir_names.split()]
        database_args = (
            [f"--database={tmp_path.name}"] if "warehouse" in dir_names else []
        )
        main([*command.split(), *dir_args, *database_args, *extra_args])

    return run_command


def read_view_counts(spark, tmp_path):
    facts_df = Tables(spark, f"{tmp_path}/warehouse").video_variables
    return [
        views
        for _, views in collect_sorted_rows(facts_df, "extraction_day", "view_count")
    ]


def test_batch_commands(spark, run, tmp_path):
    (tmp_path / "landing").mkdir()
    history = {VIDEO_VARIABLES: [("v", day(0), 1, 0, 0), ("v", day(1), 2, 0, 0)]}
    landing_dir = write_tables(tmp_path / "landing", LANDING_ROWS | history)
    marts = MartStore(spark, f"{tmp_path}/marts")

    run("create", "warehouse", f"--history={landing_dir}")
    run("extract --day 2023-01-01", "landing bundles quarantine")
    run("load", "bundles warehouse quarantine")
    run("publish", "warehouse marts")
    assert read_view_counts(spark, tmp_path) == [1, 2]
    assert collect_sorted_rows(marts.read(CHANNEL_DIRECTORY)) == [
        ("CH_ID_0", "Channel_0")
    ]

    run(
        "dashboard channel-lines --channels Channel_0 --metric views",
        "marts",
        f"--save={tmp_path}/lines",
    )
    assert pq.read_table(tmp_path / "lines")["metric_value"].to_pylist() == [10]
    with pytest.raises(ValueError, match="pseudonyms"):
        run("video-mart", "warehouse marts")

    run("repair-days --table video_variables", "bundles warehouse quarantine")
    run(
        "refresh --day 2023-01-02 --no-pseudonyms",
        "landing bundles warehouse marts quarantine",
    )
    assert read_view_counts(spark, tmp_path) == [1, 7, 9]
    assert collect_sorted_rows(marts.read(CHANNEL_DIRECTORY)) == [("c", "name")]

    run("reload --table video_variables", "bundles warehouse quarantine")
    for table in ("video_variables", "channel_evolution"):
        run(f"delete-days --table {table} --days 2023-01-02", "warehouse")
    run("video-mart", "warehouse marts")
    assert read_view_counts(spark, tmp_path) == [7]

    run("load-strict --days 2023-01-02", "bundles warehouse quarantine")
    run("video-mart --days 2023-01-02", "warehouse marts")
    assert marts.read(VIDEO_MART).count() == 8 * 2 - 4

    run("report video_deltas", "save", f"--tables={tmp_path}/warehouse")
    assert pq.read_table(tmp_path / "save")["view_delta"].to_pylist() == [2]

    run(
        "report video_point_lookup --video-id other",
        "",
        f"--tables={tmp_path}/warehouse",
        f"--save={tmp_path}/none",
    )
    assert pq.read_table(tmp_path / "none").num_rows == 0
    with pytest.raises(SystemExit, match="takes no day"):
        run("report video_deltas --day 2023-01-01", "tables")

    database = jdbc.Database.in_process(spark)
    with settings(spark, {f"{jdbc.CONFIG_PREFIX}.url": database.url}):
        run("export", "warehouse")
    assert collect_sorted_rows(database.read(VIDEO_STATICS)) == [
        ("c", "v", day(0), "Cancion ", "", 60)
    ]


def test_pipeline_from_file_import_to_exposure_audit(spark, run, tmp_path):
    def run_and_read_output(command, dir_names):
        output_dir = tmp_path / command.split()[0]
        run(command, dir_names, f"--save={output_dir}")
        return pq.read_table(output_dir)

    (tmp_path / "tables").mkdir()
    tables_dir = write_tables(
        tmp_path / "tables",
        LANDING_ROWS | {CHANNEL_EVOLUTION: [("unwatched", day(0), 1, 1, 1)]},
    )
    run("export-files", "files", f"--landing={tables_dir}")
    run("import-files", "files landing quarantine")
    run("create --buckets 2", "warehouse", f"--history={tables_dir}")
    run(
        "refresh --day 2023-01-01",
        "landing bundles warehouse marts quarantine dictionaries",
    )
    assert run_and_read_output("dashboard days", "marts")[
        "extraction_day"
    ].to_pylist() == [day(1)]

    run("archive", "landing warehouse archive quarantine")
    run("update", "warehouse marts dictionaries")
    assert (
        run_and_read_output("changes channel --since 1", "marts")[
            "metric_value"
        ].to_pylist()
        == [None] * 3
    )
    assert run_and_read_output("audit-exposure", "marts")["exposed"].to_pylist() == [
        True
    ]

    run("restore unwatched", "warehouse archive")
    with settings(
        spark, {f"{jdbc.CONFIG_PREFIX}.url": jdbc.Database.in_process(spark).url}
    ):
        run("export", "warehouse")
        assert sorted(
            run_and_read_output("query-database --history channel", "")[
                "channel_id"
            ].to_pylist()
        ) == ["c", "unwatched"]


def test_saves_response_stream_result(spark, run, tmp_path):
    make_dataframe(spark, VIDEO_RESPONSES, LANDING_ROWS[VIDEO_RESPONSES]).write.parquet(
        f"{tmp_path}/landing/{VIDEO_RESPONSES.name}"
    )
    run("stream fetch-health", "landing output")
    run("stream fetch-health --result --days 2023-01-01", "landing output save")
    assert pq.read_table(tmp_path / "save")["failure_rate"].to_pylist() == [0.5]


def test_lists_queries_with_descriptions(capsys):
    main(["queries"])
    assert (
        "upload_cadence: How often and how regularly each channel publishes.\n"
        in capsys.readouterr().out
    )
