"""Tests for archiving and restoring unwatched channels, including recovery from an interrupted run."""

import pytest

from reeltally.plans.loading.archive import Archive, archive_unwatched, restore_channels
from reeltally.schemas import (
    CHANNEL_DETAILS,
    CHANNEL_EVOLUTION,
    VIDEO_STATICS,
    VIDEO_VARIABLES,
    WATCHLISTS,
)
from reeltally.sources.stored import StoredTable
from tests.helpers import (
    get_data_file_mtimes,
    day,
    populate_warehouse,
    make_dataframe,
    collect_sorted_rows,
    stopping_at,
)

RETAINED_ROWS = {
    CHANNEL_DETAILS: [("watched", "W", day(0), None)],
    CHANNEL_EVOLUTION: [("watched", day(1), 1, 1, 1), ("watched", day(3), 3, 3, 3)],
    VIDEO_STATICS: [("watched", "shared", day(0), "", "", 1)],
    VIDEO_VARIABLES: [("orphan", day(1), 1, 0, 0), ("shared", day(1), 1, 0, 0)],
}
ARCHIVED_ROWS = {
    CHANNEL_DETAILS: [("gone", None, day(0), None)],
    CHANNEL_EVOLUTION: [("Watched", day(1), 1, 1, 1), ("gone", day(2), 2, 2, 2)],
    VIDEO_STATICS: [
        ("gone", "own", day(0), " t\n", "", 1),
        ("gone", "shared", day(0), "", "", 1),
    ],
    VIDEO_VARIABLES: [("own", day(1), 1, 0, 0), ("own", day(2), 2, 0, 0)],
}
# The truncated watchlist JSON is synthetic test data.
BODIES = ['{"a": "gone", "a": "watched", "b": " gone"}', '{"c": "gone"']


@pytest.fixture
def archive(spark, sandbox, warehouse):
    populate_warehouse(
        warehouse,
        {table: RETAINED_ROWS[table] + ARCHIVED_ROWS[table] for table in RETAINED_ROWS},
    )
    return Archive(spark, f"{sandbox.path}/archive")


@pytest.fixture
def run(spark, sandbox, warehouse, archive):
    def run_archive(bodies=tuple(BODIES), **options):
        watchlists_df = make_dataframe(spark, WATCHLISTS, list(enumerate(bodies)))
        return sum(
            archive_unwatched(
                watchlists_df, warehouse, archive, sandbox.quarantine, **options
            ).values()
        )

    return run_archive


def collect_tables(store):
    return {table: collect_sorted_rows(store[table].read()) for table in RETAINED_ROWS}


def test_archiving_is_idempotent_and_channels_can_be_restored(
    sandbox, warehouse, archive, run
):
    unaffected_mtimes = {
        file: mtime
        for file, mtime in get_data_file_mtimes(warehouse.path).items()
        if str(day(3)) in file
    }
    assert run() == 7
    assert (collect_tables(warehouse), collect_tables(archive)) == (
        RETAINED_ROWS,
        ARCHIVED_ROWS,
    )
    mtimes_after = get_data_file_mtimes(warehouse.path) | get_data_file_mtimes(
        archive.path
    )
    assert unaffected_mtimes.items() <= mtimes_after.items()
    assert run() == 0
    assert (
        get_data_file_mtimes(warehouse.path) | get_data_file_mtimes(archive.path)
        == mtimes_after
    )

    reloaded_row = ("gone", "renamed", day(0), None)
    populate_warehouse(warehouse, {CHANNEL_DETAILS: [reloaded_row]})
    restore_channels(["gone"], warehouse, archive)
    assert collect_tables(warehouse) == {
        table: sorted(RETAINED_ROWS[table] + ARCHIVED_ROWS[table])
        for table in RETAINED_ROWS
    } | {
        CHANNEL_DETAILS: [reloaded_row, *RETAINED_ROWS[CHANNEL_DETAILS]],
        CHANNEL_EVOLUTION: ARCHIVED_ROWS[CHANNEL_EVOLUTION][1:]
        + RETAINED_ROWS[CHANNEL_EVOLUTION],
    }
    assert list(collect_tables(archive).values()) == [
        ARCHIVED_ROWS[CHANNEL_DETAILS],
        ARCHIVED_ROWS[CHANNEL_EVOLUTION][:1],
        [],
        [],
    ]


def test_interrupted_archiving_resumes_even_if_watchlists_change(
    warehouse, archive, run
):
    with stopping_at(
        StoredTable, "append", lambda stored_table, _: stored_table.table.day
    ):
        run()
    with stopping_at(
        StoredTable,
        "overwrite_days",
        lambda stored_table, *_: stored_table.table is VIDEO_VARIABLES,
    ):
        run()
    assert run(["{}"]) == 0
    assert (collect_tables(warehouse), collect_tables(archive)) == (
        RETAINED_ROWS,
        ARCHIVED_ROWS,
    )


def test_archives_nothing_without_watched_channels_or_on_strict_mode_failure(
    sandbox, warehouse, archive, run
):
    mtimes_before = get_data_file_mtimes(warehouse.path)
    with pytest.raises(ValueError, match="1 unreadable"):
        run(strict=True)
    assert collect_sorted_rows(sandbox.quarantine.watchlists().read()) == [
        (1, BODIES[1], "not_json")
    ]
    assert run(["{}", '{"a": 5}']) == 0
    assert get_data_file_mtimes(
        warehouse.path
    ) == mtimes_before and not get_data_file_mtimes(archive.path)
