"""Test load rules, idempotency and recovery from interrupted loads on handcrafted records."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from reeltally.plans.loading.latest import LatestCounters
from reeltally.plans.loading.strict import bulk_load_strict, load_strictly
from reeltally.schemas import (
    BUNDLE_CHANNELS,
    BUNDLE_VIDEOS,
    CHANNEL_DETAILS,
    CHANNEL_EVOLUTION,
    FACT_TABLES,
    VIDEO_STATICS,
    VIDEO_VARIABLES,
)
from reeltally.sources.bundles import read_bundles
from reeltally.sources.releases import Releases
from reeltally.sources.stored import StoredTable
from tests.helpers import (
    make_channel_row,
    day,
    make_dataframe,
    make_timestamp,
    collect_sorted_rows,
    stopping_at,
    make_video_row,
    write_tables,
)

ROWS_BEFORE_LOAD = {
    VIDEO_STATICS: [("elsewhere", "known", day(0), "stored", "", 1)],
    VIDEO_VARIABLES: [
        ("known", day(1), 1, 0, 0),
        ("known", day(3), 3, 0, 0),
        ("gone", day(3), 3, 0, 0),
    ],
    BUNDLE_CHANNELS: [
        make_channel_row(1, "c", 3, channel_name="n" * 51),
        make_channel_row(2, "c", 4, subscribers=None),
    ],
    BUNDLE_VIDEOS: [
        make_video_row(1, "known", 3, views=99),
        make_video_row(2, "new", 4, title="second"),
        make_video_row(3, "new", 2, title="Más " + "😀" * 200, descr=None),
        make_video_row(4, "new", 2, views=99),
        make_video_row(5, "long", 4, title="t" * 101),
        make_video_row(6, None, 4),
    ],
}
ROWS_AFTER_LOAD = {
    CHANNEL_DETAILS: [("c", "name", day(-100), "list")],
    CHANNEL_EVOLUTION: [("c", day(3), 1, 1, 1)],
    VIDEO_STATICS: [
        ("c", "new", day(0), "Mas ", "", 1),
        *ROWS_BEFORE_LOAD[VIDEO_STATICS],
    ],
    VIDEO_VARIABLES: sorted(
        [
            *ROWS_BEFORE_LOAD[VIDEO_VARIABLES],
            ("new", day(2), 1, 0, 0),
            ("new", day(4), 1, 0, 0),
            ("long", day(4), 1, 0, 0),
        ]
    ),
}


@pytest.fixture
def waiting(tmp_path):
    return write_tables(tmp_path, ROWS_BEFORE_LOAD)


def collect_tables(warehouse):
    return {table: collect_sorted_rows(df) for table, df in warehouse.read().items()}


def test_latest_counters_merge_is_idempotent_and_order_independent(spark, sandbox):
    counters = LatestCounters(Releases(spark, sandbox.path))
    counters.start(
        make_dataframe(spark, VIDEO_VARIABLES, ROWS_BEFORE_LOAD[VIDEO_VARIABLES])
    )
    earlier_df = make_dataframe(
        spark,
        BUNDLE_VIDEOS,
        [make_video_row(9, "known", 3, views=50), make_video_row(8, "new", 5, views=5)],
    )
    later_df = make_dataframe(
        spark,
        BUNDLE_VIDEOS,
        [
            make_video_row(1, "known", 3, 2, arrived_at=make_timestamp(9)),
            make_video_row(2, "gone", 2),
        ],
    )
    for batch_df in (later_df, earlier_df, earlier_df):
        counters.merge(batch_df)
    expected = [("gone", 3, "kept"), ("known", 2, "updated"), ("new", 5, "inserted")]
    assert (
        collect_sorted_rows(counters.read(), "video_id", "view_count", "outcome")
        == expected
    )


def reference_strict_load(folder):
    """Simulate loading bundles sequentially into a database, yielding each one's outcome and inserted row counts."""
    existing_keys, bundles = set(), defaultdict(list)
    for source, table in zip((BUNDLE_CHANNELS, BUNDLE_VIDEOS), FACT_TABLES):
        for row in pq.read_table(f"{folder}/{table.name}.parquet").to_pylist():
            existing_keys.add((table, *(row[name] for name in table.key)))
        for row in pq.read_table(f"{folder}/{source.name}.parquet").to_pylist():
            is_valid = (
                all(row[name] is not None for name in table.columns)
                and len(row[table.key[0]]) <= 50
            )
            bundles[row["bundle_file"]].append(
                (
                    row["arrived_at"],
                    is_valid,
                    (table, *(row[name] for name in table.key)),
                )
            )
    for name in sorted(
        bundles, key=lambda name: (min(fact[0] for fact in bundles[name]), name)
    ):
        _, valid_flags, keys = zip(*bundles[name])
        distinct_keys = set(keys)
        rejection_checks = {
            "invalid": not all(valid_flags),
            "repeated": len(distinct_keys) < len(keys),
            "conflict": existing_keys & distinct_keys,
        }
        outcome = next(
            (reason for reason, failed in rejection_checks.items() if failed), "loaded"
        )
        inserted_keys = keys if outcome == "loaded" else ()
        existing_keys.update(inserted_keys)
        counts = Counter(key[0] for key in inserted_keys)
        yield name, outcome, counts[CHANNEL_EVOLUTION], counts[VIDEO_VARIABLES]


def test_strict_load_matches_sequential_reference(spark, folder):
    assert collect_sorted_rows(bulk_load_strict(spark, folder)) == sorted(
        reference_strict_load(folder)
    )


@pytest.fixture
def overlapping(tmp_path):
    """Write six bundles whose runs span midnight, so each shares a key with the next. The third is invalid."""
    days = range(1, 7)
    videos = [
        make_video_row(10 * n + offset, "v", n, extraction_day=day(n + offset))
        for n in days
        for offset in (0, 1)
    ]
    channels = [make_channel_row(n, "c", n, views=None if n == 3 else n) for n in days]
    return write_tables(tmp_path, {BUNDLE_CHANNELS: channels, BUNDLE_VIDEOS: videos})


def test_rejected_bundle_is_quarantined_and_causes_no_key_conflict(
    spark, sandbox, warehouse, overlapping
):
    outcomes_df = load_strictly(
        read_bundles(spark, overlapping), warehouse, sandbox.quarantine
    )
    assert [row[1] for row in collect_sorted_rows(outcomes_df)] == [
        "loaded",
        "conflict",
        "invalid",
        "loaded",
        "conflict",
        "loaded",
    ]
    assert collect_sorted_rows(warehouse[CHANNEL_EVOLUTION].read(), "views") == [
        (1,),
        (4,),
        (6,),
    ]
    assert collect_sorted_rows(warehouse[VIDEO_VARIABLES].read(), "extraction_day") == [
        (day(n),) for n in (1, 2, 4, 5, 6, 7)
    ]
    assert [
        collect_sorted_rows(sandbox.quarantine.lines(table).read(), "row_id", "reason")
        for table in FACT_TABLES
    ] == [
        [(3, "bundle_refused:invalid")],
        [(20, "bundle_refused:conflict"), (50, "bundle_refused:conflict")],
    ]


def test_interrupted_strict_load_leaves_no_partial_bundle_after_next_run(
    spark, sandbox, warehouse, overlapping
):
    with stopping_at(
        StoredTable,
        "append",
        lambda stored_table, _: stored_table.table is VIDEO_VARIABLES,
    ):
        load_strictly(read_bundles(spark, overlapping), warehouse, sandbox.quarantine)
    load_strictly(
        read_bundles(spark, overlapping, days=[day(9)]),
        warehouse.open(),
        sandbox.quarantine,
    )
    assert [warehouse[table].read().count() for table in FACT_TABLES] == [3, 6]
