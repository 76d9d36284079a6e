"""Test queries that read only the published marts: dashboard results and channel re-identification risk."""

import random

import pytest

from reeltally.operators.sets import with_supersets
from reeltally.plans.marts.exposure import audit_exposure
from reeltally.schemas import (
    CHANNEL_DETAILS,
    CHANNEL_DIRECTORY,
    CHANNEL_EVOLUTION,
    CHANNEL_MART,
    DASHBOARD_SELECTIONS,
    VIDEO_DIRECTORY,
    VIDEO_STATICS,
    VIDEO_VARIABLES,
)
from tests.helpers import get_data_file_mtimes, day, make_dataframe, collect_sorted_rows

TABLES = {
    CHANNEL_DETAILS: [
        ("a", "Uno", day(0), None),
        ("b", "Dos", day(0), None),
        ("c", "Idle", day(0), None),
    ],
    CHANNEL_EVOLUTION: [
        ("a", day(1), 10, 1, 1),
        ("a", day(3), 16, 2, 1),
        ("b", day(1), 900, 90, 9),
    ],
    VIDEO_STATICS: [
        ("a", "v", day(0), "Gato", "", 60),
        ("b", "w", day(0), "Perro", "", 60),
    ],
    VIDEO_VARIABLES: [
        ("v", day(1), 5, 1, 0),
        ("w", day(1), 7, 0, 0),
        ("w", day(2), 8, 0, 0),
        ("x", day(3), 1, 0, 0),
    ],
}


def test_exposure_audit_flags_identifiable_channels(spark, sandbox):
    durations_by_channel = {
        "own": [1, 9, 9],
        "pair": [1, 2],
        "twin": [2, 1],
        "all": [1, 2, 0],
        "one": [0],
        "mix": [0, 1],
    }
    creation_dates = {"pair": day(1), "twin": day(1), "one": day(2), "orphan": None}
    videos = [
        (name, "v", day(0), "", float(minutes), "")
        for name, durations in durations_by_channel.items()
        for minutes in durations
    ]
    history = [
        (day(n), name, created_on, "views", "Actuals", 1.0)
        for name, created_on in creation_dates.items()
        for n in (5, 6)
    ]
    rows_by_mart = {
        VIDEO_DIRECTORY: videos,
        CHANNEL_MART: history,
        CHANNEL_DIRECTORY: [("listed", None), ("own", None)],
    }
    sandbox.marts.publish(
        {mart: make_dataframe(spark, mart, rows) for mart, rows in rows_by_mart.items()}
    )
    mtimes_before = get_data_file_mtimes(sandbox.marts.path)
    assert collect_sorted_rows(audit_exposure(sandbox.marts)) == [
        ("all", None, 3, 0, 1, True),
        ("listed", None, 0, 0, None, False),
        ("mix", None, 2, 0, 2, False),
        ("one", 1, 1, 0, 3, True),
        ("orphan", None, 0, 0, None, False),
        ("own", None, 2, 1, 1, True),
        ("pair", 2, 2, 0, 3, False),
        ("twin", 2, 2, 0, 3, False),
    ]
    assert get_data_file_mtimes(sandbox.marts.path) == mtimes_before


def test_superset_counts_match_pairwise_comparison(spark):
    rng = random.Random(0)
    sets = [
        set(rng.choices(range(12), weights=range(1, 13), k=rng.randint(1, 7)))
        for _ in range(300)
    ] + [{1, 99}]
    df = spark.createDataFrame(
        [(set_id, item) for set_id, items in enumerate(sets) for item in items],
        "id int, item int",
    )
    expected = [
        (set_id, len(items), int(99 in items), sum(items <= other for other in sets))
        for set_id, items in enumerate(sets)
    ]
    assert collect_sorted_rows(with_supersets(df, "id", ["item"])) == expected
