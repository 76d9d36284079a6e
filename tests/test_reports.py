"""Test dashboard and report query parameters on handcrafted tables."""

import pytest

from reeltally.plans.analytics.channel_growth import metric_by_channel_matrix
from reeltally.plans.dashboard.channels import channel_metrics_pivot
from reeltally.plans.dashboard.videos import video_metrics_pivot
from reeltally.plans.dashboard.word_clouds import top_words
from reeltally.plans.inspection.lookups import table_preview, video_point_lookup
from reeltally.schemas import (
    CHANNEL_DETAILS,
    CHANNEL_EVOLUTION,
    STOP_WORDS,
    VIDEO_STATICS,
    VIDEO_VARIABLES,
    WAREHOUSE_TABLES,
)
from tests.helpers import day, make_dataframe, collect_sorted_rows, write_tables


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    tables = {
        CHANNEL_DETAILS: [
            ("a", "Uno", day(0), None),
            ("b", "Uno", day(0), None),
            ("c", "Dos", day(0), None),
        ],
        CHANNEL_EVOLUTION: [
            ("a", day(1), 10, 1, 1),
            ("b", day(1), 15, 2, 1),
            ("c", day(2), 900, 9, 1),
        ],
        VIDEO_STATICS: [
            ("a", "v1", day(0), "Gatos de, la gato's 42", "", 1),
            ("b", "v2", day(0), "Gatos de, la gato's 42", "", 1),
            ("c", "v3", day(0), "perros LINK", "", 1),
        ],
        VIDEO_VARIABLES: [
            ("v1", day(1), 10, 0, 0),
            ("v2", day(1), 15, 0, 0),
            ("v3", day(2), 1, 0, 0),
            ("orphan", day(3), 1, 0, 0),
        ],
        STOP_WORDS: [("de", "es"), ("la", "es")],
    }
    return write_tables(tmp_path_factory.mktemp("small"), tables)


def test_channel_pivot_filters_by_channel_name(spark, small):
    pivot_df = channel_metrics_pivot(spark, small, channels=["Uno", "dos"], labels=True)
    assert pivot_df.columns == [
        "status_at",
        "📺",
        "👀",
        "📈",
        "🎥",
        "views_axis_max",
        "subscribers_axis_max",
    ]
    assert collect_sorted_rows(pivot_df) == [
        ("2023-01-01", "Uno", 12.5, 1.5, 1.0, 5_000_012.5, 50_001.5)
    ]
    assert channel_metrics_pivot(spark, small, channels=["Uno", "All"]).count() == 2
    assert channel_metrics_pivot(spark, small, channels=[]).isEmpty()


def test_video_pivot_averages_videos_with_identical_display_attributes(spark, small):
    pivot_df = video_metrics_pivot(spark, small, labels=True)
    assert collect_sorted_rows(pivot_df, "📺", "👀", "👍", "💬", "Days⌛") == [
        ("Dos", 1, 0, 0, 2),
        ("Uno", 12.5, 0, 0, 1),
    ]


def test_top_words_filters_by_day_channels_and_stop_words(spark, small):
    def collect_top_words(**kwargs):
        return collect_sorted_rows(
            top_words(spark, small, **kwargs), "word_rank", "word", "weight"
        )

    assert collect_top_words() == [(1, "URL", 1.0), (2, "perros", 1.0)]
    assert collect_top_words(day=day(1)) == [(1, "gato", 1.0), (2, "de", 0.5)]
    assert collect_top_words(day=day(1), channels=["Dos"]) == []
    assert collect_top_words(
        stop_words=make_dataframe(spark, STOP_WORDS, [("perros", "en")])
    ) == [(1, "URL", 1.0)]


def test_matrix_selects_requested_metric_and_channels(spark, small):
    matrix_df = metric_by_channel_matrix(spark, small, "views", ["c", "unknown", "a"])
    assert collect_sorted_rows(matrix_df) == [
        (day(1), None, None, 10),
        (day(2), 900, None, None),
    ]


def test_lookups_select_requested_video_or_table(spark, small):
    assert collect_sorted_rows(video_point_lookup(spark, small, "v2")) == [
        ("v2", day(1), 15, 0, 0)
    ]
    assert video_point_lookup(spark, small, "V2").isEmpty()
    preview_df = table_preview(spark, small, CHANNEL_EVOLUTION, 2)
    assert collect_sorted_rows(preview_df, "row_position", "channel_id") == [
        (1, "a"),
        (2, "b"),
    ]
