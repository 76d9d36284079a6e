"""Test the marts, pseudonymization, incremental refresh and the end-to-end pipeline job."""

import re

import pytest
from reeltally.plans.marts.videos import video_mart, compute_video_deltas
from reeltally.schemas import (
    BUNDLE_VIDEOS,
    CHANNEL_DETAILS,
    CHANNEL_EVOLUTION,
    VIDEO_STATICS,
    VIDEO_VARIABLES,
    WAREHOUSE_TABLES,
)
from reeltally.sources import marts
from tests.helpers import day, make_dataframe, collect_sorted_rows


def make_video_statics(spark, *videos):
    return make_dataframe(
        spark,
        VIDEO_STATICS,
        [
            (channel_id, video_id, day(0), title, "", 1)
            for channel_id, video_id, title in videos
        ],
    )


def make_video_facts(spark, **days_by_video):
    return make_dataframe(
        spark,
        VIDEO_VARIABLES,
        [(v, day(n), n * n, 0, 0) for v, days in days_by_video.items() for n in days],
    )


def test_video_mart_has_one_series_per_channel_and_no_deltas_for_orphans(spark):
    statics_df = make_video_statics(spark, ("a", "shared", ""), ("b", "shared", ""))
    mart_df = video_mart(
        compute_video_deltas(
            make_video_facts(spark, shared=[1, 2, 5], orphan=[1, 2]), statics_df
        )
    )
    assert collect_sorted_rows(mart_df.groupBy("channel_id").count()) == [
        (None, 3 * 2),
        ("a", 8 * 3 - 4),
        ("b", 8 * 3 - 4),
    ]
