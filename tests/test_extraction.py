"""Test the extraction job on handcrafted API responses. All responses, including malformed ones, are synthetic."""

import json

import pytest
from reeltally.plans.extraction.monitoring import quarantine_bad_responses
from reeltally.schemas import (
    CHANNEL_EVOLUTION,
    CHANNEL_RESPONSES,
    PLAYLIST_PAGES,
    VIDEO_RESPONSES,
    VIDEO_STATICS,
    VIDEO_VARIABLES,
    WATCHLISTS,
)
from reeltally.sources.tables import Tables
from tests.helpers import day, make_timestamp, collect_sorted_rows, write_tables


def body(*items):
    return json.dumps({"items": items})


def channel(channel_id, views):
    return {
        "id": channel_id,
        "snippet": {"title": "name", "publishedAt": "2020-01-01T00:00:00Z"},
        "statistics": {"viewCount": views, "subscriberCount": "2", "videoCount": "3"},
        "contentDetails": {"relatedPlaylists": {"uploads": f"uploads of {channel_id}"}},
    }


def entry(video_id):
    return {"snippet": {"resourceId": {"videoId": video_id}}}


def video(video_id, views):
    snippet = {
        "channelId": "c",
        "publishedAt": "2022-12-31T23:00:00Z",
        "title": "Canción 😀",
    }
    parts = {"statistics": {"viewCount": views}, "contentDetails": {"duration": "PT1M"}}
    return {"id": video_id, "snippet": snippet, **parts}


LANDING_ROWS = {
    WATCHLISTS: [(1, '{"ours": "c"}'), (2, '{"cut off": "')],
    CHANNEL_RESPONSES: [
        (1, day(1), make_timestamp(1), body(channel("c", "10"), channel("other", "5"))),
        (2, day(2), make_timestamp(2), body(channel("c", "20"))),
        (3, day(2), make_timestamp(2, 9), body(channel("c", "n/a"))),
    ],
    PLAYLIST_PAGES: [
        (
            1,
            day(1),
            make_timestamp(1),
            body(entry("v"), entry("v"), entry(None)),
            "uploads of c",
            None,
        ),
        (
            2,
            day(1),
            make_timestamp(1),
            body(entry("foreign")),
            "uploads of other",
            None,
        ),
        (3, day(2), make_timestamp(2), body(entry("v")), "uploads of c", None),
    ],
    VIDEO_RESPONSES: [
        *[(1, day(1), make_timestamp(1), "<html>502</html>", "c", "v")] * 2,
        (2, day(1), make_timestamp(1, 1500), body(video("v", "7")), "c", "v"),
        (3, day(1), make_timestamp(1), body(video("foreign", "1")), "other", "foreign"),
        (4, day(2), make_timestamp(2), body(video("v", "9")), "c", "v"),
        (5, day(2), make_timestamp(2), '{"error": {"code": 403}}', "c", "w"),
    ],
}


@pytest.fixture
def landed(tmp_path):
    return write_tables(tmp_path, LANDING_ROWS)


def collect_bundle_rows(sandbox, table):
    return collect_sorted_rows(sandbox.bundles[table].read(), *table.columns)


def test_quarantine_preserves_response_bodies_and_flags_successful_retries(
    spark, sandbox, landed
):
    for _ in range(2):
        quarantined_df = quarantine_bad_responses(
            Tables(spark, landed).video_responses, VIDEO_RESPONSES, sandbox.quarantine
        )
    assert collect_sorted_rows(
        quarantined_df, "response_id", "error_code", "recovered"
    ) == [(1, None, True), (5, 403, False)]
    bodies = collect_sorted_rows(
        sandbox.quarantine.responses(VIDEO_RESPONSES).read(), "body"
    )
    assert bodies == [("<html>502</html>",), ('{"error": {"code": 403}}',)]
