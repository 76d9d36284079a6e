"""Tests for report queries on small tables with hand-computed results, covering ties, gaps and boundary values."""

import json
from math import log

import pytest

from reeltally.queries import all_queries
from reeltally.schemas import (
    BUNDLE_CHANNELS,
    BUNDLE_VIDEOS,
    CHANNEL_DETAILS,
    CHANNEL_EVOLUTION,
    DASHBOARD_SELECTIONS,
    PLAYLIST_PAGES,
    STOP_WORDS,
    VIDEO_RESPONSES,
    VIDEO_STATICS,
    VIDEO_VARIABLES,
)
from tests.helpers import (
    make_channel_row,
    day,
    make_timestamp,
    collect_sorted_rows,
    make_video_row,
    write_tables,
)


@pytest.fixture
def ask(spark, tmp_path):
    """Provide a function that runs a query on the given tables and returns its sorted, optionally filtered rows."""

    def run_query(query_name, tables, where="true", **query_params):
        return collect_sorted_rows(
            all_queries()[query_name](
                spark, write_tables(tmp_path, tables), **query_params
            ).filter(where)
        )

    return run_query


def channels(**names_by_id):
    return [
        (channel_id, name, day(0), None) for channel_id, name in names_by_id.items()
    ]


def video(channel_id, video_id, title="t", descr="", created=0, duration=1):
    return channel_id, video_id, day(created), title, descr, duration


def views(**views_by_video):
    """Build video fact rows from each video's view counts by day."""
    return [
        (video_id, day(n), count, 0, 0)
        for video_id, counts in views_by_video.items()
        for n, count in counts.items()
    ]


def subscribers(**subscribers_by_channel):
    """Build channel fact rows from each channel's subscriber counts by day, with views set to 10x subscribers."""
    return [
        (channel_id, day(n), 10 * count, count, 1)
        for channel_id, counts in subscribers_by_channel.items()
        for n, count in counts.items()
    ]


CHANNEL_HISTORY = {
    CHANNEL_DETAILS: channels(a="Uno", b="Uno"),
    CHANNEL_EVOLUTION: subscribers(a={1: 5, 4: 3}, b={1: 5}, orphan={2: 0, 4: 7}),
}
VIDEO_CHART = {
    CHANNEL_DETAILS: channels(a="Uno", b="Dos", c=None),
    VIDEO_STATICS: [
        video("a", "1", "Gatos de gato"),
        video("a", "2", "Gatos de gato"),
        video("b", "3", "gatos 7 the", "Link de, x"),
        video("c", "4"),
    ],
    VIDEO_VARIABLES: views(
        **{"1": {1: 1, 2: 10}, "2": {2: 15}, "3": {2: 4}, "4": {5: 9}}
    ),
    STOP_WORDS: [("de", "es"), ("the", "en")],
    DASHBOARD_SELECTIONS: [
        (1, None, "views", "Actuals", [None, "All"]),
        (2, day(2), "views", "Actuals", ["Dos", "Dos", "uno"]),
        (3, day(3), "views", "Actuals", ["All"]),
        (4, None, "views", "Actuals", None),
    ],
}


def test_channel_metric_series(ask):
    selections = [
        (1, day(9), "subscribers", "Actuals", ["Uno", "Uno", None]),
        (2, None, "views", "Evolution", ["nobody", "All"]),
        (3, None, "DaysDelta", "Evolution", ["All"]),
        (4, None, "views", "Actuals", ["uno"]),
    ]
    assert ask(
        "channel_metric_series", CHANNEL_HISTORY | {DASHBOARD_SELECTIONS: selections}
    ) == [
        (1, day(1), "Uno", 5),
        (1, day(1), "Uno", 5),
        (1, day(4), "Uno", 3),
        (2, day(4), None, 70),
        (2, day(4), "Uno", -20),
    ]
    query_params = {
        "metric": "subscribers",
        "analysis_type": "Evolution",
        "channels": ["Uno"],
    }
    assert ask("channel_metric_series", CHANNEL_HISTORY, **query_params) == [
        (0, day(4), "Uno", -2)
    ]


def test_channel_name_enrich(ask):
    where = f"extraction_day = '{day(4)}' AND attribute IN ('Age', 'DaysDelta')"
    assert ask("channel_name_enrich", CHANNEL_HISTORY, where) == [
        (day(4), None, None, None, "DaysDelta", "Evolution", 2),
        (day(4), "Uno", day(0), 4, "Age", "Evolution", 4 / 365.25),
        (day(4), "Uno", day(0), 4, "DaysDelta", "Evolution", 3),
    ]


def test_video_day_slice(ask):
    dos_row = (day(2), "Dos", "gatos 7 the", "Link de, x", day(0), 4, 0, 0, 2)
    uno_row = (day(2), "Uno", "Gatos de gato", "", day(0), 12.5, 0, 0, 2)
    assert ask("video_day_slice", VIDEO_CHART) == [
        (1, *dos_row, 2),
        (1, *uno_row, 2),
        (2, *dos_row, 1),
    ]
    assert ask("video_day_slice", VIDEO_CHART, day=day(1)) == [
        (0, day(1), *uno_row[1:5], 1, 0, 0, 1, 1)
    ]


def test_selection_top_words(ask):
    assert ask(
        "selection_top_words", VIDEO_CHART, "field = 'title' OR selection_id = 2"
    ) == [
        (1, "title", "gato", 3, 1, 1),
        (2, "descr", "URL", 1, 1, 1),
        (2, "descr", "de", 1, 2, 1),
        (2, "descr", "x", 1, 3, 1),
        (2, "title", "gatos", 1, 1, 1),
    ]


def test_bag_of_words(ask):
    assert ask("bag_of_words", VIDEO_CHART) == [
        ("descr", "b", "3", "de", 1),
        ("descr", "b", "3", "url", 1),
        ("title", "a", "1", "gato", 1),
        ("title", "a", "1", "gatos", 1),
        ("title", "b", "3", "gatos", 1),
        ("title", "b", "3", "the", 1),
    ]


def test_distinct_entities_and_days(ask):
    tables = CHANNEL_HISTORY | {VIDEO_VARIABLES: views(v={1: 1, 5: 1}, V={1: 1})}
    tables[CHANNEL_DETAILS] = channels(a="Uno", b="Uno", idle="Dos")
    channel_id_rows = [
        ("channel_id", "a"),
        ("channel_id", "b"),
        ("channel_id", "orphan"),
    ]
    assert ask("distinct_entities", tables) == [
        *channel_id_rows,
        ("channel_name", "Uno"),
        ("video_id", "V"),
        ("video_id", "v"),
    ]
    assert ask("distinct_extraction_days", tables) == [
        (day(1), 2, False, 2),
        (day(5), 1, True, 1),
    ]


def test_constraint_violations(ask):
    bundle_rows = [
        make_video_row(1, "v", 1, title="😀" * 100, descr=None),
        make_video_row(2, "v", 1, title="t" * 100 + " "),
    ]
    tables = {
        BUNDLE_VIDEOS: [
            *bundle_rows,
            make_video_row(3, None, 1),
            make_video_row(4, None, 1),
            make_video_row(5, "V", 1, title=""),
        ],
        BUNDLE_CHANNELS: [make_channel_row(1, "a", 1, channel_name=None)],
        CHANNEL_EVOLUTION: subscribers(a={1: 5}),
    }
    assert ask("constraint_violations", tables) == [
        ("bundle_channels", 1, "stored_key", "channel_id"),
        ("bundle_videos", 1, "repeated_key", "video_id"),
        ("bundle_videos", 2, "repeated_key", "video_id"),
        ("bundle_videos", 2, "too_long", "title"),
        ("bundle_videos", 3, "missing", "video_id"),
        ("bundle_videos", 4, "missing", "video_id"),
    ]


def test_extraction_coverage(ask):
    # All responses, including the malformed ones, are synthetic test data.
    playlist_body = json.dumps(
        {
            "items": [
                {"snippet": {"resourceId": {"videoId": video_id}}}
                for video_id in "aabcd"
            ]
        }
    )
    video_bodies = [
        ("a", '{"items": []}'),
        ("a", '{"items": [{}]}'),
        ("b", "<html>"),
        ("b", '{"items": []}'),
        ("c", None),
    ]
    responses = [
        (n, day(1), make_timestamp(1), body, "c", video_id)
        for n, (video_id, body) in enumerate(video_bodies)
    ]
    tables = {
        PLAYLIST_PAGES: [
            (1, day(1), make_timestamp(1), playlist_body, "p", None),
            (2, day(1), make_timestamp(1), "{", "broken", None),
        ],
        VIDEO_RESPONSES: [
            *responses,
            (9, day(2), make_timestamp(2), '{"items": [{}]}', "c", "d"),
        ],
    }
    assert ask("extraction_coverage", tables) == [
        (day(1), "broken", 0, 0, 0, 0, 0),
        (day(1), "p", 4, 1, 1, 1, 1),
    ]


def test_orphans_and_reconciliation(ask):
    tables = {
        CHANNEL_DETAILS: channels(a="A", idle="I"),
        CHANNEL_EVOLUTION: subscribers(a={1: 5, 2: 6}, x={1: 1}),
        VIDEO_STATICS: [
            video("a", "shared"),
            video("y", "shared"),
            video("a", "own"),
            video("a", "unseen"),
        ],
        VIDEO_VARIABLES: views(shared={1: 40}, own={1: 20}, lost={1: 1, 2: 1}),
    }
    assert ask("orphan_audit", tables) == [
        ("channel_without_details", "x", 1),
        ("channel_without_facts", "idle", 1),
        ("video_in_several_channels", "shared", 2),
        ("video_without_facts", "unseen", 1),
        ("video_without_statics", "lost", 2),
        ("videos_of_unknown_channel", "y", 1),
    ]
    assert ask("channel_video_reconciliation", tables) == [
        ("a", day(1), 50, 1, 60, 2, -10, -1),
        ("a", day(2), 60, 1, 0, 0, 60, 1),
        ("x", day(1), 10, 1, 0, 0, 10, 1),
        ("y", day(1), None, None, 40, 1, None, None),
    ]


def test_stored_day_disagreements(ask):
    bundle_rows = [
        make_video_row(1, "same", 1),
        make_video_row(2, "other", 1, 9),
        make_video_row(3, "new", 1),
        make_video_row(4, "new", 3),
    ]
    tables = {
        VIDEO_VARIABLES: views(same={1: 1, 2: 1}, other={1: 1}, gone={1: 1}),
        BUNDLE_VIDEOS: bundle_rows,
    }
    assert ask("stored_day_disagreements", tables) == [(day(1), 1, 1, 1, 1)]


def test_snapshot_gaps(ask):
    assert ask(
        "snapshot_gaps",
        CHANNEL_HISTORY | {VIDEO_VARIABLES: views(v={1: 0, 3: 0, 4: 0})},
    ) == [
        ("channel", "a", day(2), day(3), 2, 1),
        ("channel", "orphan", day(3), day(3), 1, 0),
        ("video", "v", day(2), day(2), 1, 0),
    ]


def test_vanished_videos(ask):
    facts = views(
        steady=dict.fromkeys((1, 2, 3, 8, 9), 0),
        gone={1: 5, 2: 6},
        recent={3: 0},
        back={1: 0, 9: 0},
    )
    statics = [
        *(video("a", video_id) for video_id in ("steady", "gone", "recent", "back")),
        video("b", "gone"),
    ]
    assert ask("vanished_videos", {VIDEO_STATICS: statics, VIDEO_VARIABLES: facts}) == [
        ("a", "gone", day(2), 6, 3)
    ]


def test_counter_drops(ask):
    assert ask(
        "counter_drops",
        {VIDEO_VARIABLES: views(v={1: 10, 3: 8, 4: 0, 5: 0, 6: 8, 7: 9})},
    ) == [
        ("v", day(3), "viewCount", 10, 8, None),
        ("v", day(4), "viewCount", 8, 0, day(6)),
    ]


def test_channel_growth_ranking(ask):
    facts = subscribers(
        a={1: 1, 2: 10, 3: 1, 30: 15},
        b={1: 0, 20: 5},
        c={2: 4, 30: 3},
        left={1: 1},
        new={3: 1, 30: 9},
    )
    assert ask(
        "channel_growth_ranking",
        {CHANNEL_DETAILS: channels(a="A"), CHANNEL_EVOLUTION: facts},
    ) == [
        ("a", "A", 28, 5, 50, 0.5, 1),
        ("b", None, 19, 5, 50, None, 1),
        ("c", None, 28, -1, -10, -0.25, 3),
    ]


def test_channel_rolling_growth(ask):
    assert ask(
        "channel_rolling_growth",
        {CHANNEL_EVOLUTION: subscribers(a={1: 0, 3: 4, 9: 16, 10: 11})},
    ) == [
        ("a", day(1), 0, None, None),
        ("a", day(3), 2, 20, 2),
        ("a", day(9), 8, 20, 2),
        ("a", day(10), 7, 10, 1),
    ]


def test_channel_net_and_pct_change(ask):
    facts = subscribers(gap={1: 4, 5: 6, 6: 3}, late={2: 0, 5: 7})
    actual_rows = ask(
        "channel_net_and_pct_change",
        {CHANNEL_EVOLUTION: facts},
        "attribute = 'subscribers'",
    )
    assert [
        (channel_id, extraction_day.day, *changes)
        for channel_id, extraction_day, _, *changes in actual_rows
    ] == [
        ("gap", 1, None, None),
        ("gap", 2, None, 0),
        ("gap", 5, None, 0.5),
        ("gap", 6, -3, -0.5),
        ("late", 1, None, None),
        ("late", 2, None, None),
        ("late", 5, 7, None),
        ("late", 6, None, 0),
    ]


def test_weekly_engagement_totals(ask):
    # Day 8 is a Sunday, so day 9 starts a new week.
    facts = [
        ("v", day(7), 0, 0, 0),
        ("v", day(8), 10, 5, 1),
        ("v", day(9), 8, 7, 1),
        *views(orphan={7: 0, 8: 99}),
    ]
    tables = {VIDEO_STATICS: [video("a", "v"), video("b", "v")], VIDEO_VARIABLES: facts}
    assert ask("weekly_engagement_totals", tables, "NOT channel_id <=> 'b'") == [
        ("channel", "a", None, 1, 8, 7, 1, 0.875),
        ("channel_week", "a", day(2), 1, 10, 5, 1, 0.5),
        ("channel_week", "a", day(9), 1, -2, 2, 0, None),
        ("total", None, None, 1, 16, 14, 2, 0.875),
        ("week", None, day(2), 1, 20, 10, 2, 0.5),
        ("week", None, day(9), 1, -4, 4, 0, None),
    ]


def test_top_videos_per_channel(ask):
    views_by_video = {video_id: {2: 0, 3: 1} for video_id in "abcdefghij"} | {
        "z": {1: 0, 3: 20},
        "flat": {2: 5, 3: 5},
    }
    tables = {
        VIDEO_STATICS: [video("c", video_id) for video_id in views_by_video],
        VIDEO_VARIABLES: views(**views_by_video),
    }
    tied_rows = [
        ("c", day(3), rank, video_id, "t", 1, 0.05)
        for rank, video_id in enumerate("abcdefghi", start=2)
    ]
    assert ask("top_videos_per_channel", tables) == [
        ("c", day(3), 1, "z", "t", 10, 0.5),
        *tied_rows,
    ]


def test_video_launch_curves(ask):
    views_by_video = {
        "a": {-1: 99, 0: 1, 6: 10, 8: 50},
        "b": {1: 2, 7: 30, 28: 70},
        "young": {0: 3},
        "late": {2: 1, 7: 1},
    }
    tables = {
        VIDEO_STATICS: [video("c", video_id) for video_id in views_by_video],
        VIDEO_VARIABLES: views(**views_by_video),
    }
    assert ask("video_launch_curves", tables) == [
        ("c", "a", 1, 10, None, 0.5),
        ("c", "b", 2, 30, 70, 1.5),
        ("c", "young", None, None, None, None),
    ]


def test_video_daily_interpolation(ask):
    assert ask(
        "video_daily_interpolation", {VIDEO_VARIABLES: views(v={1: 10, 3: 15, 4: 12})}
    ) == [
        ("v", day(1), True, 10, None),
        ("v", day(2), False, 12.5, 2.5),
        ("v", day(3), True, 15, 2.5),
        ("v", day(4), True, 12, -3),
    ]


def test_video_view_spikes(ask):
    def make_linear_series(views_per_day, num_days):
        return {n: views_per_day * n for n in range(num_days + 1)}

    facts = views(
        spike=make_linear_series(20, 7) | {8: 240},
        too_small=make_linear_series(1, 7) | {8: 106},
        too_mild=make_linear_series(30, 7) | {8: 359},
        too_early=make_linear_series(20, 6) | {7: 999},
        after_gap=make_linear_series(20, 7) | {9: 999},
    )
    assert ask("video_view_spikes", {VIDEO_VARIABLES: facts}) == [
        ("spike", day(8), 100, 20)
    ]


def test_upload_cadence(ask):
    # Two uploads on the same Sunday and one on each of two Tuesdays.
    statics = [
        video("a", str(n), created=created) for n, created in enumerate((1, 1, 3, 10))
    ] + [video("b", "v")]
    assert ask("upload_cadence", {VIDEO_STATICS: statics}) == [
        ("a", 4, 3, day(1), day(10), 4.5, 7, 2),
        ("b", 1, 1, day(0), day(0), None, None, 6),
    ]


def test_duration_band_performance(ask):
    latest_counts_by_duration = {
        0: (0, 1),
        1: (10, 1),
        60: (15, 4),
        61: (8, 0),
        3600: (4, 1),
        3601: (2, 2),
    }
    facts = [
        (str(seconds), day(2), *counts, 0)
        for seconds, counts in latest_counts_by_duration.items()
    ]
    tables = {
        VIDEO_STATICS: [
            video("c", str(seconds), duration=seconds)
            for seconds in (*latest_counts_by_duration, 1200)
        ],
        VIDEO_VARIABLES: facts + views(**{"1": {1: 99}}),
    }
    assert ask("duration_band_performance", tables) == [
        ("long", 2022, 1, 4, 0.25, 0),
        ("medium", 2022, 1, 8, 0, 0),
        ("short", 2022, 2, 12.5, 0.2, 0),
        ("unknown", 2022, 1, 0, None, None),
        ("very_long", 2022, 1, 2, 1, 0),
    ]


def test_title_and_name_histories(ask):
    snapshots = [
        (9, "A", 100),
        (1, "A", 0),
        (3, "A", 10),
        (5, "a", 20),
        (5, "later line", 0),
        (7, None, 0),
    ]
    tables = {
        BUNDLE_VIDEOS: [
            make_video_row(row_id, "x", day_number, count, title=text)
            for row_id, (day_number, text, count) in enumerate(snapshots)
        ],
        BUNDLE_CHANNELS: [
            make_channel_row(row_id, "x", day_number, channel_name=text)
            for row_id, (day_number, text, _) in enumerate(snapshots)
        ],
    }
    expected_versions = [
        ("x", 1, "A", day(1), day(5), 2),
        ("x", 2, "a", day(5), day(9), 1),
        ("x", 3, "A", day(9), None, 1),
    ]
    assert (
        ask("video_title_history", tables)
        == ask("channel_name_history", tables)
        == expected_versions
    )
    expected_changes = [
        ("x", day(5), "A", "a", 5, 20, 4),
        ("x", day(9), "a", "A", 15, None, None),
    ]
    assert ask("title_change_impact", tables) == expected_changes


def test_channel_keywords(ask):
    statics = [
        video("a", "1", "Sol mar de 42 LINK", "sol río"),
        video("a", "2", "Sol mar de 42 LINK", "ola"),
    ]
    tables = {
        VIDEO_STATICS: [*statics, video("b", "3", "mar x")],
        STOP_WORDS: [("de", "es")],
    }
    assert ask("channel_keywords", tables) == [
        ("a", "mar", 1, 2, 0, 4),
        ("a", "ola", 1, 1, pytest.approx(log(2)), 2),
        ("a", "río", 1, 1, pytest.approx(log(2)), 3),
        ("a", "sol", 2, 1, pytest.approx(2 * log(2)), 1),
        ("b", "mar", 1, 2, 0, 1),
    ]


def test_title_word_performance(ask):
    videos = {
        "p": ("a", "Sol sol de", 10),
        "q": ("a", "sol mar de", 30),
        "r": ("b", "sol mar de", 7),
    }
    videos["in a channel without views"] = ("z", "mar", 0)
    tables = {
        VIDEO_STATICS: [
            video(channel_id, video_id, title)
            for video_id, (channel_id, title, _) in videos.items()
        ],
        VIDEO_VARIABLES: views(
            **{video_id: {1: count} for video_id, (_, _, count) in videos.items()}
        ),
        STOP_WORDS: [("de", "en")],
    }
    assert ask("title_word_performance", tables) == [("sol", 3, 2, 1)]
