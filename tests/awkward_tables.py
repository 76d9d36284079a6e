"""Generate small edge-case tables that satisfy only the guarantees of the input data contract.

All data is synthetic, including the deliberately corrupted JSON and text.
"""

import json
import random
from itertools import count

from reeltally import schemas
from tests.helpers import day, make_timestamp

CHANNELS = ["c", "C", "c ", "", "c,1", 'c"2', "c\n3", "😀" * 50, "\ue000", "#c", "null"]
VIDEOS = [
    "v",
    "V",
    "v ",
    "",
    "v,1",
    'v"2',
    "v\r\n3",
    "😀",
    "\uffee",
    "NA",
    "x" * 50,
    *(f"v{n}" for n in range(4, 20)),
]
NAMES = [
    "Uno",
    "uno",
    "Uno ",
    "All",
    "",
    'Dos, "el show"',
    "Tres\\",
    "línea\nnueva",
    "😀" * 50,
    None,
]
TEXTS = [
    "",
    " ",
    "nan",
    "null",
    '""',
    "Canción 😀 NUEVA",
    "gato gatos Gatos perro's boss bosss s",
    "El LINK de LinkedIn links",
    "mas de, la casa\u00a0de\u2003la the they're 'quoted' ''",
    "ver https://a.example/x\nfin awwww! ht😀tp://b http www",
    'tab\there "quoted" back\\slash\r\nline\rend\\',
    "año an\u0303o 2023 ٢٣ x² a_b _ Зорвик 日本語",
    "  gato casa  ",
    "casa gato directo",
]
LONG_TEXTS = [
    "t" * 101,
    "😀" * 120 + "ok",
    "http://" + "x" * 5000,
    "d" * 5001,
    "é" * 100,
]
SECONDS = [-1, 0, 60, 61, 3601]
PLAYLISTS = ["p", "P", "", "q"]
TOKENS = [None, None, "a", "A", "b", "c", ""]
COUNTERS = ["0", "7", "007", 12, "9" * 15, "5", "31", "400", 8, "21"]
BAD_COUNTERS = [
    "",
    "-1",
    "1.5",
    "1,000",
    "9" * 19,
    "12\n",
    " 3",
    "٣",
    1.5,
    -4,
    True,
    None,
    {"n": 1},
]
DATES = [
    "2022-12-31T23:59:59-05:00",
    "2022-12-01T00:00:00.5Z",
    "2020-02-29",
    "2023-01-02T08:00:00Z",
]
BAD_DATES = ["2023-02-30T00:00:00Z", "2023-1-2T00:00:00Z", "ayer", "", 20230102, None]
DURATIONS = [
    "PT1H2M3S",
    "P1DT2H",
    "PT90S",
    "P0D",
    "PT",
    "P",
    "",
    "pt1s",
    "PT24H",
    "P999999999W",
    "PT1S\n",
    5,
    None,
]
BAD_BODIES = [
    None,
    "",
    " ",
    "<html>502</html>",
    '{"items": [{"id": "v"}]',
    '{"items": [{"id": "v"}]} trailing',
    '{"items": []}{"items": []}',
    "{'items': [{'id': 'v'}]}",
    '[{"items": [{"id": "v"}]}]',
    "null",
    "17",
    "{}",
    '{"items": []}',
    '{"items": [], "error": null}',
    '{"items": null}',
    '{"items": {"id": "v"}}',
    '{"items": "[1]"}',
    '{"error": {"code": 403}}',
    '{"error": {"code": "403"}}',
    '{"error": {"code": 4.5}}',
    '{"error": "quota"}',
]
STORED_DAYS = [-20, -1, *range(1, 6), *range(7, 18)]
BUNDLE_DAYS = [16, 17, 18, 20, 6, 19, 20, -3, 21]


def generate_edge_case_tables(seed):
    """Generate rows for every input table. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    tables = (
        _generate_warehouse_tables(rng)
        | _generate_bundle_tables(rng)
        | _generate_landing_tables(rng)
        | _generate_config_tables(rng)
    )
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_counter_series(rng, entity_id):
    start = rng.choice([0, 0, 0, 0, 3, 8, len(STORED_DAYS) - 1])
    days = STORED_DAYS[start : rng.choice([None, None, None, start + 4])]
    counters = [rng.choice([0, 0, -5, 100, 5_000_000_000]) for _ in range(3)]
    deltas = rng.choice(
        [[0], [1, 2, 3], [-3, 0, 20, 25, 30, 30, 900], [-3, 0, 20, 25, 30, 30, 900]]
    )
    for day_offset in days:
        counters = [value + rng.choice(deltas) for value in counters]
        if rng.random() < 0.93:
            yield entity_id, day(day_offset), *counters


def _generate_warehouse_tables(rng):
    channel_video_pairs = {
        (rng.choice(CHANNELS), video)
        for video in VIDEOS[:-3]
        for _ in range(rng.choice([1, 1, 2, 3]))
    }
    channel_video_pairs |= {("c", video) for video in VIDEOS[8:16]}
    return {
        schemas.CHANNEL_DETAILS: [
            (
                channel,
                rng.choice(NAMES),
                day(rng.choice([-900, 3])),
                rng.choice([*PLAYLISTS, None]),
            )
            for channel in CHANNELS[:-2]
        ],
        schemas.CHANNEL_EVOLUTION: [
            row
            for channel in CHANNELS[:7] + CHANNELS[8:]
            for row in _generate_counter_series(rng, channel)
        ],
        schemas.VIDEO_STATICS: [
            (
                *ids,
                day(rng.choice([-400, -20, -20, 1, 9])),
                *rng.choices(TEXTS, k=2),
                rng.choice(SECONDS),
            )
            for ids in sorted(channel_video_pairs)
        ],
        schemas.VIDEO_VARIABLES: [
            row
            for video in VIDEOS
            if video != "v4"
            for row in _generate_counter_series(rng, video)
        ],
    }


def _generate_bundle_tables(rng):
    row_ids = iter(rng.sample(range(-500, 5000), 1500))
    channel_rows, video_rows = [], []
    for arrival_index, day_offset in enumerate(BUNDLE_DAYS):
        is_corrupt = arrival_index % 3 == 1

        def make_row(**fields):
            fields["extraction_day"] = day(
                day_offset + (is_corrupt and rng.random() < 0.2)
            )
            metadata = {
                "row_id": next(row_ids),
                "bundle_file": f"file {9 - arrival_index}",
                "snapshot_day": day(day_offset),
            }
            populated_fields = {
                name: value
                for name, value in fields.items()
                if not is_corrupt or rng.random() < 0.93
            }
            return (
                metadata
                | {
                    "arrived_at": make_timestamp(
                        30 + arrival_index // 2, rng.choice([0, 0, 5])
                    )
                }
                | populated_fields
            )

        def sample_ids(existing_ids, new_ids):
            return (
                rng.choices([*existing_ids, *new_ids, "y" * 51], k=20)
                if is_corrupt
                else rng.sample([*existing_ids, *new_ids], 10)
            )

        for channel in sample_ids(CHANNELS, ["new", "New"]):
            name, playlist = rng.choice([*NAMES, "n" * 51]), rng.choice(
                [*PLAYLISTS, None, "p" * 51]
            )
            counters = {
                name: rng.randrange(-1, 999) for name in schemas.CHANNEL_COUNTERS
            }
            details = {
                "channel_name": name,
                "created_on": day(0),
                "upload_playlist": playlist,
            }
            channel_rows.append(make_row(channel_id=channel, **details, **counters))
        for video in sample_ids(VIDEOS[:5] + VIDEOS[-3:], ["n1", "N1", "n2", "n3"]):
            text_fields = {
                "title": rng.choice(TEXTS[4:9] + LONG_TEXTS),
                "descr": rng.choice([*TEXTS, *LONG_TEXTS, None]),
            }
            counters = {name: rng.randrange(-1, 999) for name in schemas.VIDEO_COUNTERS}
            channel = rng.choice(["c", "c", "C", "new", "y" * 51])
            static_fields = {
                "created_on": day(day_offset % 2),
                "duration": 5,
                **text_fields,
            }
            video_rows.append(
                make_row(
                    channel_id=channel, video_id=video, **static_fields, **counters
                )
            )
    return {schemas.BUNDLE_CHANNELS: channel_rows, schemas.BUNDLE_VIDEOS: video_rows}


def _generate_landing_tables(rng):
    def sample_value(common_values, edge_cases):
        return rng.choice(common_values if rng.random() < 0.9 else edge_cases)

    def sample_fields(**fields):
        return {name: value for name, value in fields.items() if rng.random() < 0.97}

    def make_counters(*names):
        return sample_fields(
            **{name: sample_value(COUNTERS, BAD_COUNTERS) for name in names}
        )

    def make_channel_item():
        return sample_fields(
            id=rng.choice([*CHANNELS[:6], "new"]),
            snippet=sample_fields(
                title=rng.choice([*NAMES, "n" * 51]),
                publishedAt=sample_value(DATES, BAD_DATES),
            ),
            statistics=make_counters("viewCount", "subscriberCount", "videoCount"),
            contentDetails={
                "relatedPlaylists": sample_fields(uploads=rng.choice(PLAYLISTS[:3]))
            },
        )

    def make_playlist_item():
        return {
            "snippet": {
                "resourceId": sample_fields(
                    videoId=rng.choice([*VIDEOS[:12], "n1", "n9", None])
                )
            }
        }

    def make_video_item():
        text_fields = {
            "title": sample_value(TEXTS, LONG_TEXTS),
            "description": rng.choice([*TEXTS, None]),
        }
        return sample_fields(
            id=rng.choice([*VIDEOS[:8], "n1", "n9", "unlisted"]),
            snippet=sample_fields(
                channelId=rng.choice(CHANNELS),
                publishedAt=sample_value(DATES, BAD_DATES),
                **text_fields,
            ),
            statistics=make_counters("viewCount", "likeCount", "commentCount"),
            contentDetails=sample_value(
                [sample_fields(duration=rng.choice(DURATIONS))], ["text", []]
            ),
        )

    def make_responses(num_responses, make_item, make_request_params):
        rows = []
        for response_id in range(num_responses):
            items = [
                sample_value([make_item()], [make_item(), make_item(), None, 5, "text"])
                for _ in range(rng.randint(1, 3))
            ]
            payload = {
                "kind": "list",
                "items": items,
                "nextPageToken": rng.choice(TOKENS),
            }
            payload_json = json.dumps(
                payload | sample_value([{}], [{}, {"error": {"code": 500}}]),
                indent=rng.choice([None, 1]),
            )
            body = (
                BAD_BODIES[response_id]
                if response_id < len(BAD_BODIES)
                else payload_json
            )
            run_day = rng.choice([21, 22])
            row = (
                response_id,
                day(run_day),
                make_timestamp(run_day, rng.choice([600, 614, 615, 1439, 1500])),
                body,
                *make_request_params(),
            )
            rows += [row] * rng.choice([1, 1, 1, 3])
        return rows

    watchlists = [
        json.dumps(dict(enumerate(CHANNELS[:4]))),
        '{"z": "c,1", "a": "new", "z": "c", "gone": "x", "gone": null, "n": 5, "o": {"a": "c"}, "": " c", "Z": "c"}',
        '{"late": null, "b": "C", "late": "new"}',
        *BAD_BODIES[:12],
    ]
    return {
        schemas.WATCHLISTS: list(zip(count(1), watchlists)),
        schemas.CHANNEL_RESPONSES: make_responses(45, make_channel_item, tuple),
        schemas.PLAYLIST_PAGES: make_responses(
            70, make_playlist_item, lambda: (rng.choice(PLAYLISTS), rng.choice(TOKENS))
        ),
        schemas.VIDEO_RESPONSES: make_responses(
            70, make_video_item, lambda: ("c", rng.choice(VIDEOS))
        ),
    }


def _generate_config_tables(rng):
    stop_words = {
        "es": ["de", "la", "el", "más", "no"],
        "en": ["the", "they're", "no", "url"],
    }
    channel_filters = [
        ["All"],
        ["All"],
        [None, "All"],
        ["Uno", "Uno", None],
        NAMES[1:3],
        NAMES[4:],
        ["all"],
        [],
        None,
    ]
    return {
        schemas.STOP_WORDS: [
            (word, lang) for lang, words in stop_words.items() for word in words
        ],
        schemas.DASHBOARD_SELECTIONS: [
            (
                selection_id,
                rng.choice([None, None, day(9), day(17), day(6)]),
                rng.choice(["views", "subscribers", "videoNr", "videoNr", "Age"]),
                rng.choice(["Actuals", "Evolution", "Evolution", "actuals"]),
                channel_names,
            )
            for selection_id, channel_names in enumerate(channel_filters * 2)
        ],
    }
