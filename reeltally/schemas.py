"""The tables that the library reads and publishes. Schemas are declared here and never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

DAY = "extraction_day"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, partitioning and constraints.

    Attributes:
        columns: Column names and their Spark SQL types, in order.
        key: The primary key columns.
        day: The date partition column, if any.
        optional: The nullable columns.
        limits: The maximum length of each string column, in code points.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    day: str | None = None
    optional: tuple[str, ...] = ()
    limits: Mapping[str, int] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    @property
    def values(self) -> list[str]:
        """The non-key columns; for a fact table, its counters."""
        return [name for name in self.columns if name not in self.key]

    @property
    def entity(self) -> str:
        """The name of a warehouse table's entity ID column (channel or video)."""
        return [name for name in self.key if name != self.day][-1]

    def without(self, *excluded: str) -> Table:
        """Return a copy of the table definition without the `excluded` columns."""
        return replace(
            self,
            columns={
                name: data_type
                for name, data_type in self.columns.items()
                if name not in excluded
            },
        )


# Warehouse tables. There are no foreign keys: a fact with no matching channel or video dimension row is an orphan.

CHANNEL_DETAILS = Table(
    "channel_details",
    {
        "channel_id": "string",
        "channel_name": "string",
        "created_on": "date",
        "upload_playlist": "string",
    },
    key=("channel_id",),
    optional=("channel_name", "upload_playlist"),
    limits={"channel_id": 50, "channel_name": 50, "upload_playlist": 50},
)
CHANNEL_EVOLUTION = Table(
    "channel_evolution",
    {
        "channel_id": "string",
        DAY: "date",
        "views": "bigint",
        "subscribers": "bigint",
        "video_nr": "bigint",
    },
    key=("channel_id", DAY),
    day=DAY,
    limits={"channel_id": 50},
)
VIDEO_STATICS = Table(
    "video_statics",
    {
        "channel_id": "string",
        "video_id": "string",
        "created_on": "date",
        "title": "string",
        "descr": "string",
        "duration": "bigint",
    },
    key=("channel_id", "video_id"),
    limits={"channel_id": 50, "video_id": 50, "title": 100, "descr": 5000},
)
VIDEO_VARIABLES = Table(
    "video_variables",
    {
        "video_id": "string",
        DAY: "date",
        "view_count": "bigint",
        "like_count": "bigint",
        "comment_count": "bigint",
    },
    key=("video_id", DAY),
    day=DAY,
    limits={"video_id": 50},
)

CHANNEL_TABLES = (CHANNEL_DETAILS, CHANNEL_EVOLUTION)
VIDEO_TABLES = (VIDEO_STATICS, VIDEO_VARIABLES)
FACT_TABLES = (CHANNEL_EVOLUTION, VIDEO_VARIABLES)
WAREHOUSE_TABLES = (*CHANNEL_TABLES, *VIDEO_TABLES)

# Each fact table's counter columns, mapped to their published attribute names.
CHANNEL_COUNTERS = {
    "views": "views",
    "subscribers": "subscribers",
    "video_nr": "videoNr",
}
VIDEO_COUNTERS = {
    "view_count": "viewCount",
    "like_count": "likeCount",
    "comment_count": "commentCount",
}

# Landing tables. Each `body` is the raw JSON payload, which is unvalidated and may be malformed.

_RESPONSE_COLUMNS = {
    "response_id": "bigint",
    "run_day": "date",
    "fetched_at": "timestamp_ntz",
    "body": "string",
}

WATCHLISTS = Table("watchlists", {"watchlist_id": "bigint", "body": "string"})
CHANNEL_RESPONSES = Table("channel_responses", _RESPONSE_COLUMNS)
PLAYLIST_PAGES = Table(
    "playlist_pages",
    {**_RESPONSE_COLUMNS, "playlist_id": "string", "page_token": "string"},
)
VIDEO_RESPONSES = Table(
    "video_responses",
    {**_RESPONSE_COLUMNS, "channel_id": "string", "video_id": "string"},
)

RESPONSE_LOGS = (CHANNEL_RESPONSES, PLAYLIST_PAGES, VIDEO_RESPONSES)
LANDED_TABLES = (WATCHLISTS, *RESPONSE_LOGS)

# Bundles staged for loading. Each row has lineage columns and one line for each of two warehouse tables.

BUNDLE_LINE_COLUMNS = {
    "row_id": "bigint",
    "bundle_file": "string",
    "snapshot_day": "date",
    "arrived_at": "timestamp_ntz",
}

BUNDLE_CHANNELS = Table(
    "bundle_channels",
    {**BUNDLE_LINE_COLUMNS, **CHANNEL_DETAILS.columns, **CHANNEL_EVOLUTION.columns},
)
BUNDLE_VIDEOS = Table(
    "bundle_videos",
    {**BUNDLE_LINE_COLUMNS, **VIDEO_STATICS.columns, **VIDEO_VARIABLES.columns},
)

# Published marts. Long-format marts store totals as ACTUALS and deltas from the previous snapshot as EVOLUTION.

ACTUALS = "Actuals"
EVOLUTION = "Evolution"
_METRIC_COLUMNS = {
    "attribute": "string",
    "analysis_type": "string",
    "metric_value": "double",
}

CHANNEL_DIRECTORY = Table(
    "channel_directory",
    {"channel_id": "string", "channel_name": "string"},
    key=("channel_id",),
)
VIDEO_DIRECTORY = Table(
    "video_directory",
    {
        "channel_id": "string",
        "video_id": "string",
        "created_on": "date",
        "title": "string",
        "minutes": "double",
        "descr": "string",
    },
    key=("channel_id", "video_id"),
)
CHANNEL_MART = Table(
    "channel_level_over_time",
    {DAY: "date", "channel_id": "string", "created_on": "date", **_METRIC_COLUMNS},
    key=("channel_id", DAY, "attribute", "analysis_type"),
    day=DAY,
)
VIDEO_MART = Table(
    "video_level_over_time",
    {"channel_id": "string", DAY: "date", "video_id": "string", **_METRIC_COLUMNS},
    key=("channel_id", "video_id", DAY, "attribute", "analysis_type"),
    day=DAY,
)

MARTS = (CHANNEL_DIRECTORY, VIDEO_DIRECTORY, CHANNEL_MART, VIDEO_MART)

# Small configuration tables.

STOP_WORDS = Table("stop_words", {"word": "string", "lang": "string"})
DASHBOARD_SELECTIONS = Table(
    "dashboard_selections",
    {
        "selection_id": "bigint",
        "selected_day": "date",
        "metric": "string",
        "analysis_type": "string",
        "channel_names": "array<string>",
    },
)
