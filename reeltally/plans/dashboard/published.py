"""Dashboard queries served entirely from the published marts, with or without pseudonymisation."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.day_sets import listed
from reeltally.operators.days import get_distinct_days
from reeltally.operators.reshape import filter_actuals, union_by_name, to_wide
from reeltally.plans.dashboard.channels import (
    build_bubble_charts,
    build_line_chart_points,
    with_channel_names,
)
from reeltally.plans.dashboard.choices import ALL, Selection
from reeltally.plans.dashboard.videos import (
    get_visible_videos,
    build_resolved_day_slices,
)
from reeltally.plans.dashboard.word_clouds import word_clouds
from reeltally.plans.marts.long_marts import VIDEOS
from reeltally.plans.marts.pseudonyms import Pseudonyms, PseudonymStore
from reeltally.plans.marts.publish import publish_marts
from reeltally.plans.marts.videos import VIDEO_SERIES_KEY
from reeltally.plans.sandbox import Sandbox
from reeltally.schemas import (
    CHANNEL_COUNTERS,
    CHANNEL_DIRECTORY,
    CHANNEL_MART,
    DAY,
    STOP_WORDS,
    VIDEO_COUNTERS,
    VIDEO_DIRECTORY,
    VIDEO_MART,
    WAREHOUSE_TABLES,
)
from reeltally.session import run_concurrently
from reeltally.sources.marts import MartStore
from reeltally.sources.scratch import materialize
from reeltally.sources.tables import Tables, create_empty_df, read_tables

# A single selection or a DataFrame of saved selections. Results for a DataFrame include `selection_id`.
Requests = Selection | DataFrame

_RESULT_COLUMNS = [
    "selection_id",
    "chart",
    DAY,
    "channel_name",
    "title",
    "descr",
    "created_on",
    "item",
    "item_value",
]


class Dashboard:
    """Chart queries pinned to the release that is current at construction, so all charts are consistent.

    Channels are selected by their published names. Video charts read only the requested days. The marts are the
    only data source, and access is read-only.
    """

    def __init__(self, marts: MartStore) -> None:
        self.spark = marts.spark
        self.release = marts.current()

    def channel_names(self) -> DataFrame:
        """Return the selectable names other than `All`: those of channels with at least one snapshot."""
        channels_with_history = (
            self.release.read(CHANNEL_MART).select("channel_id").distinct()
        )
        channels = self.release.read(CHANNEL_DIRECTORY).join(
            channels_with_history, "channel_id", "left_semi"
        )
        return (
            channels.select("channel_name").dropna().distinct().orderBy("channel_name")
        )

    def days(self) -> DataFrame:
        """Return the selectable days (those with a visible video), newest first, using the mart index if present."""
        if not self.release.has(VIDEOS.index):
            return self._shown_days(None).orderBy(F.desc(DAY))
        index = self.release.read(VIDEOS.index).join(
            self._shown, "video_id", "left_semi"
        )
        periods = index.groupBy(F.lit(ALL).alias("videos"), "period").agg(
            F.bit_or("days").alias("days")
        )
        return listed(periods, "videos", F.col("days")).select(DAY).orderBy(F.desc(DAY))

    @cached_property
    def latest_day(self) -> date | None:
        """The default day to display. Earlier days are checked only if the latest has no visible videos."""
        latest_visible_days = get_distinct_days(
            self._shown_days(self.release.days(VIDEO_MART)[-1:])
        )
        return max(latest_visible_days or get_distinct_days(self.days()), default=None)

    def channel_lines(self, requests: Requests = Selection()) -> DataFrame:
        """Return the selected counter's value or delta per selected channel and snapshot."""
        return self._answer(requests, self._lines).drop("attribute")

    def channel_bubbles(self, requests: Requests = Selection()) -> DataFrame:
        """Return the mean counters per day and selected channel name, with the axis limits."""
        return self._answer(requests, self._channel_bubbles)

    def video_bubbles(self, requests: Requests = Selection()) -> DataFrame:
        """Return the videos for the selected channels and day, with their distinct title count."""
        return self._answer(requests, self._video_bubbles)

    def word_clouds(
        self, requests: Requests = Selection(), stop_words: DataFrame | None = None
    ) -> DataFrame:
        """Return the selected videos' most frequent words. For pseudonymised marts, these are the pseudonyms."""
        return self._answer(
            requests,
            lambda selections: self._clouds(
                self._video_bubbles(selections), stop_words
            ),
        )

    def all_charts(
        self, requests: Requests = Selection(), stop_words: DataFrame | None = None
    ) -> DataFrame:
        """Return all charts in long format: one row per `chart`, data point and `item` (metric, statistic or word).

        Columns that do not apply to a chart are null.
        """

        def unpivot_bubbles(bubbles: DataFrame, chart: str) -> DataFrame:
            id_columns = [name for name in bubbles.columns if name in _RESULT_COLUMNS]
            return bubbles.unpivot(id_columns, None, "item", "item_value").withColumn(
                "chart", F.lit(chart)
            )

        def build_all_charts(selections: DataFrame) -> DataFrame:
            jobs = (
                lambda: self._channel_bubbles(selections),
                lambda: self._video_bubbles(selections),
            )
            channels, videos = run_concurrently(self.spark, jobs)
            lines = self._lines(selections).withColumnsRenamed(
                {"attribute": "item", "metric_value": "item_value"}
            )
            words = self._clouds(videos, stop_words).selectExpr(
                "selection_id",
                "field || '_cloud' AS chart",
                "word AS item",
                "double(occurrences) AS item_value",
            )
            channels = channels.withColumn(DAY, F.col("status_at").cast("date")).drop(
                "status_at"
            )
            bubbles = (
                unpivot_bubbles(channels, "channel_bubble"),
                unpivot_bubbles(videos, "video_bubble"),
            )
            return union_by_name(
                [lines.withColumn("chart", F.lit("line")), *bubbles, words]
            ).select(*_RESULT_COLUMNS)

        return self._answer(requests, build_all_charts)

    def _answer(
        self, requests: Requests, build_chart: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if isinstance(requests, Selection):
            return build_chart(requests.as_table(self.spark)).drop("selection_id")
        return build_chart(requests)

    def _lines(self, selections: DataFrame) -> DataFrame:
        mart_with_names = with_channel_names(
            self.release.read(CHANNEL_MART), self.release.read(CHANNEL_DIRECTORY)
        )
        return build_line_chart_points(mart_with_names, selections)

    def _channel_bubbles(self, selections: DataFrame) -> DataFrame:
        wide_facts = to_wide(
            filter_actuals(self.release.read(CHANNEL_MART)),
            ["channel_id", DAY],
            CHANNEL_COUNTERS,
        )
        return build_bubble_charts(
            wide_facts, self.release.read(CHANNEL_DIRECTORY), selections
        )

    def _video_bubbles(self, selections: DataFrame) -> DataFrame:
        selected_days = {
            day for (day,) in selections.select("selected_day").distinct().collect()
        }
        default_day = self.latest_day if None in selected_days else None
        resolved_selections = selections.withColumn(
            DAY, F.coalesce("selected_day", F.lit(default_day))
        )
        long_facts = self.release.read(
            VIDEO_MART, {*selected_days, default_day} - {None}
        )
        wide_facts = to_wide(
            filter_actuals(long_facts), [*VIDEO_SERIES_KEY, DAY], VIDEO_COUNTERS
        )
        return build_resolved_day_slices(
            wide_facts,
            self._shown,
            resolved_selections.select("selection_id", "channel_names", DAY),
        )

    def _clouds(self, bubbles: DataFrame, stop_words: DataFrame | None) -> DataFrame:
        effective_stop_words = (
            create_empty_df(self.spark, STOP_WORDS)
            if stop_words is None
            else stop_words
        )
        return word_clouds(bubbles, effective_stop_words, by=["selection_id"])

    @cached_property
    def _shown(self) -> DataFrame:
        return get_visible_videos(
            self.release.read(VIDEO_DIRECTORY), self.release.read(CHANNEL_DIRECTORY)
        )

    def _shown_days(self, candidate_days: Sequence[date] | None) -> DataFrame:
        snapshots = (
            self.release.read(VIDEO_MART, candidate_days)
            .select(*VIDEO_SERIES_KEY, DAY)
            .distinct()
        )
        return (
            snapshots.join(self._shown, VIDEO_SERIES_KEY, "left_semi")
            .select(DAY)
            .distinct()
        )


def with_published_names(selections: DataFrame, pseudonyms: Pseudonyms) -> DataFrame:
    """Replace the channel names in saved selections with pseudonyms, keeping `All` and dropping unmapped names."""
    selected_names = selections.select(
        "selection_id", F.explode("channel_names").alias("chosen")
    )
    pseudonymised = pseudonyms.apply(
        selected_names.withColumn("channel_name", F.col("chosen"))
    )
    published_name = F.when(F.col("chosen") == ALL, ALL).otherwise(
        F.col("channel_name")
    )
    names_by_selection = pseudonymised.groupBy("selection_id").agg(
        F.collect_set(published_name).alias("channel_names")
    )
    return selections.drop("channel_names").join(
        names_by_selection, "selection_id", "left"
    )


def published_video_bubbles(
    spark: SparkSession,
    folder: str,
    day: date | None = None,
    channels: Sequence[str] = (ALL,),
) -> DataFrame:
    """Publish pseudonymised marts and build the video bubble chart using only those marts."""
    marts = Sandbox(spark).marts
    publish_marts(read_tables(spark, folder, WAREHOUSE_TABLES), marts)
    return Dashboard(marts).video_bubbles(Selection(day, channels))


def published_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Publish pseudonymised marts and build all charts for each saved selection using only those marts."""
    sandbox = Sandbox(spark)
    tables = Tables(spark, folder)
    pseudonym_store = PseudonymStore(spark, f"{sandbox.path}/private")
    publish_marts(
        read_tables(spark, folder, WAREHOUSE_TABLES),
        sandbox.marts,
        dictionaries=pseudonym_store,
    )
    requests = materialize(
        with_published_names(tables.dashboard_selections, pseudonym_store.read())
    )
    return Dashboard(sandbox.marts).all_charts(requests, tables.stop_words)
