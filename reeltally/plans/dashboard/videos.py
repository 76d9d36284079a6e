"""Video bubble chart. Ids are not displayed, so videos with identical captions are aggregated into one bubble."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.measures import age_days
from reeltally.operators.days import get_distinct_days, latest_day, day_partition_filter
from reeltally.operators.joins import join_skewed
from reeltally.operators.reshape import filter_actuals, to_wide
from reeltally.plans.dashboard.choices import (
    resolve_selections,
    is_channel_selected,
    with_display_labels,
)
from reeltally.plans.marts.directories import directories
from reeltally.plans.marts.videos import (
    VIDEO_SERIES_KEY,
    video_mart,
    compute_video_deltas,
)
from reeltally.plans.sandbox import Sandbox
from reeltally.schemas import (
    CHANNEL_DIRECTORY,
    DAY,
    VIDEO_COUNTERS,
    VIDEO_DIRECTORY,
    VIDEO_MART,
)
from reeltally.sources.scratch import materialize
from reeltally.sources.tables import Tables

_CAPTION_COLUMNS = ["channel_name", "title", "descr", "created_on"]


def get_visible_videos(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the ids and captions of videos visible on the dashboard: those whose channel has a name."""
    channel_names = channels.select("channel_id", "channel_name").dropna()
    return videos.join(channel_names, "channel_id").select(
        *VIDEO_SERIES_KEY, *_CAPTION_COLUMNS
    )


def default_day(facts: DataFrame, visible_videos: DataFrame) -> Column:
    """Return the latest day with a fact for a visible video. History is scanned only if the newest day has none."""
    max_day = latest_day(facts)
    visible_facts = facts.join(visible_videos, "video_id", "left_semi")
    return (
        latest_day(visible_facts)
        if visible_facts.filter(F.col(DAY) == max_day).isEmpty()
        else max_day
    )


def video_bubbles(wide_facts: DataFrame, visible_videos: DataFrame) -> DataFrame:
    """Compute the mean counters and video age per day and caption. `channel_id` is optional in `wide_facts`.

    Facts are grouped by a hash of the caption, so long text columns are shuffled once per video, not once per fact.
    A single repartition on that hash serves both the aggregation and the caption join, and co-locates each video's
    facts for better compression. Only videos uploaded on the same day under the same channel name can share a caption.
    """
    hashed_captions = visible_videos.withColumn(
        "digest", F.unhex(F.sha2(F.to_json(F.struct(*_CAPTION_COLUMNS)), 256))
    )
    join_keys = [name for name in VIDEO_SERIES_KEY if name in wide_facts.columns]
    means = (
        wide_facts.join(hashed_captions.select(*join_keys, "digest"), join_keys)
        .repartition("digest")
        .groupBy("digest", DAY)
        .agg(*(F.avg(counter).alias(counter) for counter in VIDEO_COUNTERS))
    )
    bubbles = means.join(
        hashed_captions.select("digest", *_CAPTION_COLUMNS).dropDuplicates(["digest"]),
        "digest",
    )
    return bubbles.select(
        DAY,
        *_CAPTION_COLUMNS,
        *VIDEO_COUNTERS,
        age_days().cast("double").alias("video_age"),
    )


def with_resolved_day(
    selections: DataFrame, facts: DataFrame, visible_videos: DataFrame
) -> DataFrame:
    """Resolve each selection's `extraction_day`, falling back to the default day if none is selected."""
    day = F.coalesce("selected_day", default_day(facts, visible_videos))
    return selections.select("selection_id", "channel_names", day.alias(DAY))


def build_day_slices(
    facts: DataFrame, visible_videos: DataFrame, selections: DataFrame
) -> DataFrame:
    """Build the bubbles for each selection's day and channels, with the selection's distinct title count."""
    resolved_selections = with_resolved_day(selections, facts, visible_videos)
    return build_resolved_day_slices(
        facts.filter(day_partition_filter(get_distinct_days(resolved_selections))),
        visible_videos,
        resolved_selections,
    )


def build_resolved_day_slices(
    wide_facts: DataFrame, visible_videos: DataFrame, resolved_selections: DataFrame
) -> DataFrame:
    """Like `build_day_slices`, but take selections with a resolved `extraction_day` and those days' wide facts."""
    bubbles = video_bubbles(wide_facts, visible_videos)
    slices = materialize(
        bubbles.join(resolved_selections, DAY)
        .filter(is_channel_selected(F.col("channel_names")))
        .drop("channel_names")
    )
    title_counts = slices.groupBy("selection_id").agg(
        F.count_distinct("title").alias("title_count")
    )
    return join_skewed(slices, title_counts, ["selection_id"])


def video_metrics_pivot(
    spark: SparkSession, folder: str, labels: bool = False
) -> DataFrame:
    """Publish the video mart and both directories, then read them back to build the bubbles for all days."""
    tables = Tables(spark, folder)
    marts = Sandbox(spark).marts
    long_mart = video_mart(
        compute_video_deltas(tables.video_variables, tables.video_statics)
    )
    marts.publish(
        {VIDEO_MART: long_mart}
        | directories(tables.channel_details, tables.video_statics)
    )
    # Repartition by video rather than by snapshot to avoid a second shuffle for the caption join.
    long_facts = filter_actuals(marts.read(VIDEO_MART)).repartition(*VIDEO_SERIES_KEY)
    wide_facts = to_wide(long_facts, [*VIDEO_SERIES_KEY, DAY], VIDEO_COUNTERS)
    bubbles = video_bubbles(
        wide_facts,
        get_visible_videos(marts.read(VIDEO_DIRECTORY), marts.read(CHANNEL_DIRECTORY)),
    )
    return with_display_labels(bubbles) if labels else bubbles


def video_day_slice(
    spark: SparkSession,
    folder: str,
    day: date | None = None,
    channels: Sequence[str] | None = None,
) -> DataFrame:
    """Build the video bubble chart for `day` and `channels`, or for every saved selection if neither is given."""
    tables = Tables(spark, folder)
    visible_videos = get_visible_videos(tables.video_statics, tables.channel_details)
    return build_day_slices(
        tables.video_variables,
        visible_videos,
        resolve_selections(tables, day=day, channels=channels),
    )
