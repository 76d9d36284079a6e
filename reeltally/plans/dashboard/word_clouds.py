"""Word clouds and per-document term counts for video titles and descriptions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.functions.words import (
    cloud_words,
    is_number,
    normalize_text,
    pieces,
    singular,
    terms,
    strip_possessive,
)
from reeltally.operators.days import get_distinct_days, day_partition_filter
from reeltally.operators.picks import first_by, top_n_per_group
from reeltally.operators.texts import unpivot_text_fields, remove_stop_words
from reeltally.plans.dashboard.choices import ALL, is_channel_selected
from reeltally.plans.dashboard.videos import (
    default_day,
    get_visible_videos,
    with_resolved_day,
)
from reeltally.schemas import DAY, VIDEO_STATICS
from reeltally.sources.tables import Tables

WORDS_PER_CLOUD = 200


def word_clouds(
    videos: DataFrame,
    stop_words: DataFrame,
    by: Sequence[str] = (),
    max_words: int = WORDS_PER_CLOUD,
) -> DataFrame:
    """Return the most frequent words per `by` group, separately for distinct titles and distinct descriptions.

    Spanish stop words are removed only as whitespace-delimited tokens; English stop words and numbers are removed
    wherever they form a word. A plural is merged into its singular if both occur. `weight` is relative to the top word.
    """
    group_keys = [*by, "field"]
    word = F.col("word")
    total_occurrences = F.sum("occurrences").alias("occurrences")
    # Pre-aggregate tokens so that later steps run once per distinct token rather than once per occurrence.
    token_counts = (
        unpivot_text_fields(videos, by)
        .distinct()
        .select(
            *group_keys, F.explode(pieces(normalize_text(F.col("text")))).alias("piece")
        )
        .groupBy(*group_keys, "piece")
        .agg(F.count("*").alias("occurrences"))
    )
    words = (
        remove_stop_words(token_counts, "piece", stop_words, "es")
        .withColumn("word", F.explode(cloud_words(F.col("piece"))))
        .withColumn("word", strip_possessive(word))
        .filter(~is_number(word))
    )
    # Each group contains a singular, its plural or both. The singular sorts first, so `min` prefers it.
    word_counts = (
        remove_stop_words(words, "word", stop_words, "en")
        .groupBy(*group_keys, singular(word))
        .agg(F.min(word).alias("word"), total_occurrences)
        .select(*group_keys, "word", "occurrences")
    )
    ranked_words = top_n_per_group(
        word_counts, group_keys, [F.desc("occurrences"), "word"], max_words, "word_rank"
    )
    return ranked_words.withColumn(
        "weight",
        F.col("occurrences")
        / F.max("occurrences").over(Window.partitionBy(*group_keys)),
    )


def count_terms(statics: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count term occurrences per distinct title and description. Each text is keyed by the first video that has it."""
    document_key = ["field", *VIDEO_STATICS.key]
    texts = first_by(
        unpivot_text_fields(statics, VIDEO_STATICS.key),
        ["field", "text"],
        VIDEO_STATICS.key,
    )
    tokens = texts.select(
        *document_key,
        F.explode(pieces(normalize_text(F.col("text"), "url"))).alias("piece"),
    )
    return (
        remove_stop_words(tokens, "piece", stop_words, "es")
        .select(*document_key, F.explode(terms(F.col("piece"))).alias("term"))
        .groupBy(*document_key, "term")
        .agg(F.count("*").alias("occurrences"))
    )


def top_words(
    spark: SparkSession,
    folder: str,
    day: date | None = None,
    channels: Sequence[str] = (ALL,),
    stop_words: DataFrame | None = None,
) -> DataFrame:
    """Build both word clouds for the selected channels and day, defaulting to all channels and the latest day."""
    tables = Tables(spark, folder)
    facts = tables.video_variables
    visible_videos = get_visible_videos(tables.video_statics, tables.channel_details)
    day_facts = facts.filter(
        F.col(DAY) == (default_day(facts, visible_videos) if day is None else day)
    )
    videos = visible_videos.filter(is_channel_selected(channels)).join(
        day_facts, "video_id", "left_semi"
    )
    return word_clouds(videos, tables.stop_words if stop_words is None else stop_words)


def selection_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Build the title and description word clouds for all saved selections in a single run."""
    tables = Tables(spark, folder)
    facts = tables.video_variables
    visible_videos = get_visible_videos(tables.video_statics, tables.channel_details)
    resolved_selections = with_resolved_day(
        tables.dashboard_selections, facts, visible_videos
    )
    videos = (
        facts.filter(day_partition_filter(get_distinct_days(resolved_selections)))
        .join(visible_videos, "video_id")
        .join(resolved_selections, DAY)
    )
    return word_clouds(
        videos.filter(is_channel_selected(F.col("channel_names"))),
        tables.stop_words,
        by=["selection_id"],
    )


def bag_of_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return document-term counts for all distinct titles and descriptions, excluding Spanish stop words."""
    tables = Tables(spark, folder)
    return count_terms(tables.video_statics, tables.stop_words)
