"""Keyword reports: distinctive terms per channel and title terms associated with higher view counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.measures import rate
from reeltally.functions.words import terms
from reeltally.operators.joins import join_skewed
from reeltally.operators.medians import exact_median
from reeltally.operators.picks import top_n_per_group
from reeltally.operators.texts import (
    filter_subject_terms,
    unpivot_text_fields,
    remove_stop_words,
)
from reeltally.plans.analytics.catalogue import with_latest_counters
from reeltally.sources.scratch import materialize
from reeltally.sources.tables import Tables


def get_top_tfidf_terms(
    statics: DataFrame, stop_words: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each channel's `top_n` terms by TF-IDF, treating a channel's distinct texts as one document."""
    texts = unpivot_text_fields(statics, ["channel_id"]).distinct()
    tokens = texts.select("channel_id", F.explode(terms(F.lower("text"))).alias("term"))
    term_freq = materialize(
        filter_subject_terms(tokens, stop_words)
        .groupBy("channel_id", "term")
        .agg(F.count("*").alias("occurrences"))
    )
    doc_freq = term_freq.groupBy("term").agg(F.count("*").alias("channels"))
    channel_count = statics.agg(F.count_distinct("channel_id")).scalar()
    tfidf = F.col("occurrences") * F.ln(channel_count / F.col("channels"))
    scored = join_skewed(term_freq, doc_freq, ["term"]).select(
        *term_freq.columns, "channels", tfidf.alias("score")
    )
    return top_n_per_group(
        scored, ["channel_id"], [F.round("score", 6).desc(), "term"], top_n, "term_rank"
    )


def compute_term_performance(
    videos: DataFrame, stop_words: DataFrame, min_videos: int = 3
) -> DataFrame:
    """For each title term, compute the median ratio of a video's views to its channel's median views."""
    video_views = materialize(videos.select("channel_id", "title", "view_count"))
    baselines = exact_median(video_views, ["channel_id"], "view_count", "usual_views")
    relative_views = rate(F.col("view_count"), F.col("usual_views")).alias(
        "relative_views"
    )
    title_terms = F.explode(F.array_distinct(terms(F.lower("title")))).alias("term")
    tokens = join_skewed(video_views, baselines, ["channel_id"]).select(
        "channel_id", relative_views, title_terms
    )
    tokens = materialize(
        remove_stop_words(tokens.dropna(subset="relative_views"), "term", stop_words)
    )
    counts = tokens.groupBy("term").agg(
        F.count("*").alias("videos"), F.count_distinct("channel_id").alias("channels")
    )
    medians = exact_median(tokens, ["term"], "relative_views", "median_relative_views")
    return counts.filter(F.col("videos") >= min_videos).join(medians, "term")


def channel_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most distinctive terms in each channel's titles and descriptions, ranked by TF-IDF."""
    tables = Tables(spark, folder)
    return get_top_tfidf_terms(tables.video_statics, tables.stop_words)


def title_word_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each title word's view performance relative to the channel median."""
    tables = Tables(spark, folder)
    return compute_term_performance(
        with_latest_counters(tables.video_statics, tables.video_variables),
        tables.stop_words,
    )
