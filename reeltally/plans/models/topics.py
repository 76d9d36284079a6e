"""Per-channel topic distributions from latent Dirichlet allocation (LDA) on video titles and descriptions."""

from __future__ import annotations

import math

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.words import terms
from reeltally.operators.joins import join_skewed
from reeltally.operators.picks import last_by
from reeltally.operators.texts import filter_subject_terms
from reeltally.plans.models.layout import repartition_deterministically
from reeltally.schemas import VIDEO_STATICS, Table
from reeltally.sources.scratch import cached, materialize
from reeltally.sources.tables import Tables, create_empty_df

TOPIC_MIX = Table(
    "topic_mix",
    {
        "channel_id": "string",
        "topic": "bigint",
        "top_terms": "string",
        "videos": "bigint",
        "share": "double",
    },
    key=("channel_id", "topic"),
)

# Every task holds the full topic-term matrix, so cap the number of hash buckets to bound its size.
MAX_BUCKETS = 1 << 18
TOP_TERMS_PER_TOPIC = 8

# Every iteration uses the full corpus, which allows a high learning rate.
_LDA_PARAMS = dict(
    maxIter=20,
    subsamplingRate=1.0,
    learningOffset=1.0,
    learningDecay=0.1,
    optimizeDocConcentration=False,
)
# Dirichlet prior: pseudo-counts per video, split evenly across topics. This keeps topics from merging early.
_PRIOR_WORDS = 6.0
_VIDEO_KEY = list(VIDEO_STATICS.key)


def topic_mix(
    statics: DataFrame, stop_words: DataFrame, topics: int = 10, seed: int = 0
) -> DataFrame:
    """Return one row per channel and topic, with the topic's `top_terms` and its `share` of the channel's `videos`.

    Each video's title and description form one document. The vocabulary includes every discriminative term, meaning
    one that occurs in at least two videos and at most half of them, and every iteration trains on all videos. A
    channel's shares are averaged over its videos and sum to 1. Videos with no vocabulary terms are not scored; a
    channel with only such videos has null shares.
    """
    video_count = statics.count()
    video_terms = statics.select(
        *_VIDEO_KEY,
        F.explode(terms(F.lower(F.concat_ws(" ", "title", "descr")))).alias("term"),
    )
    video_terms = materialize(
        filter_subject_terms(video_terms, stop_words)
        .groupBy(*_VIDEO_KEY, "term")
        .agg(F.count("*").alias("uses"))
    )
    doc_freqs = video_terms.groupBy("term").count()
    vocabulary = materialize(
        doc_freqs.filter(F.col("count").between(2, max(2, video_count // 2))).select(
            "term"
        )
    )
    vocab_size = vocabulary.count()
    if not vocab_size:
        return create_empty_df(statics.sparkSession, TOPIC_MIX)

    repeated_terms = F.array_repeat("term", F.col("uses").cast("int"))
    in_vocab_terms = join_skewed(video_terms, vocabulary, ["term"], "left_semi")
    videos = in_vocab_terms.groupBy(*_VIDEO_KEY).agg(
        F.flatten(F.collect_list(repeated_terms)).alias("terms")
    )
    num_buckets = min(MAX_BUCKETS, 2 << max(vocab_size.bit_length(), 10))
    # Every iteration aggregates one matrix per partition, so scale partition size as well as partition count.
    partitioned_df = repartition_deterministically(
        videos, _VIDEO_KEY, video_count, max(500, 10 * math.isqrt(video_count))
    )
    hashing_tf = HashingTF(
        numFeatures=num_buckets, inputCol="terms", outputCol="features"
    )
    with cached(hashing_tf.transform(partitioned_df)) as documents:
        model = LDA(
            k=topics, seed=seed, docConcentration=[_PRIOR_WORDS / topics], **_LDA_PARAMS
        ).fit(documents)
        mix = F.transform(
            vector_to_array(F.col("topicDistribution")),
            lambda share: _share_without_prior(share, topics),
        ).alias("mix")
        scored_df = materialize(
            model.transform(documents).select("channel_id", "terms", mix)
        )
    shares = _mean_per_channel(
        scored_df, statics.select("channel_id").distinct(), topics
    )
    labeled_shares = shares.join(
        F.broadcast(_get_top_terms(model, scored_df, num_buckets)), "topic", "left"
    )
    return labeled_shares.select(
        *(F.col(name).cast(data_type) for name, data_type in TOPIC_MIX.columns.items())
    )


def _share_without_prior(share: Column, topics: int) -> Column:
    """Remove the prior's pseudo-counts from a topic share, so that it reflects only the video's own terms."""
    return F.greatest(
        share + _PRIOR_WORDS * (share - 1 / topics) / F.size("terms"), F.lit(0.0)
    )


def _get_top_terms(
    model: LDAModel, scored_df: DataFrame, num_buckets: int
) -> DataFrame:
    """Return each topic's `top_terms`, mapping each of its top hash buckets to the term its videos use most."""
    top_buckets = model.describeTopics(TOP_TERMS_PER_TOPIC).select(
        "topic", F.posexplode("termIndices").alias("place", "bucket")
    )
    occurrences = scored_df.select(F.explode("terms").alias("term"), "mix")
    term_weights = (
        occurrences.groupBy("term")
        .agg(_sum_per_topic(model.getK()).alias("weights"))
        .withColumn("one", F.array("term"))
    )
    hashed_terms = HashingTF(
        numFeatures=num_buckets, inputCol="one", outputCol="vector"
    ).transform(term_weights)
    candidates = hashed_terms.withColumn(
        "bucket", F.unwrap_udt("vector")["indices"][0]
    ).join(F.broadcast(top_buckets), "bucket")
    weighted_candidates = candidates.select(
        "topic",
        "place",
        "term",
        F.round(F.col("weights")[F.col("topic")], 6).alias("weight"),
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    top_terms = last_by(weighted_candidates, ["topic", "place"], ["weight"])
    return top_terms.groupBy("topic").agg(
        F.array_join(sorted_terms, " ").alias("top_terms")
    )


def _mean_per_channel(
    scored_df: DataFrame, channels: DataFrame, topics: int
) -> DataFrame:
    channel_totals = scored_df.groupBy("channel_id").agg(
        F.count("*").alias("videos"), _sum_per_topic(topics).alias("weights")
    )
    return (
        channels.join(channel_totals, "channel_id", "left")
        .withColumn("topic", F.explode(F.sequence(F.lit(0), F.lit(topics - 1))))
        .withColumns(
            {
                "share": F.col("weights")[F.col("topic")] / F.col("videos"),
                "videos": F.zeroifnull("videos"),
            }
        )
    )


def _sum_per_topic(topics: int) -> Column:
    return F.array(*(F.sum(F.col("mix")[topic]) for topic in range(topics)))


def description_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit ten topics on all titles and descriptions, and return each channel's topic distribution."""
    tables = Tables(spark, folder)
    return topic_mix(tables.video_statics, tables.stop_words)
