"""Find the strongest collocations in each language, such as names and fixed expressions.

A phrase's score is the minimum Dice coefficient over its two-part splits, in millionths. Every subphrase of a frequent
phrase is also frequent, so the texts are not needed after counting.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.frequent_phrases import NUM_SHARDS, STRIPE_BYTES, phrase_counts
from reeltally.llm.lookups import join_lookup, key_from_names
from reeltally.operators.picks import top_n_per_group
from reeltally.sources.scratch import materialize_with_cleanup

MIN_COUNT = 30
MAX_WORDS = 4
MAX_PHRASES_PER_LANGUAGE = 2000
NESTED_PERCENT = 80


def find_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    per_language: int = MAX_PHRASES_PER_LANGUAGE,
    shards: int = NUM_SHARDS,
    stripe_bytes: int = STRIPE_BYTES,
) -> DataFrame:
    """Return the top phrases per language from rows of `doc_id`, `lang` and `text`. See `rank_phrases` for the schema.

    Texts are split into segments at line breaks and `.,;:!?`, then into words at spaces and tabs, with A-Z lowercased.
    A phrase spans two to `max_words` words within a segment and occurs at least `min_count` times, including overlaps.
    A null language becomes `und`. Null and empty texts have no words, and long texts are not truncated. Duplicate rows
    are each counted, other columns are ignored, and empty input returns no rows.
    """

    def compute() -> DataFrame:
        return rank_phrases(
            *phrase_counts(docs, min_count, max_words, shards, stripe_bytes),
            per_language,
        )

    return materialize_with_cleanup(docs.sparkSession, compute)


def rank_phrases(
    counts: DataFrame,
    totals: DataFrame,
    per_language: int = MAX_PHRASES_PER_LANGUAGE,
    nested_percent: int = NESTED_PERCENT,
) -> DataFrame:
    """Rank the output of `phrase_counts`, returning `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    `a` is the phrase count, `l` and `r` are the counts of the two parts of its weakest split, and `n` is the language's
    word count. `score` is the exact floor of 2,000,000 a / (l + r); ties between splits go to the first. A phrase is
    dropped if a longer phrase containing it has at least `nested_percent` percent of its count. Ranks start at 1 and
    are ordered by score descending, then `a` descending, then the phrase's bytes.
    """
    phrases = counts.select(
        "lang",
        "phrase",
        F.col("count").alias("a"),
        F.split("phrase", " ").alias("words"),
    )
    phrases = phrases.filter(F.col("phrase").contains(" "))
    standalone = join_lookup(
        phrases, _max_superphrase_counts(phrases), key_from_names("lang", "phrase")
    )
    standalone = standalone.filter(
        F.isnull("around")
        | (100 * _to_decimal("around") < nested_percent * _to_decimal("a"))
    )

    # Phrases may be skewed towards one language, so take the top N per hash bucket before ranking per language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    num_buckets = isqrt(counts.count() // per_language) + 1
    bucketed = _find_weakest_splits(standalone, counts).withColumn(
        "lot", F.pmod(F.xxhash64("phrase"), F.lit(num_buckets))
    )
    top_per_bucket = top_n_per_group(
        bucketed, ["lang", "lot"], order, per_language, "rank"
    )
    ranked = join_lookup(
        top_n_per_group(top_per_bucket, ["lang"], order, per_language, "rank"),
        totals,
        key_from_names("lang"),
    )
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _to_decimal(column: str) -> Column:
    return F.col(column).cast("decimal(19)")


def _subphrase(start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def _max_superphrase_counts(phrases: DataFrame) -> DataFrame:
    """For each nested phrase, return the highest count of any longer phrase containing it as `around`."""
    size, length = F.size("words"), F.col("length")
    subphrases = phrases.filter(size > 2).withColumn(
        "length", F.explode(F.sequence(F.lit(2), size - 1))
    )
    subphrases = subphrases.withColumn(
        "start", F.explode(F.sequence(F.lit(1), size - length + 1))
    )
    return subphrases.groupBy(
        "lang", _subphrase(F.col("start"), length).alias("phrase")
    ).agg(F.max("a").alias("around"))


def _find_weakest_splits(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    size, split_pos = F.size("words"), F.col("cut")
    splits = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
    for side, part in (
        ("l", _subphrase(1, split_pos)),
        ("r", _subphrase(split_pos + 1, size)),
    ):
        splits = join_lookup(
            splits,
            counts.withColumnRenamed("count", side),
            {"lang": F.col("lang"), "phrase": part},
            "inner",
        )
    score = F.call_function(
        "div", 2_000_000 * _to_decimal("a"), _to_decimal("l") + _to_decimal("r")
    ).alias("score")
    weakest_split = F.min(F.struct(score, "cut", "l", "r")).alias("weakest")
    return (
        splits.groupBy("lang", "phrase", "a")
        .agg(weakest_split)
        .select("lang", "phrase", "a", "weakest.*")
    )
