"""Group spelling variants by mapping rare words to much more frequent words at edit distance 1.

Only the first step reads the texts, and it shuffles only partial word counts. Later steps operate on the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.expressions import ascii_lower, matches, null_to_empty
from reeltally.llm.lookups import join_lookup, key_from_names
from reeltally.llm.pivotal import MIN_WORD_LENGTH, find_similar_word_pairs
from reeltally.sources.scratch import materialize_with_cleanup, materialize

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 6
MIN_COUNT = 5
MIN_RATIO = 5


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return a (`doc_id`, `word`) row for each run of at least `min_length` Latin-1 letters, with A-Z lowercased.

    Null and empty texts produce no rows. Texts and words are never truncated, duplicate rows are counted separately,
    and other columns are ignored.
    """
    words = matches(ascii_lower(null_to_empty("text")), f"[{LETTERS}]{{{min_length},}}")
    return docs.select("doc_id", F.explode(words).alias("word"))


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    min_ratio: int = MIN_RATIO,
) -> DataFrame:
    """Aggregate occurrences into one row per `word`, with its `form`, `root`, `n`, `n_near` and `form_n`.

    A word needs at least `min_length` code points and a frequency `n` of at least `min_count`. Its neighbours are the
    words one code point insertion, deletion or substitution away. `form` is the most frequent neighbour, with ties
    broken by code point order, provided it is at least `min_ratio` times as frequent as the word. Otherwise `form` and
    `form_n` are null. `root` is the last word in the chain of `form` links. Null words are skipped, and empty input
    produces empty output.
    """
    if min_length < MIN_WORD_LENGTH or min_ratio <= 1:
        raise ValueError(
            f"min_length must be at least {MIN_WORD_LENGTH}, and min_ratio above 1"
        )

    def compute() -> DataFrame:
        word_counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
        vocabulary = materialize(
            word_counts.filter(
                F.when(F.col("n") >= min_count, F.length("word") >= min_length)
            )
        )
        neighbour_stats = materialize(_summarise_neighbours(vocabulary, min_ratio))
        with_roots = join_lookup(
            neighbour_stats, _resolve_roots(neighbour_stats), key_from_names("word")
        )
        return with_roots.select(
            "word",
            "form",
            F.coalesce("root", "word").alias("root"),
            "n",
            "n_near",
            "form_n",
        )

    return materialize_with_cleanup(occurrences.sparkSession, compute)


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Extract word occurrences from `docs` and group them with `group_spellings`."""
    return group_spellings(extract_word_occurrences(docs))


def _summarise_neighbours(vocabulary: DataFrame, min_ratio: int) -> DataFrame:
    symmetric_pairs = find_similar_word_pairs(vocabulary).selectExpr(
        "stack(2, a, b, b, a) AS (word, near)"
    )
    with_counts = join_lookup(
        symmetric_pairs, vocabulary, {"word": F.col("near")}, "inner"
    )
    most_frequent = F.min(F.struct((-F.col("n")).alias("minus_n"), "near")).alias(
        "best"
    )
    neighbour_stats = join_lookup(
        vocabulary,
        with_counts.groupBy("word").agg(F.count("*").alias("n_near"), most_frequent),
        key_from_names("word"),
    )
    best_count = -F.col("best.minus_n")
    meets_min_ratio = best_count >= min_ratio * F.col("n")
    return neighbour_stats.select(
        "word",
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        F.when(meets_min_ratio, F.col("best.near")).alias("form"),
        F.when(meets_min_ratio, best_count).alias("form_n"),
    )


def _resolve_roots(neighbour_stats: DataFrame) -> DataFrame:
    """Resolve the `root` of each `word` that has a `form`, using pointer jumping.

    Few iterations are needed: counts grow geometrically along a chain, and each iteration halves its length.
    """
    pointers = neighbour_stats.filter("form IS NOT NULL").select(
        "word", F.col("form").alias("root")
    )
    while True:
        joined = materialize(
            join_lookup(
                pointers, pointers.toDF("word", "further"), {"word": F.col("root")}
            )
        )
        pointers = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.filter("further IS NOT NULL").isEmpty():
            return pointers
