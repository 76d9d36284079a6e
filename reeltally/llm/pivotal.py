"""Similarity self-join for words at edit distance 1, using the pivotal prefix filter.

Bigrams are ranked by ascending frequency. A word's prefix is its three rarest bigrams, and its pivots are two
non-overlapping bigrams from that prefix. A single edit changes at most one pivot, so for any similar pair, the word
whose prefix ends at the lower or equal rank has a pivot in the other's prefix (Deng, Li and Feng, "A pivotal prefix
based filtering algorithm for string similarity search", 2014).

The edit falls on one side of that pivot. On the other side, both words have the same offset to the word boundary and
the same characters. Both constraints are included in the join key. There are few distinct bigrams, so these
constraints are what keeps the posting lists short as the vocabulary grows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.expressions import matches
from reeltally.llm.lookups import salted_join
from reeltally.llm.workers import map_rows, spread
from reeltally.sources.scratch import materialize

GRAM_SIZE = 2
NUM_PIVOTS = 2
MIN_WORD_LENGTH = GRAM_SIZE * NUM_PIVOTS
# Longer pivot posting lists are salted into slices of about this size to distribute skewed keys across tasks.
LIST_SLICE_SIZE = 512

_PREFIX_LENGTH = GRAM_SIZE + 1


def find_similar_word_pairs(
    words: DataFrame, slice_size: int = LIST_SLICE_SIZE
) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as columns `a` < `b`.

    `words` must be a materialized table of distinct `word` values of at least four code points. Bigram counts are
    sent to every task, so the alphabet should be reasonably small.
    """
    grams = F.concat(
        *(
            matches(F.substr("word", F.lit(start + 1)), f"(?s).{{{GRAM_SIZE}}}")
            for start in range(GRAM_SIZE)
        )
    )
    counts = dict(
        words.select(F.explode(grams).alias("gram")).groupBy("gram").count().collect()
    )
    ranks = {
        gram: rank
        for rank, gram in enumerate(
            sorted(counts, key=lambda gram: (counts[gram], gram))
        )
    }
    schema = "word string, last_rank int, prefix array<int>, pivots array<int>"
    repartitioned = spread(words.select("word"), "word")
    signatures = materialize(
        map_rows(
            repartitioned, partial(_compute_signature, ranks, counts), ["word"], schema
        )
    )

    length = F.length("word")
    pivots = _build_join_keys(
        signatures, "pivots", F.array(length - 1, length, length + 1)
    ).toDF("key", "word", "last_rank")
    prefixes = _build_join_keys(signatures, "prefix", F.array(length)).toDF(
        "key", "other", "other_last_rank"
    )
    candidates = salted_join(pivots, prefixes, "key", F.col("word"), slice_size)
    pairs = candidates.filter(
        "last_rank <= other_last_rank AND word != other AND levenshtein(word, other, 1) = 1"
    )
    return pairs.select(
        F.least("word", "other").alias("a"), F.greatest("word", "other").alias("b")
    ).distinct()


def select_min_weight_disjoint_grams(
    starts: Sequence[int], weights: Sequence[int], num_grams: int = NUM_PIVOTS
) -> tuple[int, ...]:
    """Return the offsets of the `num_grams` non-overlapping grams with minimum total weight, or () if infeasible.

    `starts` must be ascending. After iteration k, `best[n]` is the optimal selection of k grams from the first n.
    """
    predecessor_counts = [
        sum(earlier + GRAM_SIZE <= start for earlier in starts) for start in starts
    ]
    best = [(0, ())] * (len(starts) + 1)
    for _ in range(num_grams):
        prev_best, best = best, [(inf, ())]
        for start, weight, num_predecessors in zip(starts, weights, predecessor_counts):
            total, selected = prev_best[num_predecessors]
            best.append(min(best[-1], (total + weight, (*selected, start))))
    return best[-1][1]


def _compute_signature(
    ranks: Mapping[str, int], counts: Mapping[str, int], word: str
) -> tuple:
    """Return the word, the rank of its last prefix gram, and the offsets of its prefix grams and pivots."""
    ranked_grams = sorted(
        (ranks[word[start : start + GRAM_SIZE]], start)
        for start in range(len(word) - GRAM_SIZE + 1)
    )
    last_rank = ranked_grams[_PREFIX_LENGTH - 1][0]
    starts = sorted(start for _, start in ranked_grams[:_PREFIX_LENGTH])
    pivots = select_min_weight_disjoint_grams(
        starts, [counts[word[start : start + GRAM_SIZE]] for start in starts]
    )
    # A pivot is among the first three occurrences of its gram, and an edit can add two more occurrences before it.
    rarer_starts = [
        start for rank, start in ranked_grams[:_PREFIX_LENGTH] if rank < last_rank
    ]
    tied_starts = [
        start
        for rank, start in ranked_grams[
            len(rarer_starts) : len(rarer_starts) + _PREFIX_LENGTH + GRAM_SIZE
        ]
        if rank == last_rank
    ]
    return word, last_rank, rarer_starts + tied_starts, pivots


def _build_join_keys(
    signatures: DataFrame, starts_col: str, lengths: Column
) -> DataFrame:
    """Build join keys for each gram offset in `starts_col` and each possible length of the prefix-side word."""
    word = F.col("word")
    start = F.col("start")
    length = F.col("length")

    def build_side_keys(
        side: int, unchanged: Column, edited: Column, edited_length: Column
    ) -> Column:
        # A short unchanged side is not selective, so also key on each half of the edited side: one half must match.
        half = F.shiftright(edited_length, 1)
        base_key = F.xxhash64(F.lit(side), length, unchanged)
        half_keys = F.array(
            F.xxhash64(base_key, F.left(edited, half)),
            F.xxhash64(F.right(edited, edited_length - half), base_key),
        )
        return F.when(2 * edited_length > length, half_keys).otherwise(
            F.array(base_key)
        )

    edit_after = build_side_keys(
        0,
        F.left(word, start + GRAM_SIZE),
        F.substr(word, start + GRAM_SIZE + 1),
        length - start - GRAM_SIZE,
    )
    edit_before = build_side_keys(
        1,
        F.substr(word, start + 1),
        F.left(word, start),
        length - F.length(word) + start,
    )
    grams = signatures.withColumn("start", F.explode(starts_col)).withColumn(
        "length", F.explode(lengths)
    )
    return grams.select(
        F.explode(F.concat(edit_after, edit_before)), "word", "last_rank"
    )
