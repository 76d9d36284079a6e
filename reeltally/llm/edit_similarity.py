"""Check whether two lines are within a given edit distance, using only DataFrame operations.

Spark's Levenshtein distance is quadratic in line length, regardless of its threshold. Cheap bounds are therefore
checked first, and the full distance is computed only for pairs they leave undecided. The result is always exact.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltally.llm.expressions import index_range, let

# Maximum number of consecutive inserted words that the greedy alignment can skip.
_LOOKAHEAD_WORDS = 3
# In code points: the length of an anchor searched for in the other text, and the widest gap measured between anchors.
_ANCHOR, _WIDEST_GAP = 16, 96
# Up to these lengths in code points, the exact distance is cheaper than any bound and the long-text bounds respectively.
_SHORT_TEXT, _MEDIUM_TEXT = 80, 1500
# Code points sampled to check whether two affixes are similar, and the affix length per allowed edit. Unrelated text
# needs about three edits per four code points, so an affix of that length is enough to exhaust the edit budget.
_GLANCE, _END_PER_EDIT = 16, 1.75
# Near-duplicates may differ by a word or two at either end, so a long affix is first tested at this fraction of its length.
_RECHECK_RATIO = 1 / 5


def meets_edit_similarity(one: Column, other: Column, min_percent: int) -> Column:
    """Check whether two texts of single-space-separated words have an edit similarity of at least `min_percent`."""

    def check_similarity(lengths: Column) -> Column:
        min_length = F.array_min(lengths)
        max_length = F.array_max(lengths)
        max_edits = F.floor(max_length.cast("bigint") * (100 - min_percent) / 100).cast(
            "int"
        )
        words = F.array(F.split(one, " "), F.split(other, " "))
        return (
            F.when(max_length - min_length > max_edits, False)
            .when(
                max_length <= _SHORT_TEXT,
                _within_levenshtein_distance(one, other, max_edits),
            )
            .when(_affix_bound_exceeds(one, other, lengths, max_edits), False)
            .otherwise(
                let(
                    words,
                    lambda pair: _within_distance_by_words(
                        pair, max_edits, max_length > _MEDIUM_TEXT
                    ),
                )
            )
        )

    return let(F.array(F.length(one), F.length(other)), check_similarity)


def _within_levenshtein_distance(
    one: Column, other: Column, max_edits: Column
) -> Column:
    return F.call_function("levenshtein", one, other, max_edits) >= 0


def _within_distance_by_words(
    pair: Column, max_edits: Column, is_long: Column
) -> Column:
    def within_distance(one: Column, other: Column) -> Column:
        return (
            F.when(_anchored_distance(one, other) <= max_edits, True)
            .when(is_long & (_surplus_letters(one, other) > max_edits), False)
            .when(is_long & (_piecewise_distance(one, other) <= max_edits), True)
            .otherwise(_within_levenshtein_distance(one, other, max_edits))
        )

    # The common prefix and suffix do not affect the distance, and make up most of a long near-duplicate line.
    trimmed_texts = F.transform(
        reduce(
            let,
            (_strip_common_prefix_and_reverse, _strip_common_prefix_and_reverse),
            pair,
        ),
        _join_with_trailing_space,
    )
    return (
        F.when(
            let(
                pair[0],
                lambda one: let(pair[1], lambda other: _greedy_distance(one, other)),
            )
            <= max_edits,
            True,
        )
        .when(
            is_long
            & (_sum_costs(F.zip_with(pair[0], pair[1], _word_edit_cost)) <= max_edits),
            True,
        )
        .otherwise(
            let(trimmed_texts, lambda texts: within_distance(texts[0], texts[1]))
        )
    )


def _affix_bound_exceeds(
    one: Column, other: Column, lengths: Column, max_edits: Column
) -> Column:
    """Check a lower bound that rejects texts which share a passage but differ too much in their prefix or suffix.

    Removing the same number of code points from the same end of both texts never increases their distance.
    """
    max_length = F.array_max(lengths)
    trim_length = max_length - (max_edits * _END_PER_EDIT).cast("int")

    def exceeds_max_edits(get_affix: Callable[[Column, Column], Column]) -> Column:
        def differs_within(width: Column) -> Column:
            return (
                2 * F.levenshtein(get_affix(one, width), get_affix(other, width))
                > width
            )

        recheck_width = ((max_length - trim_length) * _RECHECK_RATIO).cast("int")
        differs = differs_within(F.lit(_GLANCE)) & (
            (recheck_width <= _GLANCE) | differs_within(recheck_width)
        )
        return differs & (
            F.levenshtein(
                get_affix(one, lengths[0] - trim_length),
                get_affix(other, lengths[1] - trim_length),
            )
            > max_edits
        )

    return (trim_length > max_length / 2) & (
        exceeds_max_edits(F.left) | exceeds_max_edits(F.right)
    )


def _anchored_distance(one: Column, other: Column) -> Column:
    """Compute an upper bound on the edit distance that handles insertions of any length.

    Fixed-length anchors from one text are located in the other, in order. Only the gaps between matches cost edits.
    """

    def cost_up_to(acc: Column, i: Column, j: Column) -> Column:
        widths = (i - acc["i"], j - acc["j"])
        gaps = (
            F.substring(one, acc["i"], widths[0]),
            F.substring(other, acc["j"], widths[1]),
        )
        gap_cost = F.when(gaps[0] == gaps[1], 0).when(
            F.least(*widths).between(1, _WIDEST_GAP), F.levenshtein(*gaps)
        )
        return acc["cost"] + gap_cost.otherwise(F.greatest(*widths))

    def step(acc: Column, i: Column) -> Column:
        def advance_past_anchor(j: Column, cost: Column) -> Column:
            return F.struct(
                (i + _ANCHOR).alias("i"), (j + _ANCHOR).alias("j"), cost.alias("cost")
            )

        def matches_through(num_anchors: int) -> Column:
            width = i + num_anchors * _ANCHOR - acc["i"]
            return F.substring(one, acc["i"], width) == F.substring(
                other, acc["j"], width
            )

        match_pos = F.position(F.substring(one, i, _ANCHOR), other, acc["j"])
        next_state = let(
            match_pos,
            lambda j: F.when(
                j > 0, advance_past_anchor(j, cost_up_to(acc, i, j))
            ).otherwise(acc),
        )
        next_state = F.when(
            matches_through(1),
            advance_past_anchor(acc["j"] + i - acc["i"], acc["cost"]),
        ).otherwise(next_state)
        # Most anchors fall within a matching run, and only the last one in the run needs to update the state.
        return F.call_function("if", matches_through(2), acc, next_state)

    anchor_count = (F.length(one) / _ANCHOR).cast("int")
    anchor_starts = F.slice(
        F.sequence(F.lit(1), anchor_count * _ANCHOR + 1, F.lit(_ANCHOR)),
        1,
        anchor_count,
    )
    initial_state = F.struct(
        F.lit(1).alias("i"), F.lit(1).alias("j"), F.lit(0).alias("cost")
    )
    return F.aggregate(
        anchor_starts,
        initial_state,
        step,
        lambda acc: cost_up_to(acc, F.length(one) + 1, F.length(other) + 1),
    )


def _greedy_distance(one: Column, other: Column) -> Column:
    """Compute an upper bound by greedy word alignment, skipping inserted words to realign after a mismatch."""

    def skip_cost(start: Column, count: Column | int) -> Column:
        return F.length(_join_with_trailing_space(F.slice(other, start + 1, count)))

    def realign(acc: Column, i: Column) -> Column:
        j = i + acc["shift"]
        a, b = F.get(one, i), F.get(other, j)

        def update_state(shift: int, cost: Column) -> Column:
            return F.struct(
                (acc["shift"] + shift).alias("shift"),
                (acc["cost"] + cost).alias("cost"),
            )

        substitution = update_state(0, _word_edit_cost(a, b))
        lookahead = range(1, _LOOKAHEAD_WORDS + 1)
        next_state = F.when(F.get(one, i + 1) == F.get(other, j + 1), substitution)
        next_state = next_state.when(
            b.isin(*(F.get(one, i + offset) for offset in lookahead)),
            update_state(-1, F.length(a) + 1),
        )
        for offset in lookahead:
            next_state = next_state.when(
                a == F.get(other, j + offset),
                update_state(offset, skip_cost(j, offset)),
            )
        return next_state.otherwise(substitution)

    def step(acc: Column, i: Column) -> Column:
        # Most words match and need no state update, since the state tracks the lines' relative shift, not positions.
        return F.call_function(
            "if", F.get(one, i) == F.get(other, i + acc["shift"]), acc, realign(acc, i)
        )

    def add_trailing_cost(acc: Column) -> Column:
        return acc["cost"] + skip_cost(F.size(one) + acc["shift"], F.size(other))

    initial_state = F.struct(F.lit(0).alias("shift"), F.lit(0).alias("cost"))
    return F.aggregate(index_range(F.size(one)), initial_state, step, add_trailing_cost)


def _surplus_letters(one: Column, other: Column) -> Column:
    """Compute a lower bound from character counts: each extra occurrence in one text requires an edit."""

    def count_surplus(texts: Column) -> Column:
        def count_difference(char: Column) -> Column:
            first_count, second_count = (
                F.length(texts[side]) - F.length(F.replace(texts[side], char))
                for side in (0, 1)
            )
            return F.abs(first_count - second_count)

        chars = F.array_distinct(F.split(F.array_join(texts, ""), ""))
        return (
            _sum_costs(F.transform(chars, count_difference))
            + F.abs(F.length(texts[0]) - F.length(texts[1]))
        ) / 2

    return let(F.array(one, other), count_surplus)


def _piecewise_distance(one: Column, other: Column) -> Column:
    """Compute an upper bound by summing the distances of corresponding chunks. Tight when edits are evenly spread."""

    def sum_chunk_distances(texts: Column, num_chunks: Column) -> Column:
        def split_into_chunks(text: Column) -> Column:
            width = F.ceil(F.length(text) / num_chunks).cast("int")
            return F.transform(
                index_range(num_chunks),
                lambda i: F.substring(text, i * width + 1, width),
            )

        return _sum_costs(
            F.zip_with(
                split_into_chunks(texts[0]),
                split_into_chunks(texts[1]),
                lambda a, b: F.levenshtein(a, b),
            )
        )

    num_chunks = (F.sqrt(F.length(one)) / 6).cast("int") + 1
    return let(
        F.array(one, other),
        lambda texts: let(num_chunks, lambda n: sum_chunk_distances(texts, n)),
    )


def _word_edit_cost(one: Column, other: Column) -> Column:
    """Return the edit distance between two words. If one is null, the cost is the other's length plus a space."""
    return F.when(one == other, 0).otherwise(
        F.coalesce(F.levenshtein(one, other), F.length(F.nvl(one, other)) + 1)
    )


def _sum_costs(costs: Column) -> Column:
    return F.aggregate(costs, F.lit(0).cast("bigint"), lambda acc, cost: acc + cost)


def _join_with_trailing_space(words: Column) -> Column:
    return F.array_join(F.array_append(words, ""), " ")


def _strip_common_prefix_and_reverse(pair: Column) -> Column:
    first_difference = F.array_position(
        F.zip_with(pair[0], pair[1], lambda a, b: a.eqNullSafe(b)), False
    )
    start = F.greatest(first_difference, F.lit(1)).cast("int")
    return F.transform(
        pair, lambda words: F.reverse(F.slice(words, start, F.size(words)))
    )
