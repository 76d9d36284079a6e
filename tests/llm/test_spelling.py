"""Tests for spelling groups, checked against brute-force edit enumeration. All misspellings are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reeltally.llm.pivotal import (
    select_min_weight_disjoint_grams,
    find_similar_word_pairs,
)
from reeltally.llm.queries import read_corpus_table
from reeltally.llm.spelling import group_spellings, spelling_variants
from tests.helpers import collect_sorted_rows, settings
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    ascii_lower,
    documents,
    read_sample_rows,
    table,
)


def tokenize(text):
    return re.findall(r"[a-zÀ-ÿ]+", ascii_lower(text))


def reference_neighbours(words):
    alphabet = set("".join(words))
    neighbours = {word: set() for word in words}
    for word in words:
        for pos, char in product(range(len(word)), ["", *alphabet]):
            if (
                candidate := word[:pos] + char + word[pos + 1 :]
            ) in neighbours and candidate != word:
                neighbours[word].add(candidate)
                neighbours[candidate].add(word)
    return neighbours


def reference_spelling_groups(tokens):
    counts = {
        word: n for word, n in Counter(tokens).items() if len(word) >= 6 and n >= 5
    }
    neighbours = reference_neighbours(counts)
    most_frequent = {
        word: min(variants, key=lambda w: (-counts[w], w))
        for word, variants in neighbours.items()
        if variants
    }
    preferred = {
        word: form
        for word, form in most_frequent.items()
        if counts[form] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(preferred[word]) if word in preferred else word

    return [
        (
            w,
            preferred.get(w),
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(preferred.get(w)),
        )
        for w in sorted(counts)
    ]


@given(
    st.dictionaries(st.integers(0, 12), st.integers(0, 9), max_size=8),
    st.integers(1, 3),
)
def test_pivots_are_min_weight_disjoint_grams(weights, num_pivots):
    starts = sorted(weights)
    candidates = [
        pivots
        for pivots in combinations(starts, num_pivots)
        if all(b - a >= 2 for a, b in pairwise(pivots))
    ]
    expected = min(
        candidates,
        key=lambda pivots: (sum(map(weights.get, pivots)), pivots),
        default=(),
    )
    assert (
        select_min_weight_disjoint_grams(
            starts, [weights[start] for start in starts], num_pivots
        )
        == expected
    )


@pytest.mark.parametrize("list_slice, session", [(512, {}), (3, NO_BROADCAST_CONF)])
def test_finds_all_similar_pairs_among_words_with_repeated_grams(
    spark, list_slice, session
):
    rng = random.Random(0)
    words = {
        "".join(letters)
        for length in range(4, 12)
        for letters in product("ab", repeat=length)
    }
    words |= {"".join(rng.choices("aabcé", k=rng.randint(4, 8))) for _ in range(6000)}
    expected = sorted(
        (a, b)
        for a, neighbours in reference_neighbours(words).items()
        for b in neighbours
        if a < b
    )
    with settings(spark, session):
        assert (
            collect_sorted_rows(
                find_similar_word_pairs(
                    table(spark, "word string", zip(words)), list_slice
                )
            )
            == expected
        )


def test_preferred_form_requires_five_times_the_frequency_and_ties_break_alphabetically(
    spark,
):
    chain = {"abcdef": 5, "abcdeg": 25, "abcdgg": 125, "abcggg": 625, "abgggg": 3125}
    counts = chain | {
        "winter": 49,
        "wintér": 10,
        "market": 5,
        "marker": 25,
        "marked": 25,
        "markes": 4,
        None: 9,
    }
    tokens_df = table(spark, "word string", zip(Counter(counts).elements()))
    assert collect_sorted_rows(group_spellings(tokens_df)) == [
        ("abcdef", "abcdeg", "abgggg", 5, 1, 25),
        ("abcdeg", "abcdgg", "abgggg", 25, 2, 125),
        ("abcdgg", "abcggg", "abgggg", 125, 2, 625),
        ("abcggg", "abgggg", "abgggg", 625, 2, 3125),
        ("abgggg", None, "abgggg", 3125, 1, None),
        ("marked", None, "marked", 25, 2, None),
        ("marker", None, "marker", 25, 2, None),
        ("market", "marked", "marked", 5, 2, 25),
        ("winter", None, "winter", 49, 1, None),
        ("wintér", None, "wintér", 10, 1, None),
    ]


def test_edge_case_rows(spark):
    long_word = "a" * 20_000
    rows = [
        (None, "École3école_SCHOOL short " * 5),
        (0, None),
        (1, ""),
        *[(2, f"{long_word} {long_word}b")] * 5,
    ]
    rows.append((3, "schools " * 100_000))
    assert collect_sorted_rows(spelling_variants(documents(spark, rows))) == [
        (long_word, None, long_word, 5, 1, None),
        (f"{long_word}b", None, f"{long_word}b", 5, 1, None),
        ("school", "schools", "schools", 5, 1, 100_000),
        ("schools", None, "schools", 100_000, 1, None),
    ]


def test_empty_input(spark):
    assert spelling_variants(documents(spark, [])).isEmpty()


def test_sample_documents(spark, sample_folder):
    tokens = (
        token
        for (text,) in read_sample_rows(sample_folder, "documents", "text")
        for token in tokenize(text)
    )
    assert collect_sorted_rows(
        spelling_variants(read_corpus_table(spark, sample_folder))
    ) == reference_spelling_groups(tokens)
