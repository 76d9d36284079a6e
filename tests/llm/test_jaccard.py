"""Test the Jaccard similarity join and its helpers against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from reeltally.llm.components import merge_connected_components
from reeltally.llm.divide_skip import connect_similar, similar_pairs
from reeltally.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from reeltally.llm.queries import jaccard_duplicates
from tests.helpers import collect_sorted_rows, settings
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    ascii_lower,
    components,
    documents,
    sort_rows,
    check_passthrough_and_collect,
    generate_words,
    read_sample_rows,
    table,
    split_words,
)


def find_similar_pairs(sets, threshold_percent):
    def is_similar(a, b):
        min_size, max_size = sorted((len(a), len(b)))
        return (
            a
            and 100 * min_size >= threshold_percent * max_size
            and 100 * len(a & b) >= threshold_percent * len(a | b)
        )

    return {
        (i, j, len(a & b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if is_similar(a, b)
    }


def find_connected_components(sets, threshold_percent):
    return components(
        len(sets), (pair[:2] for pair in find_similar_pairs(sets, threshold_percent))
    )


def build_shingle_sets(rows, shingle_size):
    tokenized_texts = [tuple(split_words(ascii_lower(row[1]))) for row in rows]
    return [
        {
            words[start : start + shingle_size]
            for start in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in tokenized_texts
    ]


def reference_duplicate_groups(rows, shingle_size, threshold_percent):
    shingle_sets = build_shingle_sets(rows, shingle_size)
    roots = find_connected_components(shingle_sets, threshold_percent)
    for row, shingles, root in zip(rows, shingle_sets, roots):
        member_ids = [
            other_row[0]
            for other_row, other_root in zip(rows, roots)
            if other_root == root
        ]
        yield row[0], len(shingles), min(set(member_ids) - {None}, default=None), len(
            member_ids
        )


def apply_random_edits(words, rng, num_edits):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = rng.sample(
            "abcd", rng.randint(0, 1)
        )
    return words


def generate_near_duplicates():
    """Generate near-duplicate clusters and chains around the threshold, texts with a shared passage, and edge cases."""
    rng = random.Random(0)
    cluster_docs = [
        apply_random_edits(generate_words(1, 120), rng, rng.randint(0, 4))
        for _ in range(70)
    ]
    chain_docs = [generate_words(2, 100)]
    for _ in range(25):
        chain_docs.append(apply_random_edits(chain_docs[-1], rng, 1))
    shared_prefix_docs = [
        generate_words(3, 60) + generate_words(100 + n, 2 + n) for n in range(40)
    ]
    boundary_docs = [generate_words(4, length) for length in (12, 11, 9)] + [
        generate_words(5, length) for length in (14, 12, 10)
    ]
    long_docs = [
        generate_words(6, 20_000),
        apply_random_edits(generate_words(6, 20_000), rng, 50),
    ]
    texts = [
        *map(
            " ".join,
            cluster_docs + chain_docs + shared_prefix_docs + boundary_docs + long_docs,
        ),
        None,
        "",
        " \n",
        "A b",
        "a\tB",
        "É b",
        "é b",
        "a",
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (0, texts[0]),
        (0, "same id"),
        (None, "a b"),
        (None, "only without an id"),
    ]


@hypothesis_settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=25),
    st.integers(1, 100),
)
def test_divide_skip_matches_brute_force(sets, threshold_percent):
    args = (
        [np.array(sorted(elements)) for elements in sets],
        range(len(sets)),
        threshold_percent,
    )
    assert similar_pairs(*args) == find_similar_pairs(sets, threshold_percent)
    actual = connect_similar(*args)
    assert actual == {
        (node, root)
        for node, root in enumerate(find_connected_components(sets, threshold_percent))
        if node != root
    }


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(199, n) for n in range(50, 200)]
        + [(45, 45), (3, 2)]
    )
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    nodes_df = spark.range(300).selectExpr("id", "id AS label")
    labels = [
        label
        for _, label in collect_sorted_rows(
            merge_connected_components(
                nodes_df, "label", table(spark, "a bigint, b bigint", edges)
            )
        )
    ]
    assert [labels.index(label) for label in labels] == components(300, edges)


@pytest.mark.parametrize(
    "width, percent, chunk, session",
    [(3, 90, 12_000, NO_BROADCAST_CONF), (5, 80, 1_000_000, {})],
)
def test_groups_match_reference_with_and_without_chunking(
    spark, width, percent, chunk, session
):
    rows = generate_near_duplicates()
    with settings(spark, session):
        actual = collect_sorted_rows(
            near_duplicate_groups(
                documents(spark, rows), SimilarityConfig(width, percent, chunk)
            )
        )
    assert actual == sort_rows(reference_duplicate_groups(rows, width, percent))


def test_join_returns_all_similar_pairs_of_distinct_sets(spark):
    rows = generate_near_duplicates()[:-4]
    shingle_sets = build_shingle_sets(rows, 5)
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    members_df, edges_df = jaccard_join(
        documents(spark, rows), SimilarityConfig(chunk_shingles=20_000)
    )
    assert collect_sorted_rows(members_df) == list(enumerate(canonical_ids))
    expected = [
        (i, j, overlap, overlap / len(shingle_sets[i] | shingle_sets[j]))
        for i, j, overlap in find_similar_pairs(shingle_sets, 80)
        if {i, j} <= set(canonical_ids)
    ]
    assert collect_sorted_rows(edges_df) == sorted(expected)


def test_deduplication_keeps_one_document_per_group(spark):
    original_text = " ".join(generate_words(1, 100))
    other_text = " ".join(generate_words(2, 100))
    expected_rows = [
        (1, None, "s"),
        (2, None, "s"),
        (3, original_text, "s"),
        (3, other_text, "s"),
    ]
    duplicate_rows = [
        (3, original_text, "s"),
        (None, original_text, "s"),
        (4, f"{original_text} more", "t"),
        (5, other_text.upper(), None),
    ]
    assert check_passthrough_and_collect(
        drop_near_duplicates(documents(spark, duplicate_rows + expected_rows))
    ) == sort_rows(expected_rows)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_sample_groups_match_reference(spark, sample_folder):
    expected = reference_duplicate_groups(
        read_sample_rows(sample_folder, "documents", "doc_id", "text"), 3, 90
    )
    assert collect_sorted_rows(jaccard_duplicates(spark, sample_folder)) == sort_rows(
        expected
    )
