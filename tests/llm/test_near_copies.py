"""Tests for SimHash near-duplicate groups, checked against reference fingerprints and an all-pairs comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from reeltally.llm.bk_tree import BKTree
from reeltally.llm.near_copies import (
    find_connecting_links,
    drop_near_copies,
    fingerprint_groups,
)
from reeltally.llm.queries import simhash_duplicates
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


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_radius(left, right, radius):
    return np.argwhere(
        np.bitwise_count(
            np.array(left, np.uint64)[:, None] ^ np.array(right, np.uint64)
        )
        <= radius
    )


def reference_duplicate_groups(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [fingerprint(text) for _, text in rows]
    roots = components(
        len(rows), find_pairs_within_radius(fingerprints, fingerprints, 3)
    )
    return sort_rows(
        (row[0], simhash, rows[root][0])
        for row, simhash, root in zip(rows, fingerprints, roots)
    )


def generate_fingerprint_clusters(seed, size):
    """Generate random fingerprints, a dense cluster, and chains with Hamming distance 3 or 4 between neighbours."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(size)] + [0, 2**64 - 1]
    fingerprints += [
        fingerprints[0] ^ sum(1 << bit for bit in rng.sample(range(0, 64, 2), 5))
        for _ in range(size)
    ]
    for distance in (3, 4) * 10:
        fingerprints.append(rng.getrandbits(64))
        for _ in range(10):
            fingerprints.append(
                fingerprints[-1]
                ^ sum(1 << bit for bit in rng.sample(range(64), distance))
            )
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("radius", [0, 3, 20, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    queries = generate_fingerprint_clusters(0, 300)
    tree = BKTree.build(np.tile(queries[::2], 2))
    actual = sorted(
        pair
        for batch in tree.search(queries, radius)
        for pair in np.transpose(batch).tolist()
    )
    assert sorted(tree.values) == sorted(queries[::2])
    assert actual == find_pairs_within_radius(queries, tree.values, radius).tolist()


def test_bk_tree_search_prunes_most_nodes():
    fingerprints = np.random.default_rng(0).integers(2**64, size=2000, dtype=np.uint64)
    assert (
        sum(
            len(nodes)
            for _, nodes, _ in BKTree.build(fingerprints).visits(fingerprints, 3)
        )
        < 0.2 * len(fingerprints) ** 2
    )


@pytest.mark.parametrize("tree_size, session", [(2048, {}), (100, NO_BROADCAST_CONF)])
def test_connected_components_match_all_pairs_reference(spark, tree_size, session):
    fingerprints = generate_fingerprint_clusters(1, 1500)
    signed = fingerprints.view(np.int64).tolist()
    with settings(spark, session):
        edges = find_connecting_links(
            table(spark, "fingerprint bigint", zip(signed)), 3, tree_size
        ).collect()
    index_by_value = {value: i for i, value in enumerate(signed)}
    actual = components(
        len(fingerprints), ((index_by_value[a], index_by_value[b]) for a, b in edges)
    )
    assert actual == components(
        len(fingerprints), find_pairs_within_radius(fingerprints, fingerprints, 3)
    )


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    cluster_df = spark.range(2048).toDF("fingerprint")
    assert find_connecting_links(cluster_df).count() <= 2 * 4 * 2048


def test_edge_case_rows(spark):
    long_words = generate_words(1, 70_000)
    rows = [
        (None, "Tie  between\ttwo shingles"),
        *enumerate(
            [
                None,
                "",
                " \n",
                "ONE",
                "one",
                "É two",
                "é two",
                "tie between two shingles",
                "ho " * 9,
            ]
        ),
        *[(10, " ".join(long_words))] * 2,
        (11, " ".join([*long_words[:500], "changed", *long_words[501:]])),
        (12, " ".join([*long_words[:1000], *generate_words(2, 69_000)])),
    ]
    expected = reference_duplicate_groups(rows)
    actual = collect_sorted_rows(fingerprint_groups(documents(spark, rows)))
    assert [
        (doc_id, simhash % 2**64, group) for doc_id, simhash, group in actual
    ] == expected
    assert [group for _, _, group in expected] == [
        7,
        0,
        0,
        0,
        3,
        3,
        5,
        6,
        7,
        8,
        10,
        10,
        10,
        12,
    ]
    deduped_rows = check_passthrough_and_collect(
        drop_near_copies(documents(spark, rows))
    )
    assert [row[0] for row in deduped_rows] == [None, 0, 3, 5, 6, 8, 10, 10, 12]


def test_empty_input(spark):
    assert fingerprint_groups(documents(spark, [])).isEmpty()


def test_sample_documents(spark, sample_folder):
    expected = reference_duplicate_groups(
        read_sample_rows(sample_folder, "documents", "doc_id", "text")
    )
    actual = collect_sorted_rows(simhash_duplicates(spark, sample_folder))
    assert actual == [
        (doc_id, f"{simhash:016x}", group) for doc_id, simhash, group in expected
    ]
