"""Tests for line deduplication, checked against an all-pairs reference implementation."""

import random
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reeltally.llm import edit_similarity, line_dedup
from reeltally.llm.components import merge_connected_components
from reeltally.llm.edit_similarity import meets_edit_similarity
from reeltally.llm.line_dedup import drop_repeated_lines
from reeltally.llm.queries import deduplicated_lines
from reeltally.llm.simhash import block_masks, seats, simhash_blocks, unpack_blocks
from tests.helpers import collect_sorted_rows, settings
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    components,
    documents,
    sort_rows,
    check_passthrough_and_collect,
    generate_words,
    read_sample_rows,
    table,
)


def normalised(line):
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def compute_signed_hashes(features):
    return np.array(
        [xxh64_intdigest(feature, 42) for feature in features], np.uint64
    ).view(np.int64)


def simhash(hashes, num_blocks):
    ring = np.unique(hashes)
    starts = [
        bisect_left(ring, i * 2**64 // num_blocks - 2**63) for i in range(num_blocks)
    ]
    sampled_hashes = ring[(np.array(starts)[:, None] + np.arange(5)) % len(ring)]
    bit_counts = (
        np.unpackbits(sampled_hashes.view(np.uint8))
        .reshape(num_blocks, 5, 64)
        .sum(axis=1)
    )
    return np.packbits(bit_counts >= 3).view(np.int64).tolist()


def extract_feature_blocks(line):
    words = {
        word
        for word in line.encode().split(b" ")
        if len(word) >= line_dedup.TELLING_BYTES
    }
    if len(words) >= line_dedup.ENOUGH_WORDS:
        yield from simhash(compute_signed_hashes(words), line_dedup.WORD_BLOCKS)
    if len(words) <= line_dedup.FEW_WORDS:
        padded = f" {line} ".encode()
        width = line_dedup.GRAM_BYTES
        grams = (padded[i : i + width] for i in range(max(len(padded) - width + 1, 1)))
        yield from simhash(compute_signed_hashes(grams), line_dedup.GRAM_BLOCKS)


def pairs_sharing_a_block(lines):
    buckets = defaultdict(set)
    for i, line in enumerate(lines):
        for block in extract_feature_blocks(line):
            buckets[block].add(i)
    return {
        pair for bucket in buckets.values() for pair in combinations(sorted(bucket), 2)
    }


def edit_distance(left, right):
    offsets = np.arange(len(right) + 1)
    row, right_chars = offsets, np.array(list(right))
    for i, char in enumerate(left, start=1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (right_chars != char)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def possible_pairs(lines, min_percent=80):
    """Yield the index pairs not pruned by an edit distance lower bound. `lines` must be sorted by length.

    A single edit destroys at most four 4-grams and one character of the longest common subsequence.
    """
    gram_ids, line_grams = {}, []
    for line in lines:
        counts = Counter(line[pos : pos + 4] for pos in range(len(line)))
        line_grams.append(
            [
                gram_ids.setdefault((gram, n), len(gram_ids))
                for gram, count in counts.items()
                for n in range(count)
            ]
        )
    lengths = np.array(list(map(len, lines)))
    flat_grams = np.concatenate(line_grams)
    starts = np.cumsum(lengths) - lengths
    for j, line in enumerate(lines):
        max_edits = len(line) * (100 - min_percent) // 100
        first = np.searchsorted(lengths, len(line) - max_edits)
        has_gram = np.zeros(len(gram_ids), bool)
        has_gram[line_grams[j]] = True
        overlaps = np.add.reduceat(
            has_gram[flat_grams[starts[first] : starts[j]]],
            starts[first:j] - starts[first],
        )
        char_masks = Counter()
        full_mask = (1 << len(line)) - 1
        for pos, char in enumerate(line):
            char_masks[char] |= 1 << pos
        for i in first + np.flatnonzero(overlaps >= len(line) - 4 * max_edits):
            unmatched = full_mask
            for char in lines[i]:
                matches = unmatched & char_masks[char]
                unmatched = (unmatched + matches) | (unmatched - matches)
            if (unmatched & full_mask).bit_count() <= max_edits:
                yield i, j


def reference_line_dedup(rows, find_candidates=pairs_sharing_a_block, min_percent=80):
    lines = sorted(
        {normalised(line) for _, text in rows for line in text.split("\n")} - {""},
        key=len,
    )
    pairs = find_candidates(lines)
    edges = [
        (i, j)
        for i, j in pairs
        if 100 * edit_distance(lines[i], lines[j])
        <= (100 - min_percent) * len(lines[j])
    ]
    component_by_line = dict(zip(lines, components(len(lines), edges)))
    seen = set()
    for doc_id, text in sorted(rows):
        retained, removed = [], []
        for line_number, line in enumerate(text.split("\n")):
            component = component_by_line.get(normalised(line))
            removed.append(line_number) if component in seen else retained.append(line)
            seen |= {component} - {None}
        yield doc_id, "\n".join(retained), removed


@pytest.mark.parametrize(
    "max_bits, fingerprints", [(0, 5), (2, 0), (3, 100), (3, 10**6), (3, 10**11)]
)
def test_fingerprints_within_hamming_radius_match_under_at_least_one_mask(
    max_bits, fingerprints
):
    masks = block_masks(max_bits, fingerprints)
    differences = (
        sum(1 << bit for bit in bits) for bits in combinations(range(64), max_bits)
    )
    assert all(
        any(not difference & mask for mask in masks) for difference in differences
    )


def test_block_bits_are_majority_vote_of_sampled_hashes(spark):
    features = [
        compute_signed_hashes(map(str.encode, generate_words(count, count) * 2))
        for count in (1, 2, 4, 5, 6, 40, 70_000)
    ]
    features.append(np.array([-(2**63), 0, 2**63 - 1]))
    df = table(spark, "id int, hashes array<bigint>", enumerate(features))
    expected = [
        (i, *block)
        for i, hashes in enumerate(features)
        for block in enumerate(simhash(hashes, 8))
    ]
    assert (
        collect_sorted_rows(simhash_blocks(df.withColumn("seats", seats(8))))
        == expected
    )


@pytest.mark.parametrize(
    "limits", [{}, {"_SHORT_TEXT": 0}, {"_SHORT_TEXT": 0, "_MEDIUM_TEXT": 0}]
)
def test_distance_bounds_do_not_change_similarity_result(spark, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(edit_similarity, name, limit)
    rng, pairs = random.Random(0), []
    for seed in range(300):
        words = rng.choices(
            generate_words(seed, rng.choice([2, 50])), k=rng.randint(1, 40)
        )
        chunks = (
            rng.choices([[word], [], [word, "é"], [word[::-1]]], [12, 1, 1, 2])[0]
            for word in words
        )
        edited = [word for chunk in chunks for word in chunk] or ["x"]
        gap_start = rng.randrange(len(words))
        pairs += [
            (words, edited),
            (
                [*words[:gap_start], *words[gap_start + len(words) // 5 :]],
                [*words, "𐐨"],
            ),
        ]
    texts = [
        (" ".join(left), " ".join(right))
        for pair in pairs
        for left, right in (pair, pair[::-1])
    ]
    expected = [
        (i, 5 * edit_distance(*pair) <= max(map(len, pair)))
        for i, pair in enumerate(texts)
    ]
    df = table(
        spark,
        "id int, one string, other string",
        [(i, *pair) for i, pair in enumerate(texts)],
    )
    assert (
        collect_sorted_rows(
            df.select(
                "id", meets_edit_similarity(df.one, df.other, 80).alias("similar")
            )
        )
        == expected
    )


def test_deduplicates_line_clusters_and_reordered_words(spark, monkeypatch):
    rng, lines = random.Random(0), []
    for seed in range(4):
        words = generate_words(seed, 30)
        for _ in range(20):
            pos = rng.randrange(len(words))
            lines.append(
                " ".join(
                    words[:pos]
                    + generate_words(rng.random(), rng.randint(0, 1))
                    + words[pos + 1 :]
                )
            )
        # Word order does not affect the fingerprint, so only edit distance distinguishes these lines.
        lines += [
            " ".join(words[shift:] + words[:shift])
            for shift in (0, 2, 4, 6, 15, 16, 23)
        ]
    lines += [" ".join(generate_words(5, length)) for length in range(250, 262)]
    lines += ["ho " * count for count in (4, 5, 8, 10, 40)]
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::20])) for doc_id in range(20)]
    expected = list(reference_line_dedup(rows, possible_pairs))
    assert sum(len(removed) for _, _, removed in expected) == len(lines) - 18
    monkeypatch.setattr(line_dedup, "_GROUPS_PER_SLICE", 1)
    with settings(spark, NO_BROADCAST_CONF):
        deduped_df = drop_repeated_lines(documents(spark, rows))
        assert (
            collect_sorted_rows(deduped_df, "doc_id", "text", "removed_lines")
            == expected
        )


def test_large_cluster_with_truncated_duplicates_verifies_few_pairs_per_line(
    spark, monkeypatch
):
    words = generate_words(3, 100)
    lines = [
        [*words[: i % 100], f"change{i}", *words[i % 100 + 1 :]] for i in range(600)
    ]
    lines += [words] * 5 + [words[:length] for length in range(50, 100)]
    pair_counts = []
    original_similar = line_dedup._similar

    def similar_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_similar(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_similar", similar_spy)
    deduped_df = drop_repeated_lines(
        documents(spark, list(enumerate(map(" ".join, lines))))
    )
    assert collect_sorted_rows(deduped_df.filter("text != ''"), "doc_id") == [(0,)]
    assert sum(pair_counts) < 2 * len(lines)


def test_lines_sharing_a_passage_are_compared_without_materializing_pairs(
    spark, monkeypatch
):
    # Synthetic lines: the prefix words are too short to be SimHash features, so all lines share every block.
    rng = random.Random(0)
    passage = [f"passage{i}" for i in range(14)]
    prefixes = [
        ["".join(rng.choices("abcdefghijklm", k=4)) for _ in range(rng.randint(8, 17))]
        for _ in range(90)
    ]
    rows = [
        (doc_id, " ".join(prefix + passage)) for doc_id, prefix in enumerate(prefixes)
    ]
    row_counts = []
    original_materialize = line_dedup.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(line_dedup, "materialize", materialize_spy)
    monkeypatch.setattr(line_dedup, "_GROUPS_PER_SLICE", 16)
    expected = list(reference_line_dedup(rows, possible_pairs))
    assert 0 < sum(len(removed) for _, _, removed in expected) < len(rows) / 2
    assert (
        collect_sorted_rows(
            drop_repeated_lines(documents(spark, rows)),
            "doc_id",
            "text",
            "removed_lines",
        )
        == expected
    )
    assert max(row_counts) <= line_dedup.WORD_BLOCKS * len(rows)


def test_similarity_is_exact_for_different_prefixes_or_suffixes(spark):
    rng, texts = random.Random(1), []
    for seed in range(150):
        shared, direction = generate_words(seed, rng.randint(20, 60)), rng.choice(
            [1, -1]
        )
        texts.append(
            [
                " ".join(
                    (generate_words(rng.random(), rng.randint(0, 25)) + shared)[
                        ::direction
                    ]
                )
                for _ in range(2)
            ]
        )
    expected = [
        (i, 5 * edit_distance(*pair) <= max(map(len, pair)))
        for i, pair in enumerate(texts)
    ]
    df = table(
        spark,
        "id int, one string, other string",
        [(i, *pair) for i, pair in enumerate(texts)],
    )
    assert (
        collect_sorted_rows(
            df.select(
                "id", meets_edit_similarity(df.one, df.other, 80).alias("similar")
            )
        )
        == expected
    )


def test_sparse_word_edits_and_different_prefixes_skip_expensive_bounds(
    spark, monkeypatch
):
    for name in ("_anchored_distance", "_surplus_letters", "_piecewise_distance"):
        monkeypatch.setattr(
            edit_similarity,
            name,
            lambda *_: F.raise_error("a costly bound was used").cast("int"),
        )
    pairs = []
    for length in (40, 100, 400):
        words = generate_words(length, length)
        third = length // 3
        edited = [
            "new",
            *words[:third],
            *words[third + 1 : 2 * third],
            "changed",
            *words[2 * third + 1 :],
            "end",
        ]
        pairs += [
            (words, edited),
            (words, generate_words("head", length // 2) + words[length // 2 :]),
        ]
    texts = [
        (i, " ".join(left), " ".join(right)) for i, (left, right) in enumerate(pairs)
    ]
    df = table(spark, "id int, one string, other string", texts)
    actual = collect_sorted_rows(
        df.select("id", meets_edit_similarity(df.one, df.other, 80).alias("similar"))
    )
    assert actual == [(i, i % 2 == 0) for i in range(len(pairs))]


def test_line_blocks_are_independent_of_word_separators(spark):
    lines = ["a", "ab", "abcd", "abcde", " Ab,  cd |\tÉÉ𐐀 7\r", "ho ho ho ho", "--", ""]
    lines += [
        sep.join(generate_words(count, count))
        for count in (3, 14, 20, 30, 20_000)
        for sep in (" ", " | ", "  ")
    ]
    hashed_df = documents(spark, list(enumerate(lines))).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text"
    )
    packed_df = line_dedup._fingerprint_lines(hashed_df)
    blocks_df = unpack_blocks(packed_df.drop("doc_id")).join(
        packed_df.select("line", "doc_id").dropna(), "line"
    )
    non_empty = [(i, text) for i, text in enumerate(map(normalised, lines)) if text]
    assert set(collect_sorted_rows(blocks_df, "doc_id", "block")) == {
        (i, block) for i, text in non_empty for block in extract_feature_blocks(text)
    }


def test_unique_lines_skip_first_occurrence_lookup(spark, monkeypatch):
    # Synthetic lines with no words in common.
    lines = [" ".join(f"word{i}x{pos}" for pos in range(20)) for i in range(300)]
    row_counts = []
    original_materialize = line_dedup.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        if "first" in materialized_df.columns:
            row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(line_dedup, "materialize", materialize_spy)
    deduped_df = drop_repeated_lines(
        documents(spark, list(enumerate([*lines, lines[0], f"{lines[1]} too"])))
    )
    assert collect_sorted_rows(deduped_df.filter("text = ''"), "doc_id") == [
        (300,),
        (301,),
    ]
    assert 3 <= max(row_counts) < 10


def test_long_near_duplicate_with_edited_ends_skips_full_levenshtein(
    spark, monkeypatch
):
    words = generate_words(4, 1000)
    original_levenshtein = F.levenshtein
    text = " ".join(words)
    near_duplicate = " ".join(["7" * 16, *words[1:-1], "7" * 16])

    def guarded_levenshtein(left, right):
        error = F.raise_error("a long distance was measured").cast("int")
        return F.when(F.length(left) > len(text) // 10, error).otherwise(
            original_levenshtein(left, right)
        )

    monkeypatch.setattr(F, "levenshtein", guarded_levenshtein)
    df = table(spark, "one string, other string", [(text, near_duplicate)])
    assert collect_sorted_rows(
        df.select(meets_edit_similarity(df.one, df.other, 80).alias("similar"))
    ) == [(True,)]


def test_component_labels_are_joined_once_regardless_of_chain_length(spark):
    edges_df = spark.range(10, 30).selectExpr("id AS a", "id + 1 AS b")
    merged_df = merge_connected_components(
        spark.range(40).withColumn("label", F.col("id")), "label", edges_df
    )
    labels = dict(collect_sorted_rows(merged_df, "id", "label"))
    assert 10 <= labels[10] <= 30 and labels == {
        i: labels[10] if 10 <= i <= 30 else i for i in range(40)
    }
    assert (
        merged_df._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    )


@pytest.mark.parametrize("min_percent, session", [(80, {}), (60, NO_BROADCAST_CONF)])
def test_lines_sharing_a_block_match_up_to_the_edit_threshold(
    spark, min_percent, session
):
    # Synthetic misspellings: edits are spread evenly or grouped at one end, at the threshold and one edit over it.
    lines = []
    for length in (4, 5, 7, 10, 11, 15, 24, 40, 79, 80, 150, 400):
        for variant in range(8):
            line = "é𐐨".join(generate_words(f"{length} {variant}", length))[:length]
            num_edits = length * (100 - min_percent) // 100 + variant % 2
            chars = list(line)
            for n in range(num_edits):
                chars[n * length // num_edits if variant < 4 else n] = (
                    "7" if variant % 4 < 2 else ""
                )
            lines += [line, "".join(chars)]
    rows = list(enumerate(lines))
    expected = list(reference_line_dedup(rows, min_percent=min_percent))
    ids_at_threshold = [
        b for a, b in pairs_sharing_a_block(lines) if a % 4 == 0 and b == a + 1
    ]
    assert ids_at_threshold and all(expected[i][2] for i in ids_at_threshold)
    with settings(spark, session):
        deduped_df = drop_repeated_lines(
            documents(spark, rows), min_percent=min_percent
        )
        assert (
            collect_sorted_rows(deduped_df, "doc_id", "text", "removed_lines")
            == expected
        )


def test_edge_case_rows(spark):
    long_words = generate_words(9, 30_000)
    cases = [
        (None, "Accept cookies", "Accept cookies", []),
        (0, None, None, []),
        (1, "", "", []),
        (2, "---\nACCEPT  cookies!\n\nÉté\n---\nété\n", "---\n\nÉté\n---\n", [1, 5]),
        *[(3, "twice\naccept cookies", "twice", [1])] * 2,
        (4, " ".join(long_words), " ".join(long_words), []),
        (
            5,
            " ".join([*long_words[:15_000], "inserted", *long_words[15_000:]]),
            "",
            [0],
        ),
    ]
    actual = check_passthrough_and_collect(
        drop_repeated_lines(documents(spark, [case[:2] for case in cases])),
        "removed_lines",
    )
    assert actual == [
        (doc_id, text, None, removed) for doc_id, _, text, removed in cases
    ]


def test_empty_input(spark):
    assert (
        check_passthrough_and_collect(
            drop_repeated_lines(documents(spark, [])), "removed_lines"
        )
        == []
    )


def test_sample_matches_reference_and_meets_all_pairs_recall(spark, sample_folder):
    rows = read_sample_rows(sample_folder, "documents", "doc_id", "text")
    expected = list(reference_line_dedup(rows))
    actual = collect_sorted_rows(deduplicated_lines(spark, sample_folder))
    assert actual == sort_rows(
        (doc_id, text, len(removed)) for doc_id, text, removed in expected
    )

    results = (
        expected,
        reference_line_dedup(rows, possible_pairs),
        reference_line_dedup(rows, lambda lines: []),
    )
    detected, similar, exact = (
        {(row[0], line_number) for row in result for line_number in row[2]}
        for result in results
    )
    print(f"{len(detected - exact)} of {len(similar - exact)} near copies were removed")
    assert exact <= detected <= similar and len(detected - exact) >= 0.9 * len(
        similar - exact
    )
