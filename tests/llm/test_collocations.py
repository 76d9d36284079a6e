"""Test collocation extraction against brute-force n-gram counts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from reeltally.llm import frequent_phrases
from reeltally.llm.collocations import find_collocations, rank_phrases
from reeltally.llm.queries import top_collocations
from tests.helpers import get_final_plan, collect_sorted_rows, settings
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    ascii_lower,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id bigint, lang string, text string"


def reference_ngram_counts(rows):
    counts = defaultdict(Counter)
    for _, lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for length in range(1, 5):
                counts["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(length)))
                )
    return counts


def reference_collocations(rows, min_count=30, per_language=2000):
    for lang, counts in sorted(reference_ngram_counts(rows).items()):
        candidates = [
            words
            for words, count in counts.items()
            if len(words) > 1 and count >= min_count
        ]
        subphrase_pairs = (
            (words, words[start:stop])
            for words in candidates
            for start in range(3)
            for stop in range(start + 2, len(words) + 1)
        )
        nested_phrases = {
            subphrase
            for phrase, subphrase in subphrase_pairs
            if subphrase != phrase and 100 * counts[phrase] >= 80 * counts[subphrase]
        }
        total_words, scored = (
            sum(count for words, count in counts.items() if len(words) == 1),
            [],
        )
        for words in set(candidates) - nested_phrases:
            splits = (
                (k, counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            )
            score, _, left_count, right_count = min(
                (2_000_000 * counts[words] // sum(split[1:]), *split)
                for split in splits
            )
            scored.append(
                (
                    " ".join(words),
                    counts[words],
                    left_count,
                    right_count,
                    total_words,
                    score,
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row)
            for rank, row in enumerate(scored[:per_language], start=1)
        )


def generate_random_documents(seed, num_documents):
    rng = random.Random(seed)
    words = [
        *"a b c D d É é ｚ 😀 e f \0 . , \t \r \x0b".split(" "),
        *["hot pair"] * 4,
        "fixed set of five words",
    ]
    languages = ["en", "en", "", None, "und"]
    return [
        (doc_id, rng.choice(languages), " ".join(rng.choices(words, k=40)))
        for doc_id in range(num_documents)
    ]


@pytest.mark.parametrize(
    "shards, stripe_bytes, session",
    [(3, 1 << 22, {}), (1, 1000, {}), (40, 100, NO_BROADCAST_CONF)],
)
def test_counts_are_exact_regardless_of_partitioning(
    spark, shards, stripe_bytes, session
):
    rows = generate_random_documents(0, 400)
    counts_by_lang = reference_ngram_counts(rows)
    expected = sorted(
        (lang, " ".join(words), n)
        for lang, counts in counts_by_lang.items()
        for words, n in counts.items()
        if n >= 7
    )
    with settings(spark, session):
        counts_df, _ = frequent_phrases.phrase_counts(
            table(spark, DOCUMENTS_SCHEMA, rows), 7, 4, shards, stripe_bytes
        )
    assert collect_sorted_rows(counts_df) == expected


def test_mining_and_counting_passes_reuse_windows_shuffle(spark):
    schema = "lang string, stripe bigint, shard bigint, support bigint, windows binary"
    blocks_df = table(spark, schema, [("en", 0, 0, 1, b"a b  ")])
    plan = get_final_plan(frequent_phrases._mine_and_count(blocks_df, 2, 3))
    assert re.search(r"ReusedExchange \[[^\]]*windows", plan)


def test_ranks_top_collocations_per_language(spark):
    rows = generate_random_documents(1, 300)
    expected = list(reference_collocations(rows, min_count=5, per_language=25))
    assert len(expected) == 3 * 25
    assert (
        collect_sorted_rows(
            find_collocations(
                table(spark, DOCUMENTS_SCHEMA, rows), min_count=5, per_language=25
            )
        )
        == expected
    )


def test_scores_and_nesting_are_exact_beyond_64_bits(spark):
    scale = 10**18
    phrase_counts = {
        "x": 9 * scale,
        "y": 9 * scale,
        "z": 9 * scale,
        "x y": 5 * scale,
        "y z": 5 * scale + 1,
        "x y z": 4 * scale,
    }
    phrase_counts["z x"] = 9 * scale // 2 - 1
    counts_df = table(
        spark,
        "lang string, phrase string, count bigint",
        [("en", *entry) for entry in phrase_counts.items()],
    )
    ranked_df = rank_phrases(
        counts_df, table(spark, "lang string, n bigint", [("en", 1)])
    )
    assert collect_sorted_rows(ranked_df, "rank", "phrase", "l", "score") == [
        (1, "x y z", 9 * scale, 571_428),
        (2, "y z", 9 * scale, 555_555),
        (3, "z x", 9 * scale, 499_999),
    ]


def test_handles_edge_case_documents(spark):
    rows = [
        (None, None, "New York! " * 30),
        (0, "none", None),
        (1, "none", ""),
        (2, "one", "word"),
        (3, "marks", "?!"),
    ]
    rows += [
        *[(4, "twice", "just enough; too few. " * 14 + "just enough")] * 2,
        (5, "long", "ho " * 2_000_000),
    ]
    assert collect_sorted_rows(
        find_collocations(
            with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
        )
    ) == [
        ("long", 1, "ho ho ho ho", 1_999_997, 2_000_000, 1_999_998, 2_000_000, 999_998),
        ("twice", 1, "just enough", 30, 30, 30, 116, 1_000_000),
        ("und", 1, "new york", 30, 30, 30, 60, 1_000_000),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_collocations(table(spark, DOCUMENTS_SCHEMA, [])).isEmpty()


def test_sample_collocations_match_reference(spark, sample_folder):
    expected = list(
        reference_collocations(
            read_sample_rows(sample_folder, "documents", "doc_id", "lang", "text")
        )
    )
    assert (
        expected
        and collect_sorted_rows(top_collocations(spark, sample_folder)) == expected
    )
