"""Test benchmark decontamination against a brute-force n-gram search."""

import re
from collections import defaultdict
from functools import partial
from hashlib import sha256

from reeltally.llm import decontamination
from reeltally.llm.decontamination import (
    measure_contamination,
    cut_benchmark_passages,
    drop_contaminated,
)
from reeltally.llm.queries import benchmark_overlap
from reeltally.operators.joins import prefilter
from tests.helpers import collect_sorted_rows, settings
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    ascii_lower,
    documents,
    sort_rows,
    check_passthrough_and_collect,
    generate_words,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

QUESTION_WORDS = generate_words(0, 20)
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION_WORDS)),
    (9, " ".join(QUESTION_WORDS[5:])),
    (9, " ".join(QUESTION_WORDS[5:])),
    (2, "Élan, vital!"),
    (None, "nameless"),
    (3, None),
    (4, "?!"),
]
TEXTS = [
    None,
    "",
    " ".join(QUESTION_WORDS[:12]),
    "_".join(QUESTION_WORDS).upper(),
    " ".join(QUESTION_WORDS[:13] + generate_words(1, 247)),
    " ".join(QUESTION_WORDS[:13] + generate_words(1, 248)),
    "(Élan VITAL) élan vital, nameless. End",
    " ".join(generate_words(2, 40_000) + QUESTION_WORDS * 3),
]
ROWS = [
    (doc_id, text, None)
    for doc_id, text in [
        *enumerate(TEXTS),
        (3, TEXTS[3]),
        (3, "clean"),
        (None, TEXTS[6]),
    ]
]


def reference_contamination_search(rows, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = defaultdict(set)
    for item_id, words in (
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    ):
        for start in range(max(len(words) - 12, 1)):
            ngram_index[words[start : start + 13]] |= {item_id} - {None}
    lengths = set(map(len, ngram_index))
    for doc_id, words in ((row[0], tokenize(row[1])) for row in rows):
        spans = [
            (offset, offset + n)
            for n in lengths
            for offset in range(len(words) - n + 1)
            if words[offset : offset + n] in ngram_index
        ]
        hit_positions = sorted(
            {position for span in spans for position in range(*span)}
        )
        matched_ids = sorted(
            {
                matched_id
                for start, end in spans
                for matched_id in ngram_index[words[start:end]]
            }
        )
        yield doc_id, len(words), len(hit_positions), hit_positions, matched_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def benchmark(spark, items=tuple(BENCHMARK_ITEMS)):
    return with_conflicting_columns(table(spark, "item_id bigint, text string", items))


def test_contamination_matches_reference_with_and_without_broadcast(spark, monkeypatch):
    expected = sort_rows(reference_contamination_search(ROWS, BENCHMARK_ITEMS))
    assert [row[0] for row in expected if row[-1]] == [None, 3, 3, 4, 6]
    assert (
        collect_sorted_rows(
            measure_contamination(documents(spark, ROWS), benchmark(spark))
        )
        == expected
    )
    monkeypatch.setattr(decontamination, "prefilter", partial(prefilter, limit=0))
    monkeypatch.setattr(decontamination, "WINDOWS_PER_SHARD", 4)
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            collect_sorted_rows(
                measure_contamination(documents(spark, ROWS), benchmark(spark))
            )
            == expected
        )


def test_drops_only_contaminated_documents(spark):
    clean_rows = [
        row
        for row, result in zip(
            ROWS, reference_contamination_search(ROWS, BENCHMARK_ITEMS)
        )
        if not result[-1]
    ]
    assert check_passthrough_and_collect(
        drop_contaminated(documents(spark, ROWS), benchmark(spark))
    ) == sort_rows(clean_rows)


def test_removes_benchmark_passages_and_preserves_remaining_text(spark):
    actual = check_passthrough_and_collect(
        cut_benchmark_passages(documents(spark, ROWS[:7]), benchmark(spark))
    )
    remaining_texts = [
        " ".join(generate_words(1, 247)),
        " ".join(generate_words(1, 248)),
        "(élan vital, End",
    ]
    assert [text for _, text, _ in actual] == [*TEXTS[:3], "", *remaining_texts]


def test_handles_empty_inputs(spark):
    assert measure_contamination(documents(spark, []), benchmark(spark)).isEmpty()
    assert check_passthrough_and_collect(
        drop_contaminated(documents(spark, ROWS), benchmark(spark, []))
    ) == sort_rows(ROWS)


def test_sample_overlap_matches_reference(spark, sample_folder):
    rows = read_sample_rows(sample_folder, "documents", "doc_id", "text")
    reference_rows = reference_contamination_search(
        rows, read_sample_rows(sample_folder, "benchmark", "item_id", "text")
    )
    assert collect_sorted_rows(benchmark_overlap(spark, sample_folder)) == sort_rows(
        (
            doc_id,
            num_words,
            num_hits,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, num_words, num_hits, _, item_ids, is_contaminated in reference_rows
    )
