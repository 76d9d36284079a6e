"""Tests for source mixing: sampling invariants, and targets checked against exact-fraction water-filling."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from reeltally.llm.mixing import plan_mix
from reeltally.llm.queries import source_mix, plan_standard_mix
from tests.helpers import collect_sorted_rows, settings
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    documents,
    sort_rows,
    check_passthrough_and_collect,
    read_sample_rows,
    table,
    split_words,
)


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = Fraction(
            sum(sizes.values()) - sum(capped.values()),
            sum(weights[source] for source in uncapped),
        )
        over_cap = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not over_cap:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= over_cap
    return capped


def check_mixing_report(report, rows):
    assert sort_rows((row.doc_id, row.size, row.source) for row in report) == sort_rows(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    )
    sizes = Counter()
    for row in report:
        sizes[row.source] += row.size
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in report if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(float(target)))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )


def test_edge_case_sources_are_capped_iteratively_and_output_matches_report(spark):
    lengths = {"A": [3] * 4, "Z": [40] * 900, "a": [9] * 150, "b": [0, 0]}
    lengths |= {"é": [50_000, 7], "😀": [30] * 70, None: [25] * 600}
    texts = [
        ("w " * length, source)
        for source, doc_lengths in lengths.items()
        for length in doc_lengths
    ] + [(None, "Z")]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)] + [
        (None, "no id", "Z")
    ] * 2
    mix = plan_standard_mix(documents(spark, rows))
    report = mix.account().collect()
    check_mixing_report(report, rows)
    copies = {row.doc_id: row.copies for row in report}
    assert check_passthrough_and_collect(mix.documents()) == sort_rows(
        row for row in rows for _ in range(copies[row[0]])
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert collect_sorted_rows(
            plan_standard_mix(documents(spark, rows[::-1]).repartition(7)).account()
        ) == sort_rows(report)


def test_custom_weights_budget_and_seed(spark):
    docs_df = documents(
        spark, [(doc_id, "a b", "xyz"[doc_id % 3]) for doc_id in range(300)]
    )
    weights_df = table(
        spark, "source string, weight double", [("x", 1.0), ("y", 3.0), ("absent", 9.0)]
    )
    reports = [
        plan_mix(docs_df, weights_df, share=0.4, seed=seed).account() for seed in (0, 1)
    ]
    assert collect_sorted_rows(reports[0].groupBy("source").sum("taken")) == [
        ("x", 60),
        ("y", 180),
        ("z", 0),
    ]
    assert collect_sorted_rows(reports[0], "doc_id", "copies") != collect_sorted_rows(
        reports[1], "doc_id", "copies"
    )
    capped_report_df = plan_mix(docs_df, weights_df, share=10, max_epochs=1.5).account()
    assert collect_sorted_rows(capped_report_df.groupBy("source").sum("taken")) == [
        ("x", 300),
        ("y", 300),
        ("z", 0),
    ]


def test_empty_input(spark):
    mix = plan_standard_mix(documents(spark, []))
    assert (
        mix.account().isEmpty() and check_passthrough_and_collect(mix.documents()) == []
    )


def test_sample_mix(spark, sample_folder):
    rows = read_sample_rows(sample_folder, "documents", "doc_id", "text", "source")
    check_mixing_report(source_mix(spark, sample_folder).collect(), rows)
