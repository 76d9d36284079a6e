"""Tests for quality rules, checked against reference counts, and for host filtering on synthetic hosts."""

import re
from collections import Counter
from math import lgamma

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltally.llm.expressions import extract_host
from reeltally.llm.quality import (
    drop_low_quality,
    fit_beta_prior,
    evaluate_hosts,
    evaluate_documents,
)
from reeltally.llm.queries import quality_verdicts
from tests.helpers import collect_sorted_rows, settings
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    documents,
    sort_rows,
    check_passthrough_and_collect,
    generate_words,
    read_sample_rows,
    table,
    split_words,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
CLEAN_TEXT = " ".join(generate_words(0, 50))


def reference_quality_counts(doc_id, text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, gram in enumerate(trigrams)
            if counts[gram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * num_repeated > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_quality_counts_for_edge_case_texts(spark):
    half_repeated = generate_words(1, 15) * 2 + generate_words(2, 30)
    texts = [
        None,
        "",
        " \n\t",
        "a b",
        "a a a a",
        "x\n\nx\n \n \nx \nx",
        "😀\xa0é <#>\x0b|",
        CLEAN_TEXT,
        CLEAN_TEXT,
    ]
    texts += [
        " ".join(half_repeated),
        " ".join(half_repeated[:-1]),
        " ".join(generate_words(3, 60_000) + generate_words(3, 9)),
    ]
    rows = [
        *enumerate(texts),
        (None, CLEAN_TEXT),
        (7, CLEAN_TEXT),
        (7, "same id, other text"),
    ]
    evaluated_df = evaluate_documents(documents(spark, rows))
    assert collect_sorted_rows(evaluated_df, *COUNT_COLUMNS) == sort_rows(
        reference_quality_counts(*row) for row in rows
    )
    assert collect_sorted_rows(evaluated_df.filter("kept"), "doc_id") == [
        (None,),
        (7,),
        (7,),
        (8,),
        (9,),
        (11,),
    ]


def test_high_failure_rate_rejects_large_host_but_not_small_host(spark):
    host_counts = {
        "spam": (54, 60),
        "unlucky": (2, 3),
        None: (30, 31),
        **{f"good {n}": (n % 5, 40) for n in range(30)},
    }
    texts = [
        ("short" if n < failures else CLEAN_TEXT, host)
        for host, (failures, total) in host_counts.items()
        for n in range(total)
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            [*texts, (CLEAN_TEXT.replace(" ", " | "), "good 0")]
        )
    ]
    with settings(spark, NO_BROADCAST_CONF):
        retained_rows = check_passthrough_and_collect(
            drop_low_quality(documents(spark, rows))
        )
    assert retained_rows == [
        row for row in rows if row[1] == CLEAN_TEXT and row[2] != "spam"
    ]


def test_fit_beta_prior_recovers_distribution_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(5, 60, 20_000)
    hosts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist()
    )
    assert fit_beta_prior(
        table(spark, "documents bigint, failures bigint", hosts)
    ) == pytest.approx((2, 8), rel=0.1)


def reference_posterior_rates(hosts):
    """Return posterior mean failure rates under the maximum-likelihood beta prior found by grid search."""

    def log_beta(a, b):
        return lgamma(a) + lgamma(b) - lgamma(a + b)

    def log_likelihood(prior):
        return sum(
            count * (log_beta(prior[0] + f, prior[1] + n - f) - log_beta(*prior))
            for (n, f), count in histogram
        )

    histogram = Counter(hosts).items()
    means = np.arange(0.005, 1, 0.005)
    a, b = max(
        ((m * s, (1 - m) * s) for m in means for s in np.geomspace(2, 50, 80)),
        key=log_likelihood,
    )
    return [(a + f) / (a + b + n) for n, f in hosts]


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize(
    "small, large", [((1000, 3, 0.15), (2000, 1900)), ((100, 10, 0.6), (500, 0))]
)
def test_large_host_posterior_stays_close_to_observed_rate(spark, seed, small, large):
    num_hosts, num_pages, failure_rate = small
    hosts = [
        large,
        *(
            (num_pages, int(f))
            for f in np.random.default_rng(seed).binomial(
                num_pages, failure_rate, num_hosts
            )
        ),
    ]
    signals = [
        (f"{i:04}", page < f) for i, (n, f) in enumerate(hosts) for page in range(n)
    ]
    _, rates, rejected = zip(
        *collect_sorted_rows(
            evaluate_hosts(table(spark, "host string, failed boolean", signals))
        )
    )
    assert rates == pytest.approx(reference_posterior_rates(hosts), abs=0.01)
    assert rates[0] == pytest.approx(large[1] / large[0], abs=0.06) and rejected[0] == (
        large[1] > 0
    )


def test_extracts_host_from_url(spark):
    host_by_url = {
        "https://Me@WWW.A.example:80/x?y": "www.a.example",
        "b.example/c": "b.example",
        "/x": None,
        None: None,
    }
    urls_df = table(spark, "url string", zip(host_by_url))
    assert (
        dict(urls_df.select("url", extract_host(F.col("url"))).collect()) == host_by_url
    )


def test_empty_input(spark):
    assert check_passthrough_and_collect(drop_low_quality(documents(spark, []))) == []


def test_sample_results_match_reference_counts_and_labels(spark, sample_folder):
    verdicts_df = quality_verdicts(spark, sample_folder)
    rows = read_sample_rows(sample_folder, "documents", "doc_id", "text")
    assert collect_sorted_rows(verdicts_df, *COUNT_COLUMNS) == sort_rows(
        reference_quality_counts(*row) for row in rows
    )
    predictions = dict(
        verdicts_df.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = read_sample_rows(sample_folder, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                predictions[doc_id] == bool(label)
                for doc_id, label in labels
                if doc_id in predictions
            ]
        )
        >= 0.99
    )
