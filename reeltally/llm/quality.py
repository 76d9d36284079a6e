"""Document-level and host-level quality filtering.

A host is rejected entirely if most of its documents fail the rules. Its failure rate is first shrunk towards the
global rate using a beta prior fitted to all hosts, so a small host is not rejected over a few bad pages. All text
processing runs in the JVM, and texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.expressions import (
    WORD_PATTERN,
    index_range,
    let,
    matches,
    null_to_empty,
)
from reeltally.llm.lookups import (
    join_lookup,
    key_from_names,
    document_key,
    materialize_lookup,
    alias_columns,
)
from reeltally.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]+"
REPEAT_WINDOW = 3

# Bounds on the prior strength, as a document pseudo-count. For much larger hosts, the observed rate dominates.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 50.0
# Larger hosts are scaled down to this many documents for fitting. The prior is too weak for the rounding to matter.
_RESOLUTION = 2000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality metrics and for a host's smoothed failure rate."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.5
    min_mean_word_length: float = 3.0
    max_mean_word_length: float = 10.0
    max_host_failure_rate: float = 0.5


def evaluate_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the quality metrics, rule violations, host failure rate and `kept` flag for each row of `docs`.

    `base_failed` flags texts that are too short or repetitive, and `failed` flags those that violate any rule. A
    document is kept if it has not failed and its host is not rejected; values exactly at a threshold pass. `host`
    may be an expression such as `extract_host(F.col("url"))`. Documents without a host are evaluated on text alone.
    Null or empty texts have no words and fail, and long texts are not truncated. Duplicate rows are counted
    separately, and empty input produces empty output.
    """
    signals = _apply_rules(materialize(_count(docs, _document_host_key(host))), rules)
    host_results = materialize_lookup(
        evaluate_hosts(signals, rules), F.octet_length("host")
    )
    joined = join_lookup(signals, host_results, key_from_names("host")).fillna(
        {"host_rejected": False}
    )
    return joined.withColumn("kept", ~F.col("failed") & ~F.col("host_rejected"))


def drop_low_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that `evaluate_documents` marks as `kept`, unchanged."""
    rejected = (
        evaluate_documents(docs, host, rules)
        .filter(~F.col("kept"))
        .select(*_document_host_key(host))
    )
    return join_lookup(
        docs,
        materialize_lookup(rejected.distinct(), F.octet_length("host")),
        _document_host_key(host),
        "left_anti",
    )


def evaluate_hosts(
    signals: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate `failed` by `host` into a posterior mean failure rate, and flag hosts above the threshold."""
    hosts = materialize(
        signals.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("documents"), F.count_if("failed").alias("failures"))
    )
    alpha, beta = fit_beta_prior(hosts)
    rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    is_rejected = rate > rules.max_host_failure_rate
    return hosts.select(
        "host", rate.alias("host_failure_rate"), is_rejected.alias("host_rejected")
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior on failure rates to the per-host `failures` and `documents` counts, and return (alpha, beta).

    Maximizes the beta-binomial likelihood within the prior strength bounds. The likelihood depends only on how many
    hosts have each failure, pass and document count, so only three bounded-size histograms are collected to the
    driver. Returns a uniform prior if there are no hosts.
    """
    documents = F.least("documents", F.lit(_RESOLUTION))
    failures = F.round(F.col("failures") / F.col("documents") * documents).cast(
        "bigint"
    )
    host_counts = hosts.select(
        F.posexplode(F.array(failures, documents - failures, documents)).alias(
            "kind", "number"
        )
    )
    histograms = np.zeros((3, _RESOLUTION + 1))
    for kind, bin_index, count in (
        host_counts.groupBy("kind", "number").count().collect()
    ):
        histograms[kind, bin_index] = count
    if not histograms.any():
        return 1.0, 1.0
    tail_counts = histograms.sum(axis=1, keepdims=True) - histograms.cumsum(axis=1)

    def log_likelihood(mean: float, strength: float) -> float:
        shapes = np.array([[mean], [1 - mean], [1]]) * strength
        return (tail_counts * np.log(shapes + np.arange(_RESOLUTION + 1))).sum(
            axis=1
        ) @ (1, 1, -1)

    def fit_mean(strength: float) -> float:
        return _unimodal_argmax(lambda mean: log_likelihood(mean, strength), 0, 1)

    strength = _unimodal_argmax(
        lambda strength: log_likelihood(fit_mean(strength), strength),
        WEAKEST_PRIOR,
        STRONGEST_PRIOR,
    )
    return fit_mean(strength) * strength, (1 - fit_mean(strength)) * strength


def _unimodal_argmax(
    objective: Callable[[float], float], low: float, high: float
) -> float:
    """Find the argmax of a unimodal function on [low, high] by ternary search."""
    for _ in range(40):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (left, high) if objective(left) < objective(right) else (low, right)
    return (low + high) / 2


def _document_host_key(host: Column | str) -> dict[str, Column]:
    return {
        **document_key(),
        "host": (F.col(host) if isinstance(host, str) else host).cast("string"),
    }


def _count(docs: DataFrame, key: dict[str, Column]) -> DataFrame:
    text = null_to_empty("text")
    tokenized = docs.select(
        *alias_columns(key),
        matches(text, WORD_PATTERN).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        (
            F.octet_length(text)
            - F.octet_length(F.regexp_replace(text, SYMBOL_PATTERN, ""))
        ).alias("symbols"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.col("symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _words_in_repeated_windows(F.col("words")),
    }
    return tokenized.select(
        *key, *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to make duplicates adjacent in O(n log n) time.

    N-grams are first sorted as packed integers, with the hash in the high bits and the offset in the low bits. Only
    those with matching hashes are then sorted by their words.
    """
    num_ngrams = F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    ngrams = F.arrays_zip(
        *(F.slice(words, offset + 1, num_ngrams) for offset in range(REPEAT_WINDOW))
    )
    packed_keys = F.transform(
        ngrams, lambda ngram, start: F.shiftleft(F.xxhash64(ngram), 32) + start
    )

    def find_hash_matches(sorted_keys: Column) -> Column:
        return _find_adjacent_duplicates(
            sorted_keys,
            lambda left, right: F.shiftright(left.bitwiseXOR(right), 32) == 0,
        )

    def resolve_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.slice(words, start + 1, REPEAT_WINDOW).alias("phrase"),
            start.alias("start"),
        )

    def find_exact_matches(sorted_ngrams: Column) -> Column:
        return _find_adjacent_duplicates(
            sorted_ngrams, lambda left, right: left["phrase"] == right["phrase"]
        )

    repeated = let(
        F.sort_array(
            F.transform(
                let(F.sort_array(packed_keys), find_hash_matches), resolve_ngram
            )
        ),
        find_exact_matches,
    )
    covered_positions = F.transform(
        repeated["start"], lambda start: F.sequence(start, start + (REPEAT_WINDOW - 1))
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _find_adjacent_duplicates(
    sorted_values: Column, is_equal: Callable[[Column, Column], Column]
) -> Column:
    """Return the elements of a sorted array that equal an adjacent element."""
    pair_starts = F.filter(
        index_range(F.size(sorted_values) - 1),
        lambda i: is_equal(sorted_values[i], sorted_values[i + 1]),
    )
    duplicate_indices = F.array_distinct(
        F.flatten(F.transform(pair_starts, lambda i: F.array(i, i + 1)))
    )
    return F.transform(duplicate_indices, lambda i: sorted_values[i])


def _apply_rules(counts: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = F.col("n_words")
    word_chars = F.col("word_chars")
    violations = {
        "too_short": n_words < rules.min_words,
        "repetitive": 100 * F.col("n_repeat_words")
        > rules.max_repeat_percent * n_words,
        "symbols": F.col("n_symbols") > rules.max_symbols_per_word * n_words,
        "duplicate_lines": F.col("n_dup_lines")
        > rules.max_duplicate_line_share * F.col("n_lines"),
        "word_length": ~word_chars.between(
            rules.min_mean_word_length * n_words, rules.max_mean_word_length * n_words
        ),
    }
    violated_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in violations.items()))
    )
    return counts.withColumns(
        {
            "base_failed": violations["too_short"] | violations["repetitive"],
            "broken_rules": violated_rules,
            "failed": F.size(violated_rules) > 0,
        }
    )
