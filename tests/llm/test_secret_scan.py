"""Tests for secret scanning. All credentials in this file are fake."""

import random
import re
from collections import Counter
from hashlib import sha256
from math import log2
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from reeltally.llm.queries import secret_findings
from reeltally.llm.secret_scan import (
    CHARACTER_CLASSES,
    SecretRules,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    sort_rows,
    check_passthrough_and_collect,
    read_sample_rows,
)

HEX = sha256(b"made up").hexdigest()[:32]
RANDOM = "q8Zr2LwX0pVn5TbK7yHc4JmD9sGf"


def detect_secret_kinds(text):
    return [kind for kind, _, _ in SecretRules().spans(text)]


@hypothesis_settings(deadline=None, database=None, derandomize=True)
@given(st.text("abcé0", max_size=60), st.integers(1, 12))
def test_incremental_entropy_matches_full_recomputation(text, window):
    counts = (
        Counter(text[start : start + window]).values()
        for start in range(len(text) - window + 1)
    )
    expected = [
        -sum(count / window * log2(count / window) for count in char_counts)
        for char_counts in counts
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("PassWord' = '12345678'", ["assign"]),
        ("password = 1234567", []),
        ("ſecret=12345678 toKen=12345678", []),
        ("AKIA" + "A" * 12 + " AKIA" + "A" * 11, ["access"]),
        ("0" * 32 + " " + "0" * 31, ["hex"]),
        (HEX.upper(), ["entropy_hex"]),
        ("a-" * 200 + RANDOM + "-b" * 200, ["entropy_base64"]),
        (f"commit {HEX.upper()} data:image/png;base64,{RANDOM} {RANDOM}example", []),
        (f"commit {HEX}", ["hex"]),
        (f"{RANDOM}/{RANDOM.lower()}", ["entropy_base64"]),
        (
            f"data:image/png;base64,{RANDOM}/{RANDOM.lower()} INTERNATIONALIZATION uncharacteristically",
            [],
        ),
        (
            "TheQuickBrownFoxJumpsOverTheLazyDog 7f3e9a41-52c8-4d06-b1ea-90c57d2f86b3",
            [],
        ),
    ],
)
def test_detection_rules(text, expected):
    assert detect_secret_kinds(text) == expected


def test_detects_nearly_all_random_keys():
    rng = random.Random(0)
    assert (
        sum(
            bool(
                detect_secret_kinds("".join(rng.choices(ascii_letters + digits, k=40)))
            )
            for _ in range(1000)
        )
        >= 990
    )


@pytest.mark.parametrize("length", [20, 23, 24, 32])
@pytest.mark.parametrize(
    "alphabet",
    [
        digits + "ABCDEF",
        ascii_uppercase + "234567",
        ascii_lowercase + digits,
        ascii_letters + digits + "+/",
    ],
)
def test_detects_full_key_span_for_each_alphabet_and_length(alphabet, length):
    rng = random.Random(0)
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(2000)]
    assert (
        sum(
            any(span[1:] == (0, length) for span in SecretRules().spans(key))
            for key in keys
        )
        >= 1920
    )


def test_urls_paths_and_identifiers_have_few_false_positives():
    rng = random.Random(0)
    words = "user profile licenses docs api get by id world news market schema batch quickly fox jumps string".split()
    extras = "v2 2024 03 utf8 html LICENSE 2 s3 1189245 x86".split()

    def generate_non_secret():
        sampled = rng.sample(words, 5)
        camel_case = (
            sampled[0]
            + "".join(map(str.capitalize, sampled[1:]))
            + rng.choice(["", "2", "64", "V2"])
        )
        path = "".join(
            part + rng.choice("//-_")
            for part in rng.sample(sampled[:3] + rng.sample(extras, 3), 6)
        )
        return rng.choice([camel_case, path, f"https://site.org/{path}{camel_case}"])

    assert (
        sum(bool(detect_secret_kinds(generate_non_secret())) for _ in range(3000)) < 30
    )
    assert (
        detect_secret_kinds(
            "http://www.apache.org/licenses/LICENSE-2.0 docs/api/v2/getUserProfileById"
        )
        == []
    )
    assert detect_secret_kinds(f"https://site.org/{'/'.join(words * 3)}/{RANDOM}") == [
        "entropy_base64"
    ]


def reference_entropy_spans(text, reported_spans):
    covered_offsets = set()
    for char_class in CHARACTER_CLASSES:
        for match in re.finditer(
            f"[{char_class.characters}]{{{char_class.window},}}", text
        ):
            windows = (
                Counter(match[0][i : i + char_class.window])
                for i in range(len(match[0]) - char_class.window + 1)
            )
            max_entropy = max(
                -sum(
                    n / char_class.window * log2(n / char_class.window)
                    for n in window.values()
                )
                for window in windows
            )
            if max_entropy >= char_class.min_bits and not (
                char_class.fallback and covered_offsets.issuperset(range(*match.span()))
            ):
                covered_offsets.update(range(*match.span()))
                if match.span() not in reported_spans and not SecretRules().allows(
                    match[0], text[: match.start()][-40:]
                ):
                    reported_spans.add(match.span())
                    yield char_class.kind, *match.span()


def test_edge_case_rows_are_scanned_and_redacted(spark):
    long_prefix = "😀 " * 300_000
    assignment = f"x token={HEX} y"
    docs_df = documents(
        spark,
        [
            (None, RANDOM),
            (0, None),
            (1, ""),
            (2, long_prefix + RANDOM),
            (3, assignment),
            (3, assignment),
        ],
    )
    overlapping = [("assign", 2, 40), ("hex", 8, 40)]
    expected_spans = [
        [("entropy_base64", 0, 28)],
        [],
        [],
        [("entropy_base64", 600_000, 600_028)],
        overlapping,
        overlapping,
    ]
    assert [
        spans for _, spans in collect_sorted_rows(find_secrets(docs_df))
    ] == expected_spans
    redacted = [
        "[SECRET]",
        None,
        "",
        f"{long_prefix}[SECRET]",
        "x [SECRET] y",
        "x [SECRET] y",
    ]
    assert [
        text for _, text, _ in check_passthrough_and_collect(redact_secrets(docs_df))
    ] == redacted
    assert find_secrets(documents(spark, [])).isEmpty()


def test_sample_findings(spark, sample_folder):
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assign_pattern, 2, 8),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }

    def build_expected_row(doc_id, text):
        regex_spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in rules.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        counts = (sum(span[0] == kind for span in regex_spans) for kind in rules)
        all_spans = [
            *regex_spans,
            *reference_entropy_spans(text, {span[1:] for span in regex_spans}),
        ]
        return (
            doc_id,
            *counts,
            sha256(format_spans(regex_spans).encode()).hexdigest(),
            format_spans(all_spans),
        )

    def format_spans(spans):
        return ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        )

    expected = sort_rows(
        build_expected_row(*row)
        for row in read_sample_rows(sample_folder, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(secret_findings(spark, sample_folder)) == expected
