"""Detect credentials in text, using regexes for known formats and entropy for unknown ones.

A candidate is a long run of characters from one character class. Shannon entropy is computed over a sliding window
and updated incrementally from the counts of the incoming and outgoing characters. The scan needs no shuffle and
runs in time linear in the text length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.workers import map_rows

Span = tuple[str, int, int]

# Number of characters before a candidate that are checked against the context allowlist.
_CONTEXT_CHARS = 40


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose matches are secrets if capture `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """A rule that flags runs of `characters` in which any `window` has at least `min_bits` of entropy per character.

    A `fallback` class skips candidates inside runs that an earlier class has already reported or allowlisted.
    """

    kind: str
    characters: str
    window: int
    min_bits: float
    fallback: bool = False


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

# A random 24-character window has about 3.5 bits per character in hex and 4.25 in base64. Shorter windows and
# smaller alphabets have lower entropy, so each has its own threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=24, min_bits=3.0),
    CharacterClass("entropy_base64", r"A-Za-z0-9+/_\-", window=24, min_bits=4.0),
    CharacterClass(
        "entropy_base64", r"A-Za-z0-9+/_\-", window=20, min_bits=3.7, fallback=True
    ),
    CharacterClass("entropy_base32", "A-Z2-7", window=20, min_bits=3.25, fallback=True),
    CharacterClass("entropy_base36", "a-z0-9", window=20, min_bits=3.3, fallback=True),
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=20, min_bits=2.8, fallback=True),
)

# High-entropy false positives: UUIDs, placeholders, alphabets, and identifiers or paths made of words.
ALLOWED_VALUES = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"(?i)example|placeholder|abcdefghij|0123456789",
    r"^(?!.*[A-Z]{3})[A-Za-z/_-]+$",
    r"^[A-Z]+(_[A-Z]+)+$",
)

# Prefixes that indicate a checksum or embedded data.
ALLOWED_CONTEXTS = (
    r"(?i)\b(commit|checksum|md5|sha-?\d+|integrity)\W{1,4}$",
    r";base64,$",
)

# Identifiers and paths are split into segments, and segments into subwords at digits and case changes.
_SEGMENT_PATTERN = re.compile("[A-Za-z0-9+]+")
_SUBWORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+|\+")
_VERSION_MARKER_PATTERN = re.compile(r"(?<=[a-z])V(?=\d$)")
# Segments such as 2024, v2, utf8 or html, and subwords that are pronounceable or too short to classify.
_PLAIN_SEGMENT_PATTERN = re.compile(r"\d{1,10}|([A-Z]?[a-z]{1,5}|[A-Z]{1,5})\d{0,4}")
_PRONOUNCEABLE_PATTERN = re.compile(
    r"(?i)as|at|by|id|if|in|is|of|on|or|to|(?=...)(?!.*q(?!u))[^aeiouy]{0,3}([aeiouy]{1,3}[^aeiouy]{1,4})*[aeiouy]{0,3}"
)


@dataclass(frozen=True)
class SecretRules:
    """Secret detection rules. Allowlists suppress entropy-based findings only, never pattern matches."""

    shapes: tuple[SecretPattern, ...] = SECRET_PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allowed_values: tuple[str, ...] = ALLOWED_VALUES
    allowed_contexts: tuple[str, ...] = ALLOWED_CONTEXTS
    allow_names: bool = True

    def spans(self, text: str) -> list[Span]:
        """Return findings sorted by start offset, then rule order, skipping entropy findings that duplicate a span."""
        findings = list(self._shaped(text))
        seen = {(start, end) for _, start, end in findings}
        for kind, start, end in self._random(text):
            if (start, end) not in seen:
                seen.add((start, end))
                findings.append((kind, start, end))
        return sorted(findings, key=lambda span: span[1])

    def _shaped(self, text: str) -> Iterator[Span]:
        for rule in self.shapes:
            for match in re.finditer(rule.pattern, text):
                if len(match[rule.group]) >= rule.min_length:
                    yield rule.kind, *match.span()

    def _random(self, text: str) -> Iterator[Span]:
        classified = bytearray(len(text))
        for char_class in self.classes:
            for match in re.finditer(
                f"[{char_class.characters}]{{{char_class.window},}}", text
            ):
                start, end = match.span()
                if char_class.fallback and all(classified[start:end]):
                    continue
                if any(
                    entropy >= char_class.min_bits
                    for entropy in window_entropies(match[0], char_class.window)
                ):
                    classified[start:end] = b"\1" * (end - start)
                    if not self.allows(
                        match[0], text[max(start - _CONTEXT_CHARS, 0) : start]
                    ):
                        yield char_class.kind, start, end

    def allows(self, value: str, preceding_text: str = "") -> bool:
        """Return whether a high-entropy candidate is allowlisted by its value or the text preceding it."""
        if self.allow_names and is_made_of_words(value):
            return True
        return any(re.search(pattern, value) for pattern in self.allowed_values) or any(
            re.search(pattern, preceding_text) for pattern in self.allowed_contexts
        )


def find_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Return `doc_id` and the detected `spans` (`kind`, `start`, `end`) for each row of `docs`.

    Offsets are zero-based code point indices, and `end` is exclusive. A pattern's span covers its full match, and
    spans of different kinds may overlap. Null and empty texts have no spans, long texts are not truncated, duplicate
    rows get identical spans, and empty input produces empty output.
    """
    schema = "spans array<struct<kind: string, start: bigint, end: bigint>>"
    return map_rows(
        docs.select("doc_id", "text"),
        lambda text: (rules.spans(text or ""),),
        ["text"],
        schema,
    )


def redact_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in `text` with `mask`, merging overlapping spans. All rows are kept and nulls stay null."""

    def redact(text: str | None) -> tuple[str | None]:
        chunks, cursor = [], 0
        for _, start, end in rules.spans(text or ""):
            if start >= cursor:
                chunks += text[cursor:start], mask
            cursor = max(cursor, end)
        return ("".join(chunks) + text[cursor:] if chunks else text,)

    rows = docs.select(F.struct("*").withField("text", F.lit("")).alias("row"), "text")
    redacted = map_rows(rows, redact, ["text"], "text string")
    return redacted.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def is_made_of_words(value: str) -> bool:
    """Return whether `value` resembles an identifier or path: words, short numbers and few other characters per segment."""

    def score_randomness(segment: str) -> int:
        if _PLAIN_SEGMENT_PATTERN.fullmatch(segment):
            return 0
        # Random strings often alternate between letters and digits, so even short numbers add to the score.
        subwords = _SUBWORD_PATTERN.findall(_VERSION_MARKER_PATTERN.sub("", segment))
        non_words = (
            subword
            for subword in subwords
            if not (subword.isalpha() and _PRONOUNCEABLE_PATTERN.fullmatch(subword))
        )
        return sum(max(len(subword), 2) for subword in non_words)

    scores = list(map(score_randomness, _SEGMENT_PATTERN.findall(value)))
    return max(scores, default=0) <= 8 and 6 * sum(scores) <= len(value) + 4 * (
        len(scores) - 1
    )


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the entropy, in bits per character, of each sliding window over `text`, in O(1) time per step."""
    terms = _entropy_terms(window_size)
    counts, total = Counter(), 0.0
    for position, incoming in enumerate(text):
        if position >= window_size:
            outgoing = text[position - window_size]
            counts[outgoing] -= 1
            total -= terms[counts[outgoing] + 1] - terms[counts[outgoing]]
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        if position >= window_size - 1:
            yield log2(window_size) - total / window_size


@cache
def _entropy_terms(window: int) -> list[float]:
    return [0.0, *(count * log2(count) for count in range(1, window + 1))]
