"""Tokenize text for word clouds, term counts and models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN_PATTERN = r"\P{IsWhite_Space}+"
_TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
_CLOUD_WORD_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{N}_']*"


def normalize_text(text: Column, link_word: str = "URL") -> Column:
    """Lowercase stored text and replace every occurrence of `link` with `link_word`, even inside a word."""
    return F.replace(F.lower(text), F.lit("link"), F.lit(link_word))


def pieces(text: Column) -> Column:
    """Split text into tokens on Unicode whitespace, keeping punctuation."""
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def terms(text: Column) -> Column:
    """Extract tokens of two or more letters, numbers or underscores, in any script."""
    return F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0)


def cloud_words(text: Column) -> Column:
    """Extract tokens of one or more letters, numbers or underscores, allowing apostrophes after the first character."""
    return F.regexp_extract_all(text, F.lit(_CLOUD_WORD_PATTERN), 0)


def strip_possessive(word: Column) -> Column:
    """Remove one trailing `'s` from a word."""
    return F.regexp_replace(word, r"'s\z", "")


def singular(word: Column) -> Column:
    """Remove a trailing `s` unless the word ends in `ss`."""
    return F.regexp_replace(word, r"(?<!s)s\z", "")


def is_number(word: Column) -> Column:
    """Check whether a word consists only of numeric characters, in any script."""
    return word.rlike(r"\A\p{N}+\z")
