"""Clean titles and descriptions for storage. No step increases the text length."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points treated as emoji: the zero-width joiner, three technical symbols and everything from U+24C2 up.
EMOJI_PATTERN = r"[\x{200D}\x{231A}\x{23CF}\x{23E9}\x{24C2}-\x{10FFFF}]+"

# Link prefixes in masking order, and the placeholder that replaces each link.
LINK_PREFIXES = ("http", "www")
LINK_MASK = "LINK"

# Vowels with an acute accent, and their unaccented equivalents.
ACCENTED_VOWELS = "áéíóúÁÉÍÓÚ"
PLAIN_VOWELS = "aeiouAEIOU"


def strip_emoji(text: Column) -> Column:
    """Remove emoji. The code point range is broad and also removes Chinese, Japanese and Korean text."""
    return F.regexp_replace(text, EMOJI_PATTERN, "")


def mask_links(text: Column) -> Column:
    """Mask each link up to the next Unicode whitespace. Prefixes must be lowercase and can match inside a word."""
    for prefix in LINK_PREFIXES:
        text = F.regexp_replace(text, prefix + r"\P{IsWhite_Space}+", LINK_MASK)
    return text


def flatten_lines(text: Column) -> Column:
    """Replace line feeds with spaces. Tabs and carriage returns are preserved."""
    return F.replace(text, F.lit("\n"), F.lit(" "))


def fold_accents(text: Column) -> Column:
    """Strip acute accents from vowels. Other diacritics, as in `ñ` and `ü`, are preserved."""
    return F.translate(text, ACCENTED_VOWELS, PLAIN_VOWELS)


def clean_text(text: Column) -> Column:
    """Clean a title or description for storage in the warehouse. Nulls are preserved."""
    return fold_accents(flatten_lines(mask_links(strip_emoji(text))))


def clean_length(text: Column) -> Column:
    """Return the length of `clean_text(text)` in code points, skipping the steps that do not affect length."""
    return F.length(mask_links(strip_emoji(text)))
