"""Text preprocessing shared by all word counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.text import LINK_MASK
from reeltally.functions.words import is_number

TEXT_FIELDS = ["title", "descr"]


def unpivot_text_fields(videos_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot to two rows per video, with `id_cols`, `field` (`title` or `descr`) and `text`."""
    return videos_df.unpivot(list(id_cols), TEXT_FIELDS, "field", "text")


def remove_stop_words(
    df: DataFrame, column: str, stop_words_df: DataFrame, lang: str | None = None
) -> DataFrame:
    """Drop rows whose `column` is a stop word in `lang`, or in any language if `lang` is None."""
    excluded_words_df = (
        stop_words_df if lang is None else stop_words_df.filter(F.col("lang") == lang)
    )
    return df.join(
        excluded_words_df.select(F.col("word").alias(column)), column, "left_anti"
    ).select(*df.columns)


def filter_subject_terms(df: DataFrame, stop_words_df: DataFrame) -> DataFrame:
    """Keep rows whose lowercase `term` is a candidate subject: not a stop word, number or masked link."""
    term = F.col("term")
    return remove_stop_words(df, "term", stop_words_df).filter(
        (term != LINK_MASK.lower()) & ~is_number(term)
    )
