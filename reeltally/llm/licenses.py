"""Detect each file's licence from its own notice, falling back to the licence file in the nearest enclosing directory.

Passages that mention licensing are scored against templates by cosine similarity over sparse TF-IDF vectors of
unigrams and bigrams. Passages are deduplicated across files before scoring. Inheritance joins each distinct
directory to its ancestors, so even a very large directory contributes only one row. Everything runs in the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from math import log
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.literals import array_literal
from reeltally.llm.expressions import index_range, let, matches, null_to_empty
from reeltally.llm.license_templates import (
    DISTINGUISHING_TERMS,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
)
from reeltally.llm.lookups import (
    join_lookup,
    key_from_names,
    materialize_lookup,
    alias_columns,
)
from reeltally.sources.scratch import materialize

MIN_COSINE = 0.6
UNRECOGNISED = "Unrecognised"

# Case-insensitive keywords that select candidate passages for scoring.
LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "rights",
    "permission",
    "distribut",
    "released",
    "public domain",
    "creative commons",
)

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)(un)?(licen[cs]e|copying)([-_][^/.]*(\.\d+)*)?(\.(txt|md|rst|lesser))?$"
)
_TERM_PATTERN = r"\p{L}[\p{L}\p{N}]*|\d+(?:\.\d+)?"
_COMMENT_BLOCK_PATTERN = r"(?m)(?:^[ \t]*(?:#|//|/?\*|--|;).*\R?)++"
_PARAGRAPH_END_PATTERN = r"\n[ \t\r#/*;-]*\n"
_SENTENCE_END_PATTERN = r"\n|(?<=\.)\s+"
_FIRST_TWO_LINES_PATTERN = r"\A\s*+(.*+\s*+.*+)"
_DISTINGUISHING_TERM_PATTERN = rf"\b(?:{'|'.join(DISTINGUISHING_TERMS)})\b"
# Treat version 2.0 as version 2.
_VERSION_PATTERN = r"(?<!\d)(?<!\d\.)\d(?:\.[1-9])?(?!\d)"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
    cues: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Return `license`, `cosine`, `origin` and `license_path` for each input row of `doc_id`, `path` and `text`.

    `templates` holds (licence, template text) pairs. Candidate passages are the sentences, paragraphs and comment
    blocks containing a keyword from `cues`, plus the title and full text of a licence file. Text is never truncated.
    Among passages that reach `min_cosine`, a title takes precedence because full licence texts also cite other
    licences; otherwise the highest dot product is chosen. Any licence grant takes precedence over "All rights
    reserved". Ties go to the licence name that sorts last.

    A passage never matches a licence that lacks one of its distinguishing terms, such as "non-commercial", or whose
    version is not among those it mentions. A passage similar only to such licences is "Unrecognised", as is a licence
    file with no match. That result is final and is inherited in place of any licence higher in the directory tree.

    `origin` is "own", "inherited" or "none". Null text is treated as empty. A file with a null path inherits nothing.
    Duplicate rows get identical results, and empty input gives empty output.
    """
    is_license_file = F.coalesce(
        F.col("path").rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )
    parsed_files = materialize(
        files.select(
            F.monotonically_increasing_id().alias("file"),
            "doc_id",
            "path",
            _extract_directory(F.col("path")).alias("directory"),
            is_license_file.alias("is_license_file"),
            F.when(is_license_file, _extract_title(null_to_empty("text"))).alias(
                "title"
            ),
            _extract_passages(null_to_empty("text"), is_license_file, cues).alias(
                "passages"
            ),
        )
    )
    passages = parsed_files.select("file", "title", F.explode("passages").alias("text"))
    passages = passages.selectExpr(
        "file", "text", "unhex(md5(text)) AS passage", "text <=> title AS is_title"
    )
    passage_matches = _match_templates(
        passages.select("passage", "text").dropDuplicates(["passage"]),
        templates,
        min_cosine,
    )
    notices = join_lookup(
        passages.drop("text"), passage_matches, key_from_names("passage"), "inner"
    )
    best_match = F.max(F.col("match").withField("is_title", F.col("is_title"))).alias(
        "match"
    )
    file_matches = materialize_lookup(
        notices.groupBy("file").agg(best_match), F.octet_length("match.license")
    )

    fallback_match = F.when(F.col("is_license_file"), _unrecognised_match())
    own_match = F.coalesce("match", fallback_match).withField("path", F.col("path"))
    classified_files = join_lookup(
        parsed_files.drop("title", "passages"), file_matches, key_from_names("file")
    ).withColumn("own", own_match)
    inherited = materialize_lookup(
        _resolve_inherited_licenses(classified_files),
        F.octet_length("directory") + F.octet_length("inherited.path"),
    )
    resolved_match = F.coalesce("own", "inherited")
    origin = (
        F.when(F.col("own").isNotNull(), "own")
        .when(F.col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    return join_lookup(classified_files, inherited, key_from_names("directory")).select(
        "doc_id",
        "path",
        resolved_match["license"].alias("license"),
        resolved_match["cosine"].alias("cosine"),
        origin.alias("origin"),
        resolved_match["path"].alias("license_path"),
    )


def _extract_directory(path: Column) -> Column:
    """Return the directory part of a path with a trailing slash, or an empty string for the root."""
    segments = F.filter(
        matches(path, "[^/]*/"), lambda segment: ~segment.isin("/", "./")
    )
    return F.array_join(segments, "")


def _extract_title(text: Column) -> Column:
    return F.regexp_extract(text, _FIRST_TWO_LINES_PATTERN, 1)


def _extract_passages(
    text: Column, is_license_file: Column, cues: Sequence[str]
) -> Column:
    def has_keyword(passage: Column) -> Column:
        return let(
            F.lower(passage),
            lambda lowered: reduce(
                or_, (lowered.contains(cue.lower()) for cue in cues)
            ),
        )

    candidates = F.concat(
        F.split(text, _SENTENCE_END_PATTERN),
        F.split(text, _PARAGRAPH_END_PATTERN),
        matches(text, _COMMENT_BLOCK_PATTERN),
    )
    notices = F.when(has_keyword(text), F.filter(candidates, has_keyword)).otherwise(
        F.array()
    )
    return F.array_distinct(
        F.when(
            is_license_file, F.concat(notices, F.array(_extract_title(text), text))
        ).otherwise(notices)
    )


def _term_frequencies(texts: DataFrame, *key: str) -> DataFrame:
    """Compute the sublinear term frequency `tf` of every unigram and bigram in each `text`."""

    def append_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            index_range(F.size(words) - 1),
            lambda i: F.concat_ws(" ", words[i], words[i + 1]),
        )
        return F.concat(words, bigrams)

    terms = texts.select(
        *key,
        F.explode(let(matches(F.lower("text"), _TERM_PATTERN), append_bigrams)).alias(
            "term"
        ),
    )
    return terms.groupBy(*key, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    """Return the best `match`, if any, for each `passage`. IDF is based on the number of licences using a term."""
    template_rows = (
        {"template": index, "license": name, "text": text}
        for index, (name, text) in enumerate(templates)
    )
    template_array = array_literal(
        template_rows, "struct<template: int, license: string, text: string>"
    )
    template_terms = _term_frequencies(
        passages.sparkSession.range(0, 1, 1, 1).select(F.inline(template_array)),
        "template",
        "license",
    )
    num_licenses = len({name for name, _ in templates})
    doc_frequency = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    template_terms = template_terms.withColumn(
        "idf", 1 + F.log((1 + num_licenses) / (1 + doc_frequency))
    )
    weight = F.col("tf") * F.coalesce("idf", F.lit(1 + log(1 + num_licenses)))
    template_terms = template_terms.withColumn(
        "unit_weight",
        weight / F.sqrt(F.sum(weight**2).over(Window.partitionBy("template"))),
    )
    postings = F.collect_list(F.struct("template", "license", "unit_weight")).alias(
        "postings"
    )
    vocabulary = materialize_lookup(
        template_terms.groupBy("term", "idf").agg(postings), 64 * F.size("postings")
    )

    passage_terms = join_lookup(
        _term_frequencies(passages, "passage"), vocabulary, key_from_names("term")
    ).withColumn("weight", weight)
    shared_term = F.when(F.col("idf").isNotNull(), F.struct("term", "weight"))
    norm = F.sqrt(F.sum(F.col("weight") ** 2))
    vectors = passage_terms.groupBy("passage").agg(
        norm.alias("norm"), F.collect_list(shared_term).alias("shared")
    )
    term_postings = join_lookup(
        vectors.select("passage", "norm", F.inline("shared")),
        vocabulary,
        key_from_names("term"),
    )
    dot_products = (
        term_postings.select("passage", "norm", "weight", F.inline("postings"))
        .groupBy("passage", "template", "license")
        .agg(
            F.sum(F.col("weight") * F.col("unit_weight")).alias("dot"),
            F.max("norm").alias("norm"),
        )
    )
    # Round away floating-point differences caused by summation order.
    match = _match_struct(
        F.round("dot", 9), F.col("license"), F.round(F.col("dot") / F.col("norm"), 9)
    )
    candidates = (
        dot_products.filter(match["cosine"] >= min_cosine / 2)
        .groupBy("passage")
        .agg(F.collect_list(match).alias("matches"))
    )
    strong_matches = F.filter(
        "matches", lambda candidate: candidate["cosine"] >= min_cosine
    )

    normalized_text = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " ")
    passage_features = F.struct(
        matches(normalized_text, _DISTINGUISHING_TERM_PATTERN).alias("terms"),
        matches(F.col("text"), _VERSION_PATTERN).alias("versions"),
    )
    consistent_matches = let(
        passage_features,
        lambda features: F.filter(
            strong_matches,
            lambda candidate: _is_consistent_with_license(
                features, candidate["license"], templates
            ),
        ),
    )
    # An out-of-vocabulary name is weighted so heavily that it can halve a notice's similarity to related templates.
    is_notice = (F.size(strong_matches) > 0) | (F.size(passage_features["terms"]) > 0)
    best_match = F.coalesce(
        F.array_max(consistent_matches), F.when(is_notice, _unrecognised_match())
    )
    return candidates.join(passages, "passage").select(
        "passage", best_match.alias("match")
    )


def _is_consistent_with_license(
    features: Column, license_name: Column, templates: Sequence[tuple[str, str]]
) -> Column:
    """Check that a licence uses all of a passage's `terms` and, if both have a version, is one of its `versions`."""
    terms_by_license: dict[str, list[str]] = {}
    for name, text in templates:
        terms_by_license[name] = sorted(
            {
                *terms_by_license.get(name, ()),
                *re.findall(
                    _DISTINGUISHING_TERM_PATTERN, re.sub(r"[\W_]+", " ", text.lower())
                ),
            }
        )
    unmatched_terms = F.array_except(
        features["terms"],
        array_literal([terms_by_license], "map<string, array<string>>")[0][
            license_name
        ],
    )
    version = F.regexp_extract(
        F.regexp_extract(license_name, r"-(\d\.\d)\z", 1), _VERSION_PATTERN, 0
    )
    version_matches = (
        (version == "")
        | (F.size(features["versions"]) == 0)
        | F.array_contains(features["versions"], version)
    )
    return (F.size(unmatched_terms) == 0) & version_matches


def _match_struct(score: Column, license_name: Column, cosine: Column) -> Column:
    """Build a match struct with its fields ordered by ranking priority."""
    is_grant = ~license_name.isin(ALL_RIGHTS_RESERVED, UNRECOGNISED)
    fields = {
        "grants": is_grant,
        "is_title": F.lit(False),
        "evidence": score,
        "license": license_name,
        "cosine": cosine,
    }
    return F.struct(*alias_columns(fields))


def _unrecognised_match() -> Column:
    return _match_struct(F.lit(0.0), F.lit(UNRECOGNISED), F.lit(None).cast("double"))


def _resolve_inherited_licenses(classified_files: DataFrame) -> DataFrame:
    """Return the nearest licence file's match as `inherited` for each `directory` with such a file in or above it."""
    directory_licenses = (
        classified_files.filter("is_license_file")
        .groupBy("directory")
        .agg(F.max("own").alias("declared"))
    )

    def build_ancestor_paths(segments: Column) -> Column:
        return F.transform(
            index_range(F.size(segments) + 1),
            lambda depth: F.array_join(F.slice(segments, 1, depth), ""),
        )

    directories = (
        classified_files.filter(F.col("directory").isNotNull())
        .select("directory")
        .distinct()
    )
    ancestors = directories.withColumn(
        "ancestor",
        F.explode(let(matches(F.col("directory"), "[^/]*/"), build_ancestor_paths)),
    )
    ancestor_licenses = join_lookup(
        ancestors, directory_licenses, {"directory": F.col("ancestor")}, "inner"
    )
    return ancestor_licenses.groupBy("directory").agg(
        F.max_by("declared", F.length("ancestor")).alias("inherited")
    )
