"""Exact and near-duplicate line removal across a corpus.

Each line is normalised to its lower-case words. Two lines match if their SimHash fingerprints share a block and their
normalised texts meet an edit similarity threshold. Only the first occurrence in each connected component is kept.
Everything runs in the JVM, and text is shuffled only for lines that share a block.

Exact duplicates are collapsed before candidate pairs are generated. Each line is then verified against one likely
match, and lines left unmatched are verified against their neighbours in length. A large cluster of near duplicates,
including truncated ones, is therefore connected in a roughly linear number of comparisons. After that, lines in a block
are compared only if they are still in different components and have compatible lengths. Ruling out false positives
requires pairwise comparison, so large blocks are salted across tasks and their lines are compared inside the join:
these pairs are never materialized or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.llm.components import merge_connected_components
from reeltally.llm.edit_similarity import meets_edit_similarity
from reeltally.llm.expressions import index_range, let, matches
from reeltally.llm.lookups import (
    join_lookup,
    broadcast_if_small,
    key_from_names,
    document_key,
    salted_join,
    materialize_lookup,
    alias_columns,
)
from reeltally.llm.simhash import packed_blocks, seats, unpack_blocks
from reeltally.llm.workers import spread
from reeltally.operators.bloom import apply_bloom_filter
from reeltally.operators.reshape import with_columns_evaluated_once
from reeltally.sources.scratch import materialize_with_cleanup, materialize

MIN_SIMILARITY_PERCENT = 80

# Lines with at least ENOUGH_WORDS distinct words of TELLING_BYTES or more bytes use those words as SimHash features.
TELLING_BYTES, ENOUGH_WORDS, WORD_BLOCKS = 6, 8, 8
# Lines with at most FEW_WORDS such words use byte n-grams of length GRAM_BYTES. Lines in between get blocks from both.
GRAM_BYTES, FEW_WORDS, GRAM_BLOCKS = 6, 12, 12

# Approximate number of lines per salt bucket of a large block, which also bounds the components per bucket.
_GROUPS_PER_SLICE = 128
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Match a run of words separated by single spaces at once. The possessive quantifier avoids a regex stack overflow.
_PHRASE_PATTERN = f"{_WORD_PATTERN}(?: {_WORD_PATTERN})*+"


def drop_repeated_lines(
    docs: DataFrame, min_percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Remove duplicate lines from `text` in every row of `docs`, and add their zero-based indices as `removed_lines`.

    Lines are split on line feeds. Edit similarity is one minus the Levenshtein distance divided by the longer length,
    and the `min_percent` threshold is inclusive. Exact duplicates are identified by a 64-bit hash of the normalised
    line. The first occurrence is kept, ordered by `doc_id` (nulls first) and then by line number.

    Exact duplicates are always found, and every pair that shares a block is verified. The probability that a near
    duplicate shares a block decreases as its edits affect more words.

    Lines without a letter or digit are always kept. Null text stays null, and a document that loses every line is kept
    with empty text. Texts and lines are never truncated for comparison. Duplicate rows are treated as one document and
    get the same result, other columns pass through, and empty input gives empty output.
    """
    if not 0 <= min_percent <= 100:
        raise ValueError("min_percent must be from 0 to 100")
    removals = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_lines_to_remove(docs, min_percent)
    )
    return _remove_lines(docs, broadcast_if_small(removals, 4 * F.size("removed")))


def _find_lines_to_remove(docs: DataFrame, min_percent: int) -> DataFrame:
    """Return the key of each document with lines to remove, and their line numbers as `removed`."""
    key = document_key()
    keyed_docs = docs.select(*alias_columns(key), "text")
    if not docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        keyed_docs = keyed_docs.dropDuplicates(list(key))
    fingerprints = materialize(_fingerprint_lines(keyed_docs))
    shared_blocks = materialize(
        _find_shared_blocks(unpack_blocks(fingerprints).select("block", "line"))
    )
    occurrences = materialize(
        _find_candidate_duplicates(
            fingerprints.filter(F.isnotnull("line_nr")).drop("pack"), shared_blocks
        )
    )
    location = F.struct(*key, "line_nr")
    lines = materialize(
        occurrences.groupBy("line").agg(
            F.min(location).alias("first"), F.count("*").alias("occurrences")
        )
    )
    labels = _label_similar_lines(keyed_docs, lines, shared_blocks, min_percent)

    labelled = join_lookup(lines, labels, key_from_names("line")).filter(
        "occurrences > 1 OR label IS NOT NULL"
    )
    labelled = labelled.select(
        "line", "first", F.coalesce("label", "line").alias("label")
    )
    first_occurrences = join_lookup(
        labelled,
        labelled.groupBy("label").agg(F.min("first").alias("keeper")),
        key_from_names("label"),
    )
    duplicates = join_lookup(
        occurrences,
        materialize_lookup(first_occurrences.select("line", "keeper")),
        key_from_names("line"),
        "inner",
    )
    line_numbers = F.sort_array(F.collect_set("line_nr")).alias("removed")
    return (
        duplicates.filter(location != F.col("keeper")).groupBy(*key).agg(line_numbers)
    )


def _normalise_line(line: Column) -> Column:
    """Lower-case a line and join its words with single spaces."""
    return F.concat_ws(" ", matches(F.lower(line), _PHRASE_PATTERN))


def _fingerprint_lines(keyed_docs: DataFrame) -> DataFrame:
    """Return one row per `pack` of SimHash blocks for each line with words, with the line's hash as `line`.

    Expects deduplicated documents. Only the first row of each occurrence carries the document key and `line_nr`.
    """
    words = F.col("words")
    word_hashes = F.col("telling")
    location_cols = [*document_key(), "line_nr"]
    # Evaluate the hash in its own generator; otherwise Spark rehashes the whole text for every line.
    hashed_docs = with_columns_evaluated_once(keyed_docs, text_hash=F.col("text_hash"))
    lines = hashed_docs.select(
        *document_key(), F.posexplode(F.split("text", "\n")).alias("line_nr", "words")
    )
    normalised_lines = with_columns_evaluated_once(
        lines, words=_normalise_line(words)
    ).filter(words != "")
    hashed_lines = normalised_lines.withColumns(
        {"line": F.xxhash64(words), "telling": _long_word_hashes(words)}
    )
    hashed_lines = hashed_lines.withColumn(
        "grams", F.when(F.size(word_hashes) <= FEW_WORDS, _ngram_hashes(words))
    )

    has_enough_words = F.size(word_hashes) >= ENOUGH_WORDS
    feature_specs = (
        (F.when(has_enough_words, word_hashes), seats(WORD_BLOCKS), has_enough_words),
        (F.col("grams"), seats(GRAM_BLOCKS), ~has_enough_words),
    )
    feature_cols = F.inline(
        F.array(
            *(
                F.struct(*alias_columns(dict(zip(("hashes", "seats", "leads"), spec))))
                for spec in feature_specs
            )
        )
    )
    features = hashed_lines.select(*location_cols, "line", feature_cols).filter(
        F.isnotnull("hashes")
    )
    first_row_cols = {
        name: F.when(F.col("leads") & (F.col("pack_nr") == 0), F.col(name))
        for name in location_cols
    }
    return packed_blocks(features).select(
        "pack", "line", *alias_columns(first_row_cols)
    )


def _long_word_hashes(words: Column) -> Column:
    long_words = F.filter(
        F.split(words, " "), lambda word: F.octet_length(word) >= TELLING_BYTES
    )
    return F.array_distinct(F.transform(long_words, lambda word: F.xxhash64(word)))


def _ngram_hashes(words: Column) -> Column:
    padded = F.concat(F.lit(" "), words, F.lit(" ")).cast("binary")
    # substring treats positions 0 and 1 as the first byte, so there is one more position than there are n-grams.
    repeated_text = F.array_repeat(
        padded, F.greatest(F.octet_length(padded) - (GRAM_BYTES - 2), F.lit(1))
    )
    return F.array_distinct(
        F.transform(
            repeated_text,
            lambda text, pos: F.xxhash64(F.substring(text, pos, GRAM_BYTES)),
        )
    )


def _find_shared_blocks(line_blocks: DataFrame) -> DataFrame:
    """Return the row `count` per `block` and `line`, for blocks shared by more than one distinct line."""
    block_flags = line_blocks.groupBy("block").agg(
        (F.min("line") != F.max("line")).alias("is_shared")
    )
    shared_blocks = materialize(block_flags.filter("is_shared").select("block"))
    candidate_counts = (
        apply_bloom_filter(line_blocks, shared_blocks, ["block"], shared_blocks.count())
        .groupBy("block", "line")
        .count()
    )
    return candidate_counts.join(shared_blocks, "block", "left_semi")


def _find_candidate_duplicates(
    occurrences: DataFrame, shared_blocks: DataFrame
) -> DataFrame:
    """Return all occurrences of lines that repeat or share a block, plus a few Bloom filter false positives."""
    repeated = occurrences.groupBy("line").count().filter("count > 1")
    candidates = materialize(
        repeated.select("line").union(shared_blocks.select("line")).distinct()
    )
    return apply_bloom_filter(occurrences, candidates, ["line"], candidates.count())


def _label_similar_lines(
    keyed_docs: DataFrame, lines: DataFrame, shared_blocks: DataFrame, min_percent: int
) -> DataFrame:
    """Assign a connected component `label` to each `line` that shares a block."""
    # The most frequent line in a block tends to be the original that the others are variants of.
    # A single numeric rank, with the hash as a fractional tie-breaker, avoids a sort-based aggregation.
    rank = F.col("count") + F.col("line") / 2.0**64
    representatives = shared_blocks.groupBy("block").agg(
        F.max_by("line", rank).alias("leader"), F.max(rank).alias("rank")
    )
    candidates = join_lookup(shared_blocks, representatives, key_from_names("block"))
    best_candidates = materialize(
        candidates.groupBy("line").agg(F.max_by("leader", "rank").alias("partner"))
    )
    texts = materialize(
        _load_normalised_texts(
            keyed_docs, lines.join(best_candidates, "line", "left_semi")
        )
    )

    likely_pairs = best_candidates.filter("line != partner").toDF("a", "b")
    matched_pairs = materialize_lookup(
        _similar(_join_pair_texts(likely_pairs, texts), min_percent).toDF("line", "to")
    )

    def label_by_match(df: DataFrame, line: str) -> DataFrame:
        return join_lookup(df, matched_pairs, {"line": F.col(line)}).select(
            line, F.coalesce("to", line).alias("label")
        )

    # Each line is labelled with its match, so edges are only needed for targets that matched another line themselves.
    label_edges = label_by_match(
        matched_pairs.select(F.col("to").alias("a")).distinct(), "a"
    ).toDF("a", "b")
    labels = materialize_lookup(
        merge_connected_components(
            label_by_match(best_candidates, "line"), "label", label_edges
        )
    )

    lengths = broadcast_if_small(texts.select("line", "length"))
    members = _filter_multi_label_blocks(
        join_lookup(
            shared_blocks.select("block", "line"), labels, key_from_names("line")
        )
    )
    members = materialize(join_lookup(members, lengths, key_from_names("line")))
    compared_pairs = likely_pairs.select(*_canonical_pair())
    adjacent_pairs = materialize(
        _pair_by_adjacent_length(members, min_percent).join(
            compared_pairs, compared_pairs.columns, "left_anti"
        )
    )
    labels = _merge_labels(
        labels, _similar(_join_pair_texts(adjacent_pairs, texts), min_percent)
    )

    members = materialize(
        _filter_multi_label_blocks(join_lookup(members, labels, key_from_names("line")))
    )
    if members.isEmpty():
        return labels
    pairs = _find_remaining_candidate_pairs(
        members, texts, likely_pairs.union(adjacent_pairs.select("a", "b")), min_percent
    )
    return _merge_labels(labels, _similar(pairs, min_percent))


def _merge_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    return materialize_lookup(
        merge_connected_components(
            labels, "label", edges.select("label_a", "label_b").toDF("a", "b")
        )
    )


def _filter_multi_label_blocks(members: DataFrame) -> DataFrame:
    """Keep the members of blocks that still contain more than one `label`."""
    multi_label_blocks = (
        members.groupBy("block")
        .agg((F.min("label") != F.max("label")).alias("is_mixed"))
        .filter("is_mixed")
    )
    return join_lookup(
        members, multi_label_blocks, key_from_names("block"), "left_semi"
    )


def _pair_by_adjacent_length(members: DataFrame, min_percent: int) -> DataFrame:
    """Within each block, pair one line per component and length with a line of that length and one of the next.

    Each window partition holds one row per length, regardless of how many lines the block has.
    """
    representatives = (
        members.groupBy("block", "length", "label")
        .agg(F.min("line").alias("line"))
        .withColumn("low", _member_struct())
    )
    neighbours = representatives.groupBy("block", "length").agg(
        F.min("low").alias("same")
    )
    neighbours = neighbours.withColumn(
        "next", F.lead("same").over(Window.partitionBy("block").orderBy("length"))
    )
    candidates = join_lookup(
        representatives, neighbours, key_from_names("block", "length")
    ).withColumn("high", F.explode(F.array("same", "next")))
    length = F.col("high.length")
    compatible = candidates.filter("low.label != high.label").filter(
        _is_length_compatible("low.length", length, length, min_percent)
    )
    pairs = compatible.select("low.line", "high.line", "low.label", "high.label").toDF(
        "a", "b", "label_a", "label_b"
    )
    return pairs.select("*", *_canonical_pair()).dropDuplicates(["lesser", "greater"])


def _find_remaining_candidate_pairs(
    members: DataFrame, texts: DataFrame, compared_pairs: DataFrame, min_percent: int
) -> DataFrame:
    """Return the labels and texts of each distinct line pair that shares a block and could still merge two components.

    The result comes directly from a join, so later filters are pushed into the join condition. Assumes that each line
    appears as `a` in only a few of `compared_pairs`.
    """
    component_stats = members.groupBy("block", "label").agg(
        F.struct(F.count("*"), "label", *_length_bounds()).alias("group")
    )
    block_stats = component_stats.groupBy("block").agg(
        F.max("group").alias("largest"), F.count("*").alias("groups")
    )
    # Every such pair has a line outside the block's largest component, so only those lines need to probe the block.
    candidates = join_lookup(members, block_stats, key_from_names("block")).withColumn(
        "searches", F.col("label") != F.col("largest.label")
    )
    can_match_largest = _is_length_compatible(
        "length", F.col("largest.shortest"), F.col("largest.longest"), min_percent
    )
    candidates = candidates.filter(can_match_largest | (F.col("groups") > 2)).drop(
        "largest", "groups"
    )
    probe_length_bounds = (
        candidates.filter("searches").groupBy("block").agg(*_length_bounds())
    )
    can_match_probe = _is_length_compatible(
        "length", F.col("shortest"), F.col("longest"), min_percent
    )
    candidates = join_lookup(
        candidates, probe_length_bounds, key_from_names("block"), "inner"
    ).filter(can_match_probe)

    lines = candidates.groupBy("line", "label").agg(
        F.collect_list(F.struct("block", "searches")).alias("places")
    )
    lines = join_lookup(
        lines,
        compared_pairs.groupBy("a").agg(F.collect_list("b").alias("tried")),
        {"a": F.col("line")},
    )
    lines = materialize_lookup(
        lines.withColumn("tried", F.coalesce("tried", F.array())), 64 * F.size("places")
    )
    lines = materialize(join_lookup(texts, lines, key_from_names("line"), "inner"))
    entries = lines.select(
        "*", F.col("places.block").alias("blocks"), F.inline("places")
    ).drop("places")
    non_key_cols = [name for name in entries.columns if name != "block"]
    probes, postings = (
        entries.withColumnsRenamed({name: f"{name}_{side}" for name in non_key_cols})
        for side in "ab"
    )
    return (
        salted_join(
            postings,
            probes.filter("searches_a"),
            "block",
            F.col("line_b"),
            _GROUPS_PER_SLICE,
        )
        .filter("label_a < label_b OR NOT searches_b")
        .filter(
            _is_length_compatible(
                "length_a", F.col("length_b"), F.col("length_b"), min_percent
            )
        )
        .filter(
            "NOT array_contains(tried_a, line_b) AND NOT array_contains(tried_b, line_a)"
        )
        .filter("block = array_min(array_intersect(blocks_a, blocks_b))")
        .select("label_a", "label_b", "words_a", "words_b")
    )


def _member_struct() -> Column:
    return F.struct("label", "line", "length")


def _length_bounds() -> tuple[Column, Column]:
    return F.min("length").alias("shortest"), F.max("length").alias("longest")


def _canonical_pair() -> tuple[Column, Column]:
    return F.least("a", "b").alias("lesser"), F.greatest("a", "b").alias("greater")


def _is_length_compatible(
    length_col: str, min_length: Column, max_length: Column, min_percent: int
) -> Column:
    """Check whether a line of length `length_col` could match one with a length from `min_length` to `max_length`."""
    return _is_long_enough(
        F.col(length_col), min_length, min_percent
    ) & _is_long_enough(max_length, F.col(length_col), min_percent)


def _is_long_enough(length: Column, other_length: Column, min_percent: int) -> Column:
    """Check that `length` is at least `min_percent` of `other_length`, since each missing code point costs one edit."""
    return 100 * length >= min_percent * other_length


def _load_normalised_texts(keyed_docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Reload each of `lines` from its first occurrence, returning its normalised text as `words` and its `length`."""
    key = document_key()
    lines_by_doc = (
        lines.select("first.*", "line")
        .groupBy(*key)
        .agg(F.collect_list(F.struct("line_nr", "line")).alias("own"))
    )
    matched_docs = join_lookup(
        keyed_docs,
        materialize_lookup(lines_by_doc, 32 * F.size("own")),
        key_from_names(*key),
        "inner",
    )

    def extract_lines(raw_lines: Column) -> Column:
        return F.transform(
            "own",
            lambda line_ref: F.struct(line_ref["line"], raw_lines[line_ref["line_nr"]]),
        )

    texts = matched_docs.select(
        F.inline(let(F.split("text", "\n"), extract_lines)).alias("line", "words")
    )
    texts = with_columns_evaluated_once(texts, words=_normalise_line(F.col("words")))
    return texts.withColumn("length", F.length("words").cast("bigint"))


def _join_pair_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the texts of lines `a` and `b` to each pair as `words_a` and `words_b`."""
    for side in ("a", "b"):
        words = texts.select("line", F.col("words").alias(f"words_{side}"))
        pairs = join_lookup(pairs, words, {"line": F.col(side)}, "inner")
    # Repartition to avoid skew: copies of a long line are co-located, so one task would get all their expensive pairs.
    # The generator stops Spark from pushing filters on the texts below this shuffle.
    return with_columns_evaluated_once(
        spread(pairs, "a", "b"), words_a=F.col("words_a")
    )


def _similar(pairs: DataFrame, min_percent: int) -> DataFrame:
    """Keep the pairs whose `words_a` and `words_b` meet the edit similarity threshold, and drop those two columns."""
    return pairs.filter(
        meets_edit_similarity(F.col("words_a"), F.col("words_b"), min_percent)
    ).drop("words_a", "words_b")


def _remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    joined = join_lookup(
        docs.select(F.struct("*").alias("row"), *alias_columns(document_key())),
        removals,
        key_from_names(*document_key()),
    )

    def join_remaining_lines(lines: Column) -> Column:
        return F.array_join(
            F.transform(
                F.array_except(index_range(F.size(lines)), "removed"),
                lambda i: lines[i],
            ),
            "\n",
        )

    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
        let(F.split("row.text", "\n"), join_remaining_lines)
    )
    row = (
        F.col("row")
        .withField("text", text)
        .withField("removed_lines", F.coalesce("removed", F.array()))
    )
    return joined.select(row.alias("row")).select("row.*")
