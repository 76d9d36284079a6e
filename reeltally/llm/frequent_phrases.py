"""Compute exact counts of frequent phrases per language using the SON algorithm.

Each language's documents are hash-partitioned into a few shards. A globally frequent phrase must reach a proportional
share of the minimum count in at least one shard. The first pass therefore mines each shard at this lower support
threshold, and the second counts the union of the candidates across all shards (Savasere, Omiecinski and Navathe,
"An efficient algorithm for mining association rules in large databases", 1995).

The shard count does not scale with the corpus, because more shards would lower the support until it pruned nothing.
Instead, each shard is subpartitioned into stripes by the first two words of a phrase, and the stripe count scales so
that each stripe fits in a task. Both passes reuse the same shuffle. A stripe skewed by a very common bigram is never
grouped into one task: each batch of its windows is treated as a separate shard with support 1, and the partial counts
are summed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.llm.expressions import null_to_empty
from reeltally.llm.lookups import join_lookup, key_from_names, materialize_lookup
from reeltally.llm.phrase_windows import TokenizedTexts, count_phrases, frequent_phrases
from reeltally.llm.workers import map_batches
from reeltally.sources.scratch import materialize

UNKNOWN_LANGUAGE = "und"
NUM_SHARDS = 3
# Approximate bytes of input text per stripe within a shard.
STRIPE_BYTES = 4 << 20

_BATCH_BYTES = 4 << 20
_CELL_KEYS = ["lang", "stripe", "shard"]
_COUNTS_SCHEMA = "lang string, phrase string, count bigint"


def phrase_counts(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    shards: int = NUM_SHARDS,
    stripe_bytes: int = STRIPE_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return DataFrames of frequent phrase counts and total word counts (`n`) per `lang`.

    Includes phrases of 1 to `max_words` words with a `count` of at least `min_count`. `shards` and `stripe_bytes`
    only control partitioning and do not affect the result.
    """
    if min(min_count, shards, stripe_bytes, max_words - 1) < 1:
        raise ValueError(
            "max_words must be at least 2, and min_count, shards and stripe_bytes positive"
        )
    sharded_df = _assign_shards(docs, min_count, shards, stripe_bytes)
    partial_stats_df = map_batches(
        sharded_df,
        _count_words_and_windows,
        "lang string, word string, stripe bigint, shard bigint, count bigint",
    )
    stats_df = materialize(
        partial_stats_df.groupBy("word", *_CELL_KEYS).agg(F.sum("count").alias("count"))
    )
    word_counts_df = stats_df.filter("word IS NOT NULL").select(
        "lang", F.col("word").alias("phrase"), "count"
    )
    # Typical text produces about one window per eight bytes.
    skewed_stripes_df = stats_df.filter(
        F.isnull("word") & (F.col("count") > stripe_bytes // 2)
    ).select("lang", "stripe")
    skewed_stripes_df = materialize_lookup(
        skewed_stripes_df.distinct(), F.octet_length("lang")
    )

    windows_schema = (
        "lang string, stripe bigint, shard bigint, support bigint, windows binary"
    )
    windows_df = map_batches(
        sharded_df, partial(_pack_windows, max_words), windows_schema
    )
    counts_df = _mine_and_count(
        join_lookup(
            windows_df, skewed_stripes_df, key_from_names("lang", "stripe"), "left_anti"
        ),
        shards,
        max_words,
    )
    if not skewed_stripes_df.isEmpty():
        skewed_windows_df = join_lookup(
            windows_df, skewed_stripes_df, key_from_names("lang", "stripe"), "left_semi"
        )
        counts_df = counts_df.union(
            map_batches(
                skewed_windows_df,
                partial(_count_all_phrases, max_words),
                _COUNTS_SCHEMA,
            )
        )
    phrase_counts_df = counts_df.groupBy("lang", "phrase").agg(
        F.sum("count").alias("count")
    )
    totals_df = word_counts_df.groupBy("lang").agg(F.sum("count").alias("n"))
    return (
        materialize(
            phrase_counts_df.union(word_counts_df).filter(F.col("count") >= min_count)
        ),
        totals_df,
    )


def _assign_shards(
    docs: DataFrame, min_count: int, shards: int, stripe_bytes: int
) -> DataFrame:
    """Return each text as binary with its `lang`, `shard`, local `support` and per-language stripe count (`stripes`)."""
    texts_df = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).alias("shard"),
        null_to_empty("text").cast("binary").alias("text"),
    )
    lang_window = Window.partitionBy("lang")
    shard_sizes_df = texts_df.groupBy("lang", "shard").agg(
        F.sum(F.octet_length("text") + 1).alias("size")
    )
    shard_params_df = shard_sizes_df.withColumn(
        "total", F.sum("size").over(lang_window)
    ).select(
        "lang",
        "shard",
        F.expr(
            f"(CAST(size AS decimal(19)) * {min_count} + total - 1) DIV total"
        ).alias("support"),
        F.ceil(F.max("size").over(lang_window) / stripe_bytes).alias("stripes"),
    )
    return join_lookup(
        texts_df,
        materialize_lookup(shard_params_df, F.octet_length("lang")),
        key_from_names("lang", "shard"),
    )


def _mine_and_count(windows_df: DataFrame, shards: int, width: int) -> DataFrame:
    """Return per-shard counts for every phrase that is frequent in at least one shard."""

    def mine_candidates(group: pa.Table) -> pa.Table:
        candidates = _build_counts_table(
            group,
            frequent_phrases(
                _concat_bytes(group["windows"]), width, group["support"][0].as_py()
            ),
        )
        return candidates.append_column(
            "stripe", pa.repeat(group["stripe"][0], candidates.num_rows)
        )

    def count_candidates(group: pa.Table, candidates: pa.Table) -> pa.Table:
        count_batches = count_phrases(
            _concat_bytes(group["windows"]), width, _concat_bytes(candidates["wanted"])
        )
        return _build_counts_table(
            group, count_batches if group.num_rows and candidates.num_rows else ()
        )

    partitioned_df = windows_df.repartition(*_CELL_KEYS)
    locally_frequent_df = partitioned_df.groupBy(*_CELL_KEYS).applyInArrow(
        mine_candidates, f"{_COUNTS_SCHEMA}, stripe bigint"
    )
    padded_phrase = F.concat(
        "phrase", F.repeat(F.lit(" "), width - F.regexp_count("phrase", F.lit(" ")))
    )
    candidates_df = locally_frequent_df.select(
        "lang", "stripe", padded_phrase.cast("binary").alias("wanted")
    ).distinct()
    replicated_df = candidates_df.withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1)))
    )
    # Both sides of the cogroup share lineage, so rename the keys to avoid ambiguous column references.
    grouped_candidates = replicated_df.toDF(
        "its_lang", "its_stripe", "wanted", "its_shard"
    ).groupBy(*(f"its_{name}" for name in _CELL_KEYS))
    return (
        partitioned_df.groupBy(*_CELL_KEYS)
        .cogroup(grouped_candidates)
        .applyInArrow(count_candidates, _COUNTS_SCHEMA)
    )


def _iter_shard_words(batch: pa.RecordBatch) -> Iterator[tuple[dict, TokenizedTexts]]:
    """Yield the parameters and tokenized texts of each shard in a batch, in chunks of a few megabytes."""
    grouped = pa.table(batch).group_by(
        ["lang", "shard", "support", "stripes"], use_threads=False
    )
    grouped = grouped.aggregate([("text", "list")])
    for shard_params, text_list in zip(
        grouped.drop_columns("text_list").to_pylist(), grouped["text_list"]
    ):
        texts = text_list.values.to_numpy(False)
        chunk_ids = np.cumsum(np.fromiter(map(len, texts), np.int64)) // _BATCH_BYTES
        for chunk in np.split(texts, np.flatnonzero(np.diff(chunk_ids)) + 1):
            yield shard_params, TokenizedTexts(list(chunk))


def _count_words_and_windows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield word counts, plus rows with a null `word` that hold window counts per stripe and shard."""
    for shard_params, tokenized in _iter_shard_words(batch):
        words, word_counts = tokenized.counts()
        yield shard_params["lang"], words, None, None, word_counts
        stripe_ids, window_counts = (
            pa.array(tokenized.stripes(shard_params["stripes"]))
            .value_counts()
            .flatten()
        )
        yield shard_params["lang"], None, stripe_ids, shard_params[
            "shard"
        ], window_counts


def _pack_windows(width: int, batch: pa.RecordBatch) -> Iterator[tuple]:
    for shard_params, tokenized in _iter_shard_words(batch):
        stripe_ids, windows = tokenized.packed_windows(shard_params["stripes"], width)
        yield shard_params["lang"], stripe_ids, shard_params["shard"], shard_params[
            "support"
        ], windows


def _count_all_phrases(width: int, batch: pa.RecordBatch) -> Iterator[tuple]:
    for lang, windows in zip(batch["lang"], batch["windows"]):
        for phrases, counts in frequent_phrases(windows.as_py(), width, 1):
            yield lang.as_py(), phrases, counts


def _concat_bytes(packed: pa.ChunkedArray) -> bytes:
    return b"".join(packed.to_numpy())


def _build_counts_table(
    group: pa.Table, count_batches: Iterable[tuple[pa.Array, np.ndarray]]
) -> pa.Table:
    schema = pa.schema(
        {"lang": pa.string(), "phrase": pa.string(), "count": pa.int64()}
    )
    batch_columns = (
        [pa.repeat(group["lang"][0], len(counts)), phrases, counts]
        for phrases, counts in count_batches
    )
    return pa.Table.from_batches(
        [pa.record_batch(columns, schema=schema) for columns in batch_columns], schema
    )
