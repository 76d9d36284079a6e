"""Queries that run each corpus operator on a folder's full tables and return compact results to audit and compare."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reeltally.llm.chat import parse_turns, extract_span_text
from reeltally.llm.collocations import find_collocations
from reeltally.llm.decontamination import measure_contamination
from reeltally.llm.html_text import extract_main_text
from reeltally.llm.jaccard import SimilarityConfig, near_duplicate_groups
from reeltally.llm.line_dedup import drop_repeated_lines
from reeltally.llm.mixing import Mix, assign_cyclic_weights, plan_mix
from reeltally.llm.near_copies import fingerprint_groups
from reeltally.llm.quality import evaluate_documents
from reeltally.llm.secret_scan import SECRET_PATTERNS, find_secrets
from reeltally.llm.token_store import TokenizerConfig, TokenStore
from reeltally.llm.workers import ensure_importable_on_workers
from reeltally.sources.scratch import make_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
# Conversations with up to this many parts are concatenated and hashed in a single row.
MAX_JOINED_PARTS = 64


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of the Parquet table `{folder}/{name}.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    return plan_standard_mix(read_corpus_table(spark, folder)).account()


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with counts and a digest of the pattern-based findings."""
    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return find_secrets(read_corpus_table(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def jaccard_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 90% Jaccard similarity on three-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, folder),
        SimilarityConfig(shingle_words=3, min_percent=90),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    texts = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    return token_checksums(store_tokens(read_corpus_table(spark, folder)))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with benchmark passages, with a count and digest of the matching items."""
    contamination = measure_contamination(
        read_corpus_table(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )
    items = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    n_items = F.size("item_ids").cast("bigint").alias("n_items")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        F.sha2(items, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, rule violations, source failure rate and `kept` flag."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    reason_cols = (
        F.array_join("broken_rules", ",").alias("broken_rules"),
        "host",
        "host_failure_rate",
        "host_rejected",
    )
    return evaluate_documents(read_corpus_table(spark, folder)).select(
        "doc_id", *count_cols, "base_failed", "kept", *reason_cols
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, and return each document's text and number of removed lines."""
    cleaned = drop_repeated_lines(
        read_corpus_table(spark, folder).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "text", F.size("removed_lines").cast("bigint").alias("n_removed")
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and near-duplicate group, linking fingerprints within Hamming distance 3."""
    groups = fingerprint_groups(read_corpus_table(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations per language by association strength."""
    return find_collocations(read_corpus_table(spark, folder))


def plan_standard_mix(docs: DataFrame) -> Mix:
    """Plan a mix the size of the corpus, assigning the standard weights to sources round-robin."""
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def store_tokens(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> TokenStore:
    """Store documents in the standard encoding, by default using a scratch folder and the tokenizer in `TOKENIZER_DIR`."""
    spark = docs.sparkSession
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    store = TokenStore(spark, folder or make_scratch_folder(spark, "tokens"))
    return store.write(
        docs, TokenizerConfig(tokenizer_file, EOS_TOKEN_ID, by_word=True)
    )


def token_checksums(store: TokenStore) -> DataFrame:
    """Return each stored document's `start`, `n_tokens` and the CRC-32 of its token IDs."""
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def conversation_digests(
    parts: DataFrame, max_joined_parts: int = MAX_JOINED_PARTS
) -> DataFrame:
    """Parse formatted conversations and return digests of their turns and of the text in their loss spans.

    Spark's `sha2` needs its entire input in one row, so conversations with more than `max_joined_parts` parts are
    hashed incrementally in Python instead, with the same result. If there are none, no Python workers are used.
    """
    parsed = parts.withColumn("turns", parse_turns(F.col("text")))
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = extract_span_text(F.col("text"), F.col("loss_spans"))
    extracted = parsed.withColumns({"said": F.array_join(lines, ""), "loss": loss_text})
    is_single_part = F.col("n_parts") == 1

    def compute_digest(col_name: str) -> Column:
        chunk = (
            F.when(is_single_part, F.sha2(col_name, 256))
            .otherwise(F.col(col_name))
            .alias("piece")
        )
        concatenated = F.array_join(
            F.sort_array(F.collect_list(F.struct(F.isnull("part"), "part", chunk)))[
                "piece"
            ],
            "",
        )
        return F.when(is_single_part, concatenated).otherwise(F.sha2(concatenated, 256))

    is_oversized = F.col("n_parts") > max_joined_parts
    digests = (
        extracted.filter(~is_oversized)
        .groupBy("conv_id", "n_parts")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            compute_digest("said").alias("turns_sha256"),
            F.sum(F.length("loss")).alias("loss_chars"),
            compute_digest("loss").alias("loss_sha256"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
    )
    digests = digests.drop("n_parts")
    if parts.filter(is_oversized).isEmpty():
        return digests

    ensure_importable_on_workers(parts.sparkSession)
    size_cols = F.size("turns").alias("n_turns"), F.length("text").alias("chars")
    oversized = (
        extracted.filter(is_oversized)
        .select("conv_id", "part", "said", "loss", *size_cols)
        .repartition("conv_id")
    )
    digests_rdd = oversized.sortWithinPartitions(
        "conv_id", F.asc_nulls_last("part")
    ).rdd.mapPartitions(_stream_digests)
    return digests.union(
        parts.sparkSession.createDataFrame(digests_rdd, digests.schema)
    )


def _stream_digests(parts: Iterable[Row]) -> Iterator[tuple]:
    for conv_id, conv_parts in groupby(parts, lambda part: part.conv_id):
        turns_hash = sha256()
        loss_hash = sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in conv_parts:
            turns_hash.update(part.said.encode())
            loss_hash.update(part.loss.encode())
            n_turns = n_turns + part.n_turns
            loss_chars = loss_chars + len(part.loss)
            formatted_chars = formatted_chars + part.chars
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
