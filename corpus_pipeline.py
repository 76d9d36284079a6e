"""Prepare training tokens from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

    python corpus_pipeline.py TABLES OUTPUT

TABLES contains `documents.parquet` and `benchmark.parquet`, and `TOKENIZER_DIR` points to the tokenizer directory.
Each stage's output is written as Parquet and read back as the input of the next stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from reeltally.llm.decontamination import drop_contaminated
from reeltally.llm.jaccard import drop_near_duplicates
from reeltally.llm.quality import drop_low_quality
from reeltally.llm.queries import (
    read_corpus_table,
    plan_standard_mix,
    store_tokens,
    token_checksums,
)
from reeltally.session import build_session
from reeltally.sources.scratch import make_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and sources where most documents fail.

    Null and empty texts are dropped, and long texts are not truncated. Values exactly at a threshold pass. Documents
    with no source are evaluated on text alone, and null ids are allowed. Duplicate rows are counted individually and
    kept or dropped together. Extra columns are preserved regardless of name. Empty input yields empty output.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates that share 80 percent of their five-word shingles.

    The smallest id is kept (nulls last), and duplicate rows collapse to one. Null and empty texts never match and are
    kept, and long texts are not truncated. Extra columns are preserved regardless of name. Empty input yields empty
    output.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5 percent of the text.

    The threshold is inclusive. Null and empty texts are kept, and long texts are not truncated. Duplicate rows are
    kept or dropped together, with or without an id. Extra columns are preserved regardless of name. Empty input
    yields empty output.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights. Upsampled copies keep the original id.

    A null source is treated as its own source. Null and empty texts have size zero, and long texts are never split.
    Duplicate rows are counted individually. Sampling uses a seeded hash, so reruns are deterministic. Extra columns
    are preserved regardless of name. Empty input yields empty output.
    """
    return plan_standard_mix(docs).documents()


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_folder: str | None = None
) -> DataFrame:
    """Write the token files and return each document's position in them.

    Documents are ordered by id (nulls first). A null or empty text is encoded as just the end token, and long texts
    are not truncated. Duplicate rows are all written. Extra columns are ignored. Empty input yields no tokens.
    """
    return token_checksums(store_tokens(docs, token_folder))


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Stage tables and token files are written to `output_dir`, which must not already contain them. It defaults to a
    scratch directory that lasts until the application exits.
    """
    output_dir = output_dir or make_scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage_kwargs = (
            {"token_folder": f"{output_dir}/tokens"} if stage is encode_tokens else {}
        )
        stage_df = stage(spark, docs, sf_dir, **stage_kwargs)
        stage_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the stages' tables and the token files"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless the job is submitted to one"
    )
    args = parser.parse_args()
    token_index_df = run(build_session(args.master), args.tables, args.output)
    token_index_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
