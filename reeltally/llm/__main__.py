"""Apply one corpus operator to a Parquet table: `python -m reeltally.llm JOB INPUT OUTPUT`."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from reeltally.llm.chat import format_conversations
from reeltally.llm.collocations import find_collocations
from reeltally.llm.decontamination import cut_benchmark_passages, drop_contaminated
from reeltally.llm.html_text import extract_main_text
from reeltally.llm.jaccard import drop_near_duplicates
from reeltally.llm.licenses import scan_licenses
from reeltally.llm.line_dedup import drop_repeated_lines
from reeltally.llm.mixing import plan_mix
from reeltally.llm.near_copies import drop_near_copies
from reeltally.llm.quality import drop_low_quality
from reeltally.llm.secret_scan import redact_secrets
from reeltally.llm.spelling import spelling_variants
from reeltally.llm.token_store import TokenizerConfig, TokenStore
from reeltally.session import build_session

# Table-to-table jobs: name -> (operator, description, *additional input tables).
_JOBS = {
    "extract-html": (extract_main_text, "Extract the article of each web page."),
    "scan-licenses": (scan_licenses, "Find each file's own or inherited licence."),
    "redact-secrets": (redact_secrets, "Mask the credentials in each document."),
    "filter-quality": (drop_low_quality, "Drop bad documents and bad sources."),
    "dedup-documents": (drop_near_duplicates, "Keep one of each group of near copies."),
    "dedup-fingerprints": (
        drop_near_copies,
        "Keep one of each group of documents with close SimHashes.",
    ),
    "dedup-lines": (drop_repeated_lines, "Keep one of each group of similar lines."),
    "drop-contaminated": (
        drop_contaminated,
        "Drop documents that quote a benchmark.",
        "benchmark",
    ),
    "cut-contaminated": (
        cut_benchmark_passages,
        "Cut a benchmark's passages out of documents.",
        "benchmark",
    ),
    "mix": (
        lambda docs, weights: plan_mix(docs, weights).documents(),
        "Mix sources to their weights.",
        "weights",
    ),
    "format-chats": (format_conversations, "Render conversations with loss masks."),
    "group-spellings": (spelling_variants, "Map rare spellings to their common forms."),
    "find-collocations": (find_collocations, "List each language's fixed phrases."),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job given in `argv`, which defaults to the process's command-line arguments."""
    args = _build_parser().parse_args(argv)
    spark = build_session(args.master)
    input_df = spark.read.parquet(args.input)
    if args.job == "tokenize":
        TokenStore(spark, args.output).write(
            input_df, TokenizerConfig(args.tokenizer, args.end_id, args.by_word)
        )
    else:
        operator, _, *extra_tables = _JOBS[args.job]
        operator(
            input_df,
            *(spark.read.parquet(getattr(args, name)) for name in extra_tables),
        ).write.parquet(args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="python -m reeltally.llm", description="Prepare text corpora for training."
    )
    parser.add_argument(
        "--master",
        help="the Spark master, such as local[8]; by default the one submitted to",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_job(name: str, purpose: str, *extra_tables: str) -> ArgumentParser:
        job_parser = subparsers.add_parser(name, help=purpose, description=purpose)
        job_parser.add_argument("input", help="the Parquet table to read")
        job_parser.add_argument("output", help="a new folder for the result")
        for table in extra_tables:
            job_parser.add_argument(
                f"--{table}",
                required=True,
                metavar="PATH",
                help=f"the Parquet table of the {table}",
            )
        return job_parser

    for name, (_, *job_spec) in _JOBS.items():
        add_job(name, *job_spec)
    tokenize_parser = add_job("tokenize", "Write the documents' token ids.")
    tokenize_parser.add_argument(
        "--tokenizer", required=True, metavar="FILE", help="the tokenizer's JSON file"
    )
    tokenize_parser.add_argument(
        "--end-id", required=True, type=int, help="the id that ends every document"
    )
    tokenize_parser.add_argument(
        "--by-word",
        action="store_true",
        help="faster, for tokenizers that drop white space",
    )
    return parser


if __name__ == "__main__":
    main()
