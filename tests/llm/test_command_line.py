"""Test the corpus CLI on synthetic data."""

from reeltally.llm.__main__ import main
from reeltally.llm.queries import TOKENIZER_FILE
from reeltally.llm.token_store import TokenStore
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, table
from tests.llm.test_token_store import tokenizer_file


def test_tokenize_job_reads_decontamination_output(spark, tmp_path):
    table(spark, DOCUMENTS_SCHEMA, [(1, "the answer is here")]).write.parquet(
        f"{tmp_path}/docs"
    )
    table(spark, "item_id bigint, text string", [(1, "The answer")]).write.parquet(
        f"{tmp_path}/items"
    )
    main(
        [
            "cut-contaminated",
            f"{tmp_path}/docs",
            f"{tmp_path}/cut",
            f"--benchmark={tmp_path}/items",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/cut")) == [
        (1, "is here", None)
    ]
    tokenizer_args = [f"--tokenizer={tokenizer_file(TOKENIZER_FILE)}", "--end-id=2"]
    main(["tokenize", f"{tmp_path}/cut", f"{tmp_path}/tokens", *tokenizer_args])
    assert collect_sorted_rows(
        TokenStore(spark, f"{tmp_path}/tokens").documents(), "doc_id", "n_tokens"
    ) == [(1, 3)]
