"""Round-trip tests for token files and their Elias-Fano offset encoding."""

import os
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reeltally.llm.elias_fano import EliasFanoOffsets, encode_offsets
from reeltally.llm.queries import TOKENIZER_FILE, store_tokens, stored_tokens
from reeltally.llm.token_store import TokenizerConfig, TokenStore
from tests.helpers import collect_sorted_rows, settings
from tests.llm.corpus import documents, generate_words, read_sample_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "It's A ́b é J̌ ΟΔΟΣ İ x\xa0y\x1fz\x0bw 1234 😀 日本語 !'s",
    "a<|endoftext|>b <|startoftext|>",
    "x" * 3000,
    " ".join(generate_words(0, 20_000)),
]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_encoding(rows, name, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    starts = accumulate(map(len, encoded), initial=0)
    return [
        (row[0], start, len(ids), np.array(ids, "<u4").tobytes())
        for row, start, ids in zip(rows, starts, encoded)
    ]


@hypothesis_settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**40), min_size=1, max_size=50),
    st.sampled_from([1, 13, 64]),
)
def test_offsets_round_trip(gaps, repeats):
    offsets = list(accumulate(gaps * repeats))
    assert list(EliasFanoOffsets(encode_offsets(offsets))) == offsets


def test_offsets_take_near_minimal_space():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 10_000))
    assert (
        8 * len(encode_offsets(offsets)) / len(offsets)
        < np.log2(offsets[-1] / len(offsets)) + 2.6
    )
    with pytest.raises(ValueError):
        encode_offsets([2, 1])


@pytest.mark.parametrize(
    "name, end_id, by_word",
    [(TOKENIZER_FILE, 2, True), ("byte_bpe_50k.json", 70_000, False)],
)
def test_round_trip_across_multiple_partitions_and_blocks(
    spark, tmp_path, name, end_id, by_word
):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, "twice")] * 2,
        *((n, f"text {n}") for n in range(100, 400)),
    ]
    store = TokenStore(spark, str(tmp_path))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store.write(
            documents(spark, rows[::-1]),
            TokenizerConfig(tokenizer_file(name), end_id, by_word),
            block_tokens=100,
        )
    expected = reference_encoding(rows, name, end_id)
    assert store.blocks().select("part").distinct().count() > 1
    assert collect_sorted_rows(store.documents()) == expected
    assert collect_sorted_rows(store.documents(range(6, 102))) == expected[7:12]


def test_empty_input_and_null_text(spark):
    assert store_tokens(documents(spark, [])).documents().isEmpty()
    assert collect_sorted_rows(
        store_tokens(documents(spark, [(1, None)])).documents()
    ) == [(1, 0, 1, b"\2\0\0\0")]


def test_sample_checksums(spark, sample_folder):
    expected = reference_encoding(
        sorted(read_sample_rows(sample_folder, "documents", "doc_id", "text")),
        TOKENIZER_FILE,
        2,
    )
    assert collect_sorted_rows(stored_tokens(spark, sample_folder)) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected
    ]
