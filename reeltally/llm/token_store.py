"""Token ID storage: one global ID array in `doc_id` order, with Elias-Fano encoded document boundaries.

    FOLDER/blocks    chunks of the array, about a million IDs each and split at document boundaries: the raw
                     little-endian `ids` of `id_bytes` each, the `boundaries` within the block, and the `doc_ids`
    FOLDER/manifest  each partition's start offset in the global array; written last, so it marks a complete store

A boundary takes under two bytes instead of eight. Both folders store their data as Parquet, so Spark can commit
them on any file system and task retries leave no orphaned files.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from reeltally.functions.literals import array_literal
from reeltally.llm.elias_fano import EliasFanoOffsets, encode_offsets
from reeltally.llm.expressions import null_to_empty
from reeltally.llm.workers import ensure_importable_on_workers

BLOCK_TOKENS = 1 << 20

_BLOCKS_SCHEMA = (
    "part int, start_in_part bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint, "
    "doc_ids array<bigint>, id_bytes int, ids binary, boundaries binary"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

# Per-worker limit for the word-to-IDs cache (about two million words). Uncached words are encoded once per batch.
_MAX_CACHE_BYTES = 64 << 20
_WORD_IDS_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.large_binary()})
_ENCODE_BATCH_SIZE = 500


@dataclass(frozen=True)
class TokenizerConfig:
    """The path to a tokenizer file on the driver, and the end-of-document token ID.

    Set `by_word` only if the tokenizer discards whitespace and tokenizes each word independently. Each distinct word
    is then encoded once, which produces the same IDs several times faster.
    """

    tokenizer_file: str
    end_id: int
    by_word: bool = False


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes the tokenized documents stored in a folder."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs_df: DataFrame,
        encoding: TokenizerConfig,
        block_tokens: int = BLOCK_TOKENS,
    ) -> TokenStore:
        """Tokenize each text in full, append the end ID and write the IDs. The folder must not contain a store yet.

        A null or empty text produces only the end ID. Null document IDs sort first. Rows with the same `doc_id` are
        not deduplicated: all are written, ordered by text hash. Empty input produces an empty store.
        """
        ensure_importable_on_workers(self.spark)
        definition = self.spark.sparkContext.broadcast(
            Path(encoding.tokenizer_file).read_text(encoding="utf-8")
        )
        schema = to_arrow_schema(StructType.fromDDL(_BLOCKS_SCHEMA))

        def encode_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = _get_encoder(definition.value, encoding)
            start = 0
            for batch in batches:
                for block in _split_into_blocks(
                    batch["doc_id"].to_pylist(),
                    *encoder.encode(batch["text"]),
                    block_tokens,
                ):
                    location = {
                        "part": TaskContext.get().partitionId(),
                        "start_in_part": start,
                    }
                    yield pa.RecordBatch.from_pylist([location | block], schema)
                    start += block["n_tokens"]
            # The Python worker stays alive between tasks, so release unused memory for the executor to use.
            pa.default_memory_pool().release_unused()

        sort_keys = ("doc_id", F.xxhash64("text"))
        texts_df = docs_df.select(
            F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
        )
        blocks_df = (
            texts_df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(encode_partition, _BLOCKS_SCHEMA)
        )
        blocks_df.write.option("parquet.enable.dictionary", False).parquet(
            f"{self.folder}/blocks", compression="none"
        )

        token_counts = dict(self.blocks().groupBy("part").sum("n_tokens").collect())
        offsets = accumulate(
            (token_counts.get(part, 0) for part in range(max(token_counts, default=0))),
            initial=0,
        )
        manifest_df = self.spark.range(0, 1, 1, 1).select(
            array_literal(offsets, "bigint").alias("part_starts")
        )
        manifest_df.withColumn("end_id", F.lit(encoding.end_id)).write.parquet(
            f"{self.folder}/manifest"
        )
        return self

    def blocks(self) -> DataFrame:
        """Read the stored blocks without decoding them."""
        return self.spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{self.folder}/blocks")

    def documents(self, doc_ids: range | None = None) -> DataFrame:
        """Return each document's global `start` offset, its `n_tokens`, and its `ids` as little-endian uint32.

        If `doc_ids` is given, only overlapping blocks are read and only those documents' boundaries are decoded.
        """
        ensure_importable_on_workers(self.spark)
        schema = to_arrow_schema(StructType.fromDDL(_DOCUMENTS_SCHEMA))

        def decode_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx in range(batch.num_rows):
                    docs = _iter_documents(
                        batch.slice(row_idx, 1).to_pylist()[0], doc_ids
                    )
                    yield pa.RecordBatch.from_pylist(list(docs), schema)

        manifest = (
            self.spark.read.schema("part_starts array<bigint>")
            .parquet(f"{self.folder}/manifest")
            .first()
        )
        start = array_literal(manifest.part_starts, "bigint")[F.col("part")] + F.col(
            "start_in_part"
        )
        blocks_df = self.blocks()
        if doc_ids is not None:
            blocks_df = blocks_df.where(
                (F.col("last_doc_id") >= doc_ids.start)
                & (F.col("first_doc_id") < doc_ids.stop)
            )
        encoded_df = blocks_df.select(
            start.alias("start"), "doc_ids", "id_bytes", "ids", "boundaries"
        )
        return encoded_df.mapInArrow(decode_partition, _DOCUMENTS_SCHEMA)


class _Encoder:
    """Encodes each batch of texts into a flat token ID array. Reused for the lifetime of the worker."""

    def __init__(self, definition: str, encoding: TokenizerConfig):
        # Disable tokenizer parallelism because Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._encoding = encoding
        max_token_id = max(encoding.end_id, *self._tokenizer.get_vocab().values())
        self._type = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self._remembered = _WORD_IDS_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with the end ID after each text, and the `len(texts) + 1` offsets."""
        if self._encoding.by_word:
            words = pc.ascii_split_whitespace(texts)
            word_dict = words.flatten().dictionary_encode()
            segments = self._word_ids(
                word_dict.dictionary.cast(pa.large_string())
            ).take(word_dict.indices)
            segment_offsets = words.offsets.to_numpy()
        else:
            segments = self._ids(texts)
            segment_offsets = np.arange(len(texts) + 1)
        _, byte_offsets, data_buffer = segments.buffers()
        offsets = (
            np.frombuffer(byte_offsets, np.int64)[segment_offsets]
            // self._type.itemsize
        )
        ids = np.frombuffer(data_buffer, self._type, offsets[-1])
        return np.insert(ids, offsets[1:], self._encoding.end_id), offsets + np.arange(
            len(offsets)
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        cache_hits = self._remembered.filter(pc.is_in(self._remembered["word"], words))
        uncached_words = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        new_entries = pa.table(
            [uncached_words, self._ids(uncached_words)], schema=_WORD_IDS_SCHEMA
        )
        if self._remembered.nbytes + new_entries.nbytes <= _MAX_CACHE_BYTES:
            self._remembered = pa.concat_tables([self._remembered, new_entries])
        lookup = pa.concat_tables([cache_hits, new_entries])
        return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))

    def _ids(self, texts: pa.Array) -> pa.Array:
        batches = (
            texts.slice(start, _ENCODE_BATCH_SIZE).to_pylist()
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
        )
        encodings = (
            enc
            for batch in batches
            for enc in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        )
        return pa.array(
            [np.array(enc.ids, self._type).tobytes() for enc in encodings],
            pa.large_binary(),
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str, encoding: TokenizerConfig) -> _Encoder:
    return _Encoder(definition, encoding)


def _split_into_blocks(
    doc_ids: list[int | None], ids: np.ndarray, offsets: np.ndarray, block_tokens: int
) -> Iterator[dict]:
    start = 0
    while start < len(doc_ids):
        stop = int(
            np.clip(
                offsets.searchsorted(offsets[start] + block_tokens),
                start + 1,
                len(doc_ids),
            )
        )
        non_null_doc_ids = [
            doc_id for doc_id in doc_ids[start:stop] if doc_id is not None
        ]
        yield {
            "n_tokens": int(offsets[stop] - offsets[start]),
            "first_doc_id": min(non_null_doc_ids, default=None),
            "last_doc_id": max(non_null_doc_ids, default=None),
            "doc_ids": doc_ids[start:stop],
            "id_bytes": ids.itemsize,
            "ids": ids[offsets[start] : offsets[stop]].tobytes(),
            "boundaries": encode_offsets(offsets[start : stop + 1] - offsets[start]),
        }
        start = stop


def _iter_documents(block: dict, doc_ids: range | None) -> Iterator[dict]:
    ids = np.frombuffer(block["ids"], f"<u{block['id_bytes']}")
    boundaries = EliasFanoOffsets(block["boundaries"])
    for position, doc_id in enumerate(block["doc_ids"]):
        if doc_ids is None or (doc_id is not None and doc_id in doc_ids):
            start = boundaries[position]
            end = boundaries[position + 1]
            token_bytes = ids[start:end].astype("<u4").tobytes()
            yield {
                "doc_id": doc_id,
                "start": block["start"] + start,
                "n_tokens": end - start,
                "ids": token_bytes,
            }
