"""Vectorised extraction of sliding word windows from a batch of texts, and counting of their prefix phrases.

A window holds the words from one position up to the maximum phrase length. Windows are packed as bytes: each has the
same number of words, every word ends with a space, and windows cut short by a segment end are padded with empty words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Segment delimiters mark boundaries that no phrase can cross. Spaces only separate words.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
SPACES = b" \t"

_SPACE, _BREAK = b" \n"
_NORMALISATION_TABLE = bytes.maketrans(
    SEGMENT_DELIMITERS + SPACES, b"\n" * len(SEGMENT_DELIMITERS) + b" " * len(SPACES)
).lower()


class TokenizedTexts:
    """A batch of UTF-8 texts tokenized into words, with A-Z lower-cased."""

    def __init__(self, texts: list[bytes]) -> None:
        text = np.frombuffer(
            b"\n".join([b"", *texts, b""]).translate(_NORMALISATION_TABLE), np.uint8
        )
        in_word = (text != _SPACE) & (text != _BREAK)
        starts, stops = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        word_bytes = np.where(in_word, text, np.uint8(_SPACE))[1:][
            in_word[1:] | in_word[:-1]
        ]
        # Append an empty word to use as the padding token.
        encoded = _split_after_spaces(
            np.append(word_bytes, np.uint8(_SPACE))
        ).dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._ids = encoded.indices.to_numpy()
        segment_ids = np.cumsum(text == _BREAK, dtype=np.int32)
        self._goes_on = np.zeros(len(self._ids), bool)
        self._goes_on[: len(starts[1:])] = (
            segment_ids[starts[1:]] == segment_ids[stops[:-1] - 1]
        )

    def counts(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words and their occurrence counts."""
        return _strip_trailing_space(self._vocabulary[:-1]), np.bincount(self._ids)[:-1]

    def stripes(self, num_stripes: int) -> np.ndarray:
        """Return the stripe of each window with at least two words, hash-partitioning on its first two words."""
        hashes = np.fromiter(
            map(xxh3_64_intdigest, self._vocabulary.to_numpy(False)), np.uint64
        )
        starts = np.flatnonzero(self._goes_on)
        return (
            (hashes[self._ids[starts]] ^ (hashes[self._ids[starts + 1]] >> 1))
            % num_stripes
        ).astype(np.int64)

    def packed_windows(
        self, num_stripes: int, width: int
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the ids of the non-empty stripes and the packed windows of each."""
        stripes = self.stripes(num_stripes)
        order = pc.sort_indices(stripes).to_numpy()
        positions = np.flatnonzero(self._goes_on)[order]
        windows = np.empty((len(positions), width), np.int32)
        for column in windows.T:
            column[:] = self._ids[positions]
            positions = np.where(self._goes_on[positions], positions + 1, -1)
        stripe_starts = np.flatnonzero(np.diff(stripes[order], prepend=-1))
        return stripes[order[stripe_starts]], _join_words(
            self._vocabulary, windows, np.append(stripe_starts, len(order))
        )


def frequent_phrases(
    windows: bytes, width: int, min_support: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """For each length from two words up, yield the prefixes of at least `min_support` windows and their counts."""
    return _extend_phrases(windows, b"", width, lambda counts, _: counts >= min_support)


def count_phrases(
    windows: bytes, width: int, query_windows: bytes
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """For each length from two words up, yield the prefixes of `query_windows` found in `windows` and their counts."""
    return _extend_phrases(
        windows,
        query_windows,
        width,
        lambda counts, query_counts: (counts > 0) & (query_counts > 0),
    )


def _extend_phrases(
    windows: bytes,
    query_windows: bytes,
    width: int,
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Extend phrases one word at a time, pruning windows whose prefix fails `predicate`, as no extension could pass."""
    encoded_words = _split_after_spaces(
        np.frombuffer(query_windows + windows, np.uint8)
    ).dictionary_encode()
    vocabulary = encoded_words.dictionary
    word_ids = encoded_words.indices.to_numpy().reshape(-1, width)
    padding_id = vocabulary.index(b" ").as_py()
    num_queries = query_windows.count(b" ") // width
    rows = np.arange(len(word_ids))
    phrase_ids = word_ids[:, 0]
    for length in range(2, width + 1):
        can_extend = word_ids[rows, length - 1] != padding_id
        rows = rows[can_extend]
        encoded_phrases = pa.array(
            phrase_ids[can_extend].astype(np.int64) * len(vocabulary)
            + word_ids[rows, length - 1]
        )
        encoded_phrases = encoded_phrases.dictionary_encode()
        phrase_ids = encoded_phrases.indices.to_numpy()
        num_phrases = len(encoded_phrases.dictionary)
        query_counts = np.bincount(
            phrase_ids[rows < num_queries], minlength=num_phrases
        )
        counts = np.bincount(phrase_ids, minlength=num_phrases) - query_counts
        keep_mask = predicate(counts, query_counts)
        example_rows = np.empty(num_phrases, np.int64)
        example_rows[phrase_ids] = rows
        yield _strip_trailing_space(
            _join_words(
                vocabulary,
                word_ids[example_rows[keep_mask], :length],
                np.arange(keep_mask.sum() + 1),
            )
        ), counts[keep_mask]
        rows = rows[keep_mask[phrase_ids]]
        phrase_ids = phrase_ids[keep_mask[phrase_ids]]


def _split_after_spaces(word_bytes: np.ndarray) -> pa.Array:
    """Split a byte array into words, each keeping its trailing space."""
    return _binary_array_from_offsets(
        pa.py_buffer(word_bytes), np.append(0, np.flatnonzero(word_bytes == _SPACE) + 1)
    )


def _join_words(
    vocabulary: pa.Array, word_ids: np.ndarray, row_bounds: np.ndarray
) -> pa.Array:
    """Decode a matrix of word ids and concatenate the words in each range of rows."""
    _, offsets, data = vocabulary.take(word_ids.ravel()).buffers()
    return _binary_array_from_offsets(
        data, np.frombuffer(offsets, np.int64)[row_bounds * word_ids.shape[1]]
    )


def _binary_array_from_offsets(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), data]
    )


def _strip_trailing_space(values: pa.Array) -> pa.Array:
    return pc.binary_slice(values, 0, -1).cast(pa.binary()).view(pa.string())
