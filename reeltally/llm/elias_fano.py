"""Elias-Fano encoding of non-decreasing offsets, with a select structure for random access.

For n offsets up to u, the lowest log2(u / n) bits of each are packed contiguously. The remaining high part of offset i
is stored by setting bit high + i of a bit vector, which needs under three bits per offset. The position of every 64th
set bit is sampled, so reading an offset scans only the range between two samples.

    header   little-endian uint32: the number of offsets, and the number of low bits per offset
    samples  uint32 positions of set bits 0, 64, 128, ..., and of the last set bit
    lows     the packed low bits, least significant first
    highs    the bit vector, least significant first
"""

from __future__ import annotations

import struct
from collections.abc import Sequence

import numpy as np

_HEADER = struct.Struct("<II")
_ONES_PER_SAMPLE = 64


def encode_offsets(offsets: Sequence[int] | np.ndarray) -> bytes:
    """Encode a non-empty sequence of non-negative, non-decreasing offsets."""
    offsets = np.asarray(offsets, np.int64)
    if not len(offsets) or (np.diff(offsets, prepend=0) < 0).any():
        raise ValueError("offsets must exist, and must not be negative or fall")
    low_bits = max((int(offsets[-1]) // len(offsets)).bit_length() - 1, 0)
    lows = (offsets[:, None] >> np.arange(low_bits)) & 1
    set_bit_positions = (offsets >> low_bits) + np.arange(len(offsets))
    highs = np.zeros(set_bit_positions[-1] + 1, bool)
    highs[set_bit_positions] = True
    samples = np.append(
        set_bit_positions[::_ONES_PER_SAMPLE], set_bit_positions[-1]
    ).astype("<u4")
    packed = (np.packbits(bits, bitorder="little").tobytes() for bits in (lows, highs))
    return b"".join((_HEADER.pack(len(offsets), low_bits), samples.tobytes(), *packed))


class EliasFanoOffsets(Sequence):
    """A random-access view of encoded offsets that decodes only the requested offset."""

    def __init__(self, encoded: bytes):
        self._count, self._low_bits = _HEADER.unpack_from(encoded)
        self._samples = np.frombuffer(
            encoded, "<u4", (self._count - 1) // _ONES_PER_SAMPLE + 2, _HEADER.size
        )
        lows_start = _HEADER.size + self._samples.nbytes
        highs_start = lows_start + (self._count * self._low_bits + 7) // 8
        self._lows = encoded[lows_start:highs_start]
        self._highs = np.frombuffer(encoded, np.uint8, offset=highs_start)

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self._count:
            raise IndexError(index)
        byte, bit = divmod(index * self._low_bits, 8)
        low = int.from_bytes(self._lows[byte : byte + 9], "little") >> bit & (
            (1 << self._low_bits) - 1
        )
        return (self._select(index) - index) << self._low_bits | low

    def _select(self, index: int) -> int:
        """Return the position of the `index`-th set bit (zero-based) in the bit vector."""
        sample_index, rank_in_block = divmod(index, _ONES_PER_SAMPLE)
        first, last = self._samples[sample_index : sample_index + 2].tolist()
        block = np.unpackbits(
            self._highs[first // 8 : last // 8 + 1], bitorder="little"
        )[first % 8 :]
        return first + int(block.nonzero()[0][rank_in_block])
