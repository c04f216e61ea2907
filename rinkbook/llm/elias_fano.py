"""Elias-Fano coding: store ``n`` sorted integers below ``u`` in about ``2 + log2(u / n)`` bits each.

The low bits of each value are stored verbatim. The value at index ``i`` also sets bit ``i + high part`` of a
second bit array, so finding its ``i``-th set bit (select) recovers the value without decoding any other.
"""

import struct
from dataclasses import dataclass
from typing import Self

import numpy as np

BLOCK_BYTES = 32

# Value count, low bits per value, and number of high-bit blocks.
_HEADER = "<III"
_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_ONES_IN_BYTE = _BITS.sum(axis=1, dtype=np.int16)
# Bit positions for each byte value, with the set bits listed first.
_SELECT_IN_BYTE = np.argsort(1 - _BITS, axis=1, kind="stable")


@dataclass(frozen=True)
class EliasFano:
    """An encoded sorted sequence. ``ones_before`` holds a 32-bit count of set bits before each ``high`` block."""

    count: int
    low_width: int
    ones_before: np.ndarray
    high: np.ndarray
    low: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Encode a non-decreasing sequence of unsigned 64-bit values."""
        values, count = np.asarray(values, np.uint64), len(values)
        if (values[1:] < values[:-1]).any():
            raise ValueError("Elias-Fano coding needs values in ascending order")
        max_value = int(values.max(initial=0))
        low_width = max(0, (max_value // max(count, 1)).bit_length() - 1)

        low = np.empty((count, low_width), np.uint8)
        for bit in range(low_width):
            low[:, bit] = values >> np.uint64(bit) & np.uint64(1)
        num_blocks = (count + (max_value >> low_width)) // (8 * BLOCK_BYTES) + 1
        high = np.zeros((num_blocks, 8 * BLOCK_BYTES), np.uint8)
        high.flat[
            (values >> np.uint64(low_width)).astype(np.int64) + np.arange(count)
        ] = 1
        popcounts = high.sum(axis=1)
        packed = np.packbits(high, axis=1, bitorder="little"), np.packbits(
            low, bitorder="little"
        )
        return cls(
            count, low_width, (np.cumsum(popcounts) - popcounts).astype("<u4"), *packed
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given zero-based indices. Each lookup reads one block of high bits."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"the sequence has {self.count} values")
        block = np.searchsorted(self.ones_before, indices, side="right") - 1
        rank_in_block = indices - self.ones_before[block]
        popcounts = _ONES_IN_BYTE[self.high[block]]
        skipped = np.cumsum(popcounts, axis=1, dtype=np.int16) <= rank_in_block[:, None]
        byte = skipped.sum(axis=1)
        bit = _SELECT_IN_BYTE[
            self.high[block, byte], rank_in_block - (popcounts * skipped).sum(axis=1)
        ]
        values = ((block * BLOCK_BYTES + byte) * 8 + bit - indices).astype(np.uint64)
        for shift in reversed(range(self.low_width)):
            offsets = indices * self.low_width + shift
            values = values << np.uint64(1) | (
                self.low[offsets >> 3] >> (offsets & 7) & 1
            ).astype(np.uint64)
        return values

    def to_bytes(self) -> bytes:
        """Serialize the header, per-block counts, high bits and low bits, in that order."""
        header = struct.pack(_HEADER, self.count, self.low_width, len(self.high))
        return b"".join(
            [
                header,
                self.ones_before.tobytes(),
                self.high.tobytes(),
                self.low.tobytes(),
            ]
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Self:
        """Deserialize the output of :meth:`to_bytes` as a zero-copy view."""
        count, low_width, num_blocks = struct.unpack_from(_HEADER, content)
        body = np.frombuffer(content, np.uint8, offset=struct.calcsize(_HEADER))
        ones_before, high, low = np.split(
            body, [4 * num_blocks, (4 + BLOCK_BYTES) * num_blocks]
        )
        return cls(
            count,
            low_width,
            ones_before.view("<u4"),
            high.reshape(num_blocks, BLOCK_BYTES),
            low,
        )
