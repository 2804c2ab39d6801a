"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Each value is split into chunks, least significant bits first. Level 0 stores the first chunk of
every value, level 1 the second chunk of values that have one, and so on. Each level's continuation
bitmap marks the values with more chunks, and its rank directory gives their index in the next
level, so reading one value accesses only a few words per level.

Layout, little-endian: `MAGIC`, the number of levels (u32), then for each level its count and
chunk width (u32 each) and its packed chunks in u64 words. Every level but the last also stores the
bitmap in u64 words and the number of set bits before each block of `RANK_WORDS` words (u32).
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

from rarefold.llm.arrays import lengths_to_offsets

MAGIC = b"DAC1"
RANK_WORDS = 4
# Per-value overhead of one level's bitmap and rank directory, in bits.
_CONTINUATION_BITS = 1 + 32 / (64 * RANK_WORDS)


def encode(values: np.ndarray) -> bytes:
    """Encode `values` using the chunk widths that minimise the encoded size."""
    values = values.astype("<u4", copy=False)
    widths = optimal_chunk_widths(values)
    parts = [MAGIC, struct.pack("<I", len(widths))]
    for level, width in enumerate(widths, start=1):
        value_bytes = values.view(np.uint8).reshape(-1, 4)
        chunks = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
        parts += [struct.pack("<II", len(values), width), _pack_bits(chunks)]
        if level < len(widths):
            has_next_chunk = values >= 2**width
            bitmap = _pack_bits(has_next_chunk)
            ranks = lengths_to_offsets(np.bitwise_count(np.frombuffer(bitmap, "<u8")))
            parts += [bitmap, ranks[:-1:RANK_WORDS].astype("<u4").tobytes()]
            values = np.compress(has_next_chunk, values) >> width
    return b"".join(parts)


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Return the per-level chunk widths that minimise the total number of bits."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best: dict[int, tuple[float, list[int]]] = {}
    for start in reversed(range(max_bits)):
        num_values = np.count_nonzero(values >= 2**start) if start else len(values)
        splits = [
            (
                num_values * (end - start + _CONTINUATION_BITS) + cost,
                [end - start, *widths],
            )
            for end, (cost, widths) in best.items()
        ]
        best[start] = min(
            [(num_values * (max_bits - start), [max_bits - start]), *splits]
        )
    return best[0][1]


class DacReader:
    """Zero-copy, random-access reader for the output of `encode`. Decodes values on demand."""

    def __init__(self, code: bytes | memoryview) -> None:
        if bytes(code[:4]) != MAGIC:
            raise ValueError("These bytes are not directly addressable codes")
        (num_levels,), pos = struct.unpack_from("<I", code, 4), 8
        self._levels = []
        for level in range(1, num_levels + 1):
            count, width = struct.unpack_from("<II", code, pos)
            chunk_bytes = 8 * _padded_word_count(count * width)
            chunks = np.ndarray(chunk_bytes - 7, "<u8", code, pos + 8, strides=(1,))
            pos += 8 + chunk_bytes
            bitmap = np.frombuffer(
                code, "<u8", _padded_word_count(count) if level < num_levels else 0, pos
            )
            ranks = np.frombuffer(
                code, "<u4", -(-len(bitmap) // RANK_WORDS), pos + bitmap.nbytes
            )
            pos += bitmap.nbytes + ranks.nbytes
            self._levels.append(_Level(count, width, chunks, bitmap, ranks))

    def __len__(self) -> int:
        return self._levels[0].count

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at arbitrary `indices`, in constant time per value."""
        if len(indices) and not 0 <= indices.min() <= indices.max() < len(self):
            raise IndexError(f"Places must lie between 0 and {len(self) - 1}")
        return self._read(indices, 0, consecutive=False)

    def span(self, start: int, end: int) -> np.ndarray:
        """Return the values in `[start, end)`, using a single rank query per level."""
        return self._read(
            np.arange(*slice(start, end).indices(len(self))), 0, consecutive=True
        )

    def _read(self, indices: np.ndarray, depth: int, consecutive: bool) -> np.ndarray:
        level = self._levels[depth]
        values = level.chunk(indices)
        if len(level.bitmap) and len(
            continued := np.flatnonzero(level.goes_on(indices))
        ):
            if consecutive:
                next_indices = level.rank(indices[:1]) + np.arange(len(continued))
            else:
                next_indices = level.rank(indices[continued])
            values[continued] |= (
                self._read(next_indices, depth + 1, consecutive) << level.width
            )
        return values


@dataclass(frozen=True)
class _Level:
    """One encoding level. `chunks[i]` is the 64-bit word at byte offset i of the packed chunks."""

    count: int
    width: int
    chunks: np.ndarray
    bitmap: np.ndarray
    ranks: np.ndarray

    def chunk(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        shifted = self.chunks[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)
        return shifted.astype(np.uint32) & np.uint32(2**self.width - 1)

    def goes_on(self, indices: np.ndarray) -> np.ndarray:
        bitmap_bytes = self.bitmap.view(np.uint8)[indices >> 3]
        return ((bitmap_bytes >> (indices.astype(np.uint8) & 7)) & 1).view(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each index."""
        word_idx = indices >> 6
        low_mask = (np.uint64(1) << (indices & 63).view(np.uint64)) - np.uint64(1)
        set_bits = self.ranks[word_idx // RANK_WORDS].astype(np.int64)
        set_bits += np.bitwise_count(self.bitmap[word_idx] & low_mask)
        for offset in range(1, RANK_WORDS):
            in_block = word_idx % RANK_WORDS >= offset
            set_bits[in_block] += np.bitwise_count(
                self.bitmap[word_idx[in_block] - offset]
            )
        return set_bits


def _padded_word_count(num_bits: int) -> int:
    """Return the word count for `num_bits`, plus a padding word to keep 64-bit reads in bounds."""
    return num_bits // 64 + 2


def _pack_bits(bits: np.ndarray) -> bytes:
    return (
        np.packbits(bits, bitorder="little")
        .tobytes()
        .ljust(8 * _padded_word_count(bits.size), b"\0")
    )
