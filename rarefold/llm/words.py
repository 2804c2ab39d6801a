"""Tokenize Arrow batches of text into word hashes, in chunks that bound per-task memory.

Words and shingles are compared by 64-bit hashes, with a collision probability of 2^-64 per pair.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rarefold.llm.arrays import (
    GOLDEN,
    LOW_BYTE_MASKS,
    sliding_uint64_view,
    mix64,
    lengths_to_offsets,
    ragged_range,
    run_offsets,
    segment_sums,
)
from rarefold.runtime.memory import return_free_memory
from rarefold.runtime.shipping import ship_package

CHUNK_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps `separators` to spaces."""
    source = string.ascii_uppercase + separators
    return bytes.maketrans(
        source.encode(), string.ascii_lowercase.ljust(len(source)).encode()
    )


WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
PUNCTUATION_TRANSLATION = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class Words:
    """Word hashes for a batch of texts, where text i is `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each of the given positions in `hashes`."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def by_text(self) -> list[np.ndarray]:
        """Return a view of `hashes` for each text."""
        return [
            self.hashes[start:end] for start, end in pairwise(self.offsets.tolist())
        ]


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices of about `chunk_bytes` each. A text is never split, even if larger."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[
        :-1
    ]
    return [
        slice(*bounds)
        for bounds in pairwise(run_offsets(starts // chunk_bytes).tolist())
    ]


def text_chunks(batches: Batches, chunk_bytes: int = CHUNK_BYTES) -> Batches:
    """Split `batches` into chunks by the byte size of their `text` column."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]
    return_free_memory()


def make_text_udf(
    spark: SparkSession,
    per_chunk: Callable[[pa.Array], pa.Array],
    returns: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `per_chunk` to texts. All other columns stay in the JVM."""
    ship_package(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = (texts[row_slice] for row_slice in chunk_slices(texts, chunk_bytes))
        results = pa.concat_arrays([per_chunk(chunk) for chunk in chunks])
        return_free_memory()
        return results

    return F.arrow_udf(apply_in_chunks, returns)


def text_bytes(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[bytes, np.ndarray]:
    """Wrap each text in `before` and `after`, and return the concatenated UTF-8 and its offsets."""
    before, after, separator = (
        pa.scalar(part, pa.large_string()) for part in (before, after, "")
    )
    filled = texts.cast(pa.large_string()).fill_null("")
    joined = pc.binary_join_element_wise(before, filled, after, separator)
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return data[: offsets[-1]].to_pybytes(), offsets


def split_words(texts: pa.Array, translation: bytes) -> Words:
    """Tokenize each text into word hashes. A null text has no words.

    `translation` is `WHITESPACE_TRANSLATION` or `PUNCTUATION_TRANSLATION`.
    """
    data, text_offsets = text_bytes(texts, after=" ")
    data = data.translate(translation)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != ord(" "), prepend=False)
    )
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]

    # Hash words in 8-byte blocks. Most words fit in the first block.
    blocks = sliding_uint64_view(data)
    hashes = mix64(blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64) * GOLDEN
    long_words = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_words] - 1) // 8
    word_ids = np.repeat(long_words, n_tail_blocks)
    offsets = 8 * ragged_range(np.ones_like(n_tail_blocks), n_tail_blocks)
    tails = (
        blocks[starts[word_ids] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - offsets, 8)]
    )
    hashes[long_words] += segment_sums(
        mix64(mix64(tails) + offsets.view(np.uint64)), lengths_to_offsets(n_tail_blocks)
    )
    return Words(hashes, np.searchsorted(starts, text_offsets))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` consecutive values."""
    count = max(len(hashes) - width + 1, 0)
    windows = hashes[:count].copy()
    for shift in range(1, width):
        windows *= GOLDEN
        windows += hashes[shift : shift + count]
    return mix64(windows)


def shingle_sets(texts: pa.Array, width: int) -> Words:
    """Return each text's sorted, distinct `width`-word shingle hashes.

    A text with at least one word but fewer than `width` yields a single shingle.
    """
    words = split_words(texts, WHITESPACE_TRANSLATION)
    lengths = np.diff(words.offsets)
    # Zero-pad short texts to one full window. A zero marks an absent word.
    padded_lengths = np.where(lengths > 0, np.maximum(lengths, width), 0)
    padded = np.insert(
        words.hashes, np.repeat(words.offsets[1:], padded_lengths - lengths), 0
    )
    counts = np.maximum(padded_lengths - width + 1, 0)
    window_starts = ragged_range(lengths_to_offsets(padded_lengths)[:-1], counts)
    shingles = Words(
        window_hashes(padded, width)[window_starts], lengths_to_offsets(counts)
    )
    for text_shingles in shingles.by_text():
        text_shingles.sort()
    is_new = np.ones(len(window_starts), bool)
    is_new[1:] = shingles.hashes[1:] != shingles.hashes[:-1]
    is_new[shingles.offsets[:-1][counts > 0]] = True
    return Words(shingles.hashes[is_new], lengths_to_offsets(is_new)[shingles.offsets])
