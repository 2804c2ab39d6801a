"""Tokenize texts using a tokenizer file that every executor can read.

Byte-level BPE never merges a word with the whitespace, period or comma that follows it. Texts are
therefore split at those boundaries and each distinct piece is tokenized once per worker, which
produces the same ids many times faster.
"""

from __future__ import annotations

import os
from array import array
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rarefold.llm.words import text_bytes

# The cache keeps the first pieces it sees, which include the frequent ones. It is cleared once
# misses total several times its capacity, in case the input distribution has shifted. It uses two
# Arrow arrays, as Python objects would take four times the memory in a worker reused across tasks.
CACHE_BYTES = 28 << 20
_STALE_BYTES = 8 * CACHE_BYTES
_ENTRY_BYTES = 16
_PROBE_TEXT = "It's 12  words,\n\n or so: Über-long \t<b>ones</b> 'll do.Or ."


def tokenizer_file(name: str) -> str:
    """Return the path of a tokenizer file under the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoding:
    """A `tokenizers` file, used without special tokens, and the end-of-document token id."""

    path: str
    end_id: int

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. Null or empty text yields only the end id."""
        ids, offsets = _get_encoder(self.path).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def serialize_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each slice of `ids` as one binary value of little-endian uint32 integers."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class _PieceEncoder:
    def __init__(self, path: str) -> None:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        # Some tokenizers merge a newline with the preceding text; non-byte-level ones need whole texts.
        self._cut_before = (
            b" .,\n" if "ByteLevel" in repr(self._tokenizer.pre_tokenizer) else b""
        )
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([*added_tokens, _PROBE_TEXT])
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        while (
            self._cut_before
            and self.encode(pa.array([probe]))[0].tolist() != expected_ids
        ):
            self._cut_before = self._cut_before[:-1]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_starts = text_bytes(texts)
        is_boundary = np.append(_word_ends(data, self._cut_before), False)
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
        pieces = pieces.dictionary_encode()
        _, piece_offsets, ids = (
            self._ids_of(pieces.dictionary).take(pieces.indices).buffers()
        )
        first_pieces = np.searchsorted(boundaries, text_starts)
        offsets = (
            np.frombuffer(piece_offsets, np.int64, len(boundaries))[first_pieces] // 4
        )
        return np.frombuffer(ids, np.uint32, offsets[-1]), offsets

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_binary()
        )
        self._missed_bytes = 0

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        if self._missed_bytes > _STALE_BYTES:
            self._forget()
        # Build the hash table on the distinct pieces (the smaller side) and probe with the cache.
        piece_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        hits = np.flatnonzero(piece_indices >= 0)
        cache_indices[piece_indices[hits]] = hits
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._ids) + np.arange(len(misses))
        encoded = self._tokenizer.encode_batch_fast(
            misses.to_numpy(zero_copy_only=False).tolist(), add_special_tokens=False
        )
        new_ids = pa.array(
            [array("I", encoding.ids).tobytes() for encoding in encoded],
            pa.large_binary(),
        )
        ids = pa.concat_arrays([self._ids, new_ids])
        entry_sizes = _ENTRY_BYTES + sum(
            pc.binary_length(part).to_numpy() for part in (misses, new_ids)
        )
        if num_to_cache := np.count_nonzero(
            self._missed_bytes + entry_sizes.cumsum() <= CACHE_BYTES
        ):
            self._pieces = pa.concat_arrays([self._pieces, misses[:num_to_cache]])
            self._ids = pa.concat_arrays([self._ids, new_ids[:num_to_cache]])
        self._missed_bytes += entry_sizes.sum()
        return ids.take(cache_indices)


def _word_ends(data: bytes, delimiters: bytes) -> np.ndarray:
    """Mark definite word ends: whitespace after non-whitespace, or punctuation after a letter."""
    padded = np.frombuffer(bytes(3) + data, np.uint8)
    current = padded[3:]
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # Non-ASCII whitespace is two UTF-8 bytes starting with 0xC2, or three starting with 0xE1-0xE3.
    maybe_whitespace = (prev1 <= 0x20) | (prev2 == 0xC2) | (prev3 - np.uint8(0xE1) < 3)
    is_letter = (prev1 | 0x20) - np.uint8(ord("a")) < 26
    is_word_end = np.zeros(len(data), bool)
    for delimiter in delimiters:
        is_word_end |= (current == delimiter) & (
            is_letter if delimiter > 0x20 else ~maybe_whitespace
        )
    return is_word_end


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _PieceEncoder:
    return _PieceEncoder(path)
