"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelgrade.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes in a character class to 1, others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# All non-ASCII bytes are treated as letters.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class TextBytes(NamedTuple):
    """Concatenated non-null texts, where text ``i`` is ``data[offsets[i]:offsets[i+1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBytes":
        texts = texts.cast(pa.large_binary())
        _, offsets_buffer, data = texts.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def matches(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.data.translate(table), bool)

    def cut(self, bounds: np.ndarray) -> pa.LargeBinaryArray:
        """Return zero-copy slices of the data between consecutive ``bounds``."""
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)

    def rows_at(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each byte offset."""
        return np.searchsorted(self.offsets, byte_offsets, side="right") - 1

    def code_points(self, rows: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets relative to the start of the given texts."""
        if len(rows) == 0:
            return byte_offsets
        continuations = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        starts = self.offsets[rows]
        skipped = np.searchsorted(continuations, byte_offsets) - np.searchsorted(
            continuations, starts
        )
        return byte_offsets - starts - skipped

    def runs(self, mask: np.ndarray) -> "Words":
        """Return the maximal runs of bytes selected by ``mask`` within each text."""
        continues_run = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[:-1], mask[1:], out=continues_run[1:-1])
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask > continues_run[:-1])
        ends = np.flatnonzero(mask > continues_run[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))


class Words(NamedTuple):
    """Byte ranges in ``texts``, where ranges ``offsets[i]:offsets[i+1]`` belong to text ``i``."""

    texts: TextBytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def strings(self) -> pa.LargeBinaryArray:
        """Return the bytes of each word."""
        bounds = np.zeros(2 * len(self.starts) + 1, np.int64)
        bounds[1::2], bounds[2::2] = self.starts, self.ends
        return self.texts.cut(bounds).take(np.arange(1, len(bounds), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        data = self.texts.data
        chunks = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))

        def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            content = chunks[positions] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            return mix64(content + remaining.view(np.uint64) * GOLDEN_GAMMA)

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) >> 3
        positions = np.repeat(
            self.starts[long_words], n_tail_chunks
        ) + 8 * concat_ranges(1, n_tail_chunks)
        tail_hashes = hash_chunks(
            positions, np.repeat(self.ends[long_words], n_tail_chunks) - positions
        )
        hashes[long_words] += segment_sums(
            tail_hashes, lengths_to_offsets(n_tail_chunks)
        )
        return hashes


def lower_case_words(texts: pa.Array, word_bytes: bytes) -> Words:
    """Tokenize each text into runs of a ``byte_class``, lowercasing ASCII letters only."""
    data, offsets = TextBytes.of(texts)
    lowercased = TextBytes(data.lower(), offsets)
    return lowercased.runs(lowercased.matches(word_bytes))
