"""Read-only tables mapping 64-bit hashes to rows of counts, as memory-mapped sorted arrays.

A table is a folder with one file per shard. Each shard's hashes are sorted and bucketed by prefix.
A directory holds the bucket offsets, so only the bits after the prefix are stored. Rows of counts
have low cardinality and are dictionary-encoded. Each n-gram takes 5 to 7 bytes.
"""

from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelgrade.llm.arrays import combine_hashes, run_offsets
from reelgrade.llm.blocks import hashes_to_shards
from reelgrade.llm.shared_files import mmap_file, write_file_atomically

_HASHES_PER_BUCKET = 16
# Linux limits each process to about 65,000 memory mappings.
_MAX_MAPPED_SHARDS = 30_000


class Shard(NamedTuple):
    """Bucket ``b`` holds ``keys[directory[b]:directory[b+1]]``; key ``i`` maps to row ``codes[i]``."""

    directory: np.ndarray
    keys: np.ndarray
    codes: np.ndarray
    rows: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's index, or -1 if absent. The shard bits must already be shifted out."""
        if len(self.keys) == 0:
            return np.full(len(hashes), -1)
        buckets, keys = _split_hashes(hashes, len(self.directory) - 1, self.keys.dtype)
        indices = self.directory[buckets].astype(np.int64)
        last_indices = self.directory[buckets + 1].astype(np.int64) - 1
        for bit in reversed(
            range(int((last_indices - indices).max(initial=0)).bit_length())
        ):
            probes = np.minimum(indices + (1 << bit), last_indices)
            np.maximum(indices, probes * (self.keys[probes] <= keys), out=indices)
        found = (indices <= last_indices) & (
            self.keys.take(indices, mode="clip") == keys
        )
        return np.where(found, indices, -1)


def _split_hashes(
    hashes: np.ndarray, n_buckets: int, key_dtype
) -> tuple[np.ndarray, np.ndarray]:
    bucket_bits = n_buckets.bit_length() - 1
    keys = hashes << bucket_bits >> (64 - 8 * np.dtype(key_dtype).itemsize)
    return hashes_to_shards(hashes, bucket_bits), keys.astype(key_dtype)


class HashTable(NamedTuple):
    """A table stored in ``folder`` with ``2 ** bits`` shards and ``width`` counts per hash.

    With ``key_bytes=4``, the false positive rate is about one in 300 million lookups.
    With ``key_bytes=8``, full hashes are compared.
    """

    folder: str
    bits: int
    width: int
    key_bytes: int = 4

    def write_shard(
        self, shard_id: int, hashes: np.ndarray, counts: np.ndarray
    ) -> None:
        """Write a shard's hashes and count columns. Hashes must be distinct and sorted ascending."""
        n_buckets = 1 << (len(hashes) // _HASHES_PER_BUCKET).bit_length()
        buckets, keys = _split_hashes(
            hashes << self.bits, n_buckets, f"u{self.key_bytes}"
        )
        directory = np.searchsorted(buckets, np.arange(n_buckets + 1))
        row_hashes = np.zeros(len(hashes), np.uint64)
        for column in counts:
            row_hashes = combine_hashes(row_hashes, column)
        codes = pa.array(row_hashes).dictionary_encode().indices.to_numpy()
        rows = np.zeros((codes.max(initial=-1) + 1, self.width), np.int64)
        rows[codes] = counts.T

        arrays = _downcast(directory), keys, _downcast(codes), _downcast(rows.ravel())
        columns = [
            pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays
        ]
        sink = pa.BufferOutputStream()
        batch = pa.record_batch(columns, names=Shard._fields)
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)
        write_file_atomically(self._file(shard_id), sink.getvalue())

    def shard(self, shard_id: int) -> Shard:
        """Return a shard's arrays as views of its memory-mapped file."""
        return _mmap_shard(self._file(shard_id), self.width)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row of counts for each hash, or zeros if the hash is absent."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        rows = np.zeros((len(unique_hashes), self.width), np.int64)
        shard_ids = hashes_to_shards(unique_hashes, self.bits)
        for start, end in pairwise(run_offsets(shard_ids).tolist()):
            shard = self.shard(shard_ids[start])
            indices = shard.find(unique_hashes[start:end] << self.bits)
            found = np.flatnonzero(indices >= 0)
            rows[start + found] = shard.rows.take(shard.codes[indices[found]], axis=0)
        return rows.take(inverse, axis=0)

    def _file(self, shard_id: int) -> str:
        return f"{self.folder}/{shard_id:08d}.arrow"


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


@lru_cache(_MAX_MAPPED_SHARDS)
def _mmap_shard(uri: str, width: int) -> Shard:
    columns = pa.ipc.open_file(mmap_file(uri)).get_batch(0).columns
    directory, keys, codes, rows = (column.values.to_numpy() for column in columns)
    return Shard(directory, keys, codes, rows.reshape(-1, width))
