"""Shuffle billions of small integer records as compressed blocks instead of individual rows.

Records are assigned to shards by the leading bits of a hash. Each task emits one block per shard
per batch, and Spark groups the blocks by shard. Each record therefore takes only a few bytes, and
the JVM never processes individual records.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrade.llm.arrays import lengths_to_offsets, run_offsets
from reelgrade.llm.batches import release_unused_memory
from reelgrade.sources.storage import shuffle_partitions

BLOCK_SCHEMA = "shard long, n_records long, block binary"

Columns = Sequence[np.ndarray]


def shard_bits(n_records: int, records_per_shard: int) -> int:
    """Return the number of leading hash bits needed for shards of at most the given size."""
    return (max(n_records - 1, 0) // records_per_shard).bit_length()


def hashes_to_shards(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Map each unsigned hash to its shard id."""
    return (hashes >> (64 - n_bits)).view(np.int64)


def pack_blocks(shards: np.ndarray, columns: Columns) -> pa.RecordBatch:
    """Pack 64-bit records, already sorted by shard, into one compressed block per shard.

    Small non-negative values compress best. The first column is delta-encoded, so it is smallest
    when sorted in ascending order within each shard.
    """
    offsets = run_offsets(shards)
    deltas = np.diff(columns[0].view(np.int64), prepend=0)
    deltas[offsets[:-1]] = columns[0].view(np.int64)[offsets[:-1]]
    planes = [_byte_planes(column) for column in (deltas, *columns[1:])]
    header = bytes([len(planes), *map(len, planes)])
    compressor = zstandard.ZstdCompressor(level=1)

    def compress_block(start: int, end: int) -> bytes:
        # Flush a zstd block after each byte plane so it gets its own entropy coding.
        stream = compressor.compressobj(sum(header[1:]) * (end - start))
        parts = [header]
        for column_planes in planes:
            for plane in column_planes:
                parts.append(stream.compress(plane[start:end]))
                parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        return b"".join([*parts, stream.flush()])

    blocks = pa.array(
        [compress_block(*bounds) for bounds in pairwise(offsets.tolist())], pa.binary()
    )
    return pa.record_batch(
        {"shard": shards[offsets[:-1]], "n_records": np.diff(offsets), "block": blocks}
    )


def _byte_planes(column: np.ndarray) -> np.ndarray:
    """Split values into byte planes, least significant first, dropping all-zero high planes."""
    values = np.ascontiguousarray(column).view(np.uint64)
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width].T)


def unpack_blocks(blocks: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Decompress one or more blocks into signed 64-bit columns."""
    offsets = lengths_to_offsets(blocks["n_records"].to_numpy()).tolist()
    payloads = blocks["block"].to_pylist()
    n_columns = payloads[0][0]
    columns = np.zeros((n_columns, offsets[-1]), np.int64)
    column_bytes = columns.view(np.uint8).reshape(*columns.shape, 8)
    decompressor = zstandard.ZstdDecompressor()
    for payload, (start, end) in zip(payloads, pairwise(offsets)):
        data = decompressor.decompress(payload[n_columns + 1 :])
        widths = payload[1 : n_columns + 1]
        planes = iter(np.frombuffer(data, np.uint8).reshape(sum(widths), end - start))
        for column_idx, width in enumerate(widths):
            for byte_idx in range(width):
                column_bytes[column_idx, start:end, byte_idx] = next(planes)
        np.cumsum(columns[0, start:end], out=columns[0, start:end])
    return columns


def reduce_shards(
    blocks_df: DataFrame,
    schema: str,
    reduce_fn: Callable[[int, np.ndarray], pa.RecordBatch],
) -> DataFrame:
    """Call ``reduce_fn`` with each non-empty shard's id and columns. Record order is undefined."""

    def reduce_group(group: pa.Table) -> pa.Table:
        result = reduce_fn(group["shard"][0].as_py(), unpack_blocks(group))
        release_unused_memory()
        return pa.Table.from_batches([result])

    # Blocks are small but expensive to process, so AQE must not coalesce the partitions.
    n_partitions = shuffle_partitions(blocks_df.sparkSession)
    return (
        blocks_df.repartition(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(reduce_group, schema)
    )


def pad_with_empty_blocks(
    blocks_df: DataFrame, n_bits: int, n_columns: int
) -> DataFrame:
    """Add an empty block for each shard so that ``reduce_shards`` processes every shard."""
    empty_block = bytes([n_columns, *[0] * n_columns]) + zstandard.compress(b"")
    shards_df = blocks_df.sparkSession.range(2**n_bits)
    return blocks_df.union(shards_df.select("id", F.lit(0), F.lit(empty_block)))
