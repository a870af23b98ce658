"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts in a few bits per key.

A count is quantized to a level, one plus the floor of its logarithm, and the key is inserted once for every level
up to that. A lookup probes successive levels until one is absent, so it never underestimates the level.

The filter is built in shards, each sized for its own keys, so it scales with the data at a constant error rate.
All bits of an entry lie in one block, so a lookup costs one memory access per level regardless of filter size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.batches import (
    to_binary_array,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)
from headway.sources.workspace import spool

BASE = 2.0
MAX_LEVEL = 64

# Together these give a false positive rate of about 1%.
BITS_PER_ENTRY = 10
PROBES = 7
PLACE_BITS = 9
BLOCK_BYTES = 2**PLACE_BITS // 8

# Keys per probe batch, chosen so that their blocks fit in the CPU cache.
KEYS_AT_ONCE = 8_192

# Approximate number of counts per shard. Each shard is built in a single task.
SHARD_COUNTS = 2**19

PARTIAL_COUNTS = "shard long, keys binary, counts binary"


@dataclass(frozen=True)
class LogBloomFilter:
    """A materialized ``table`` with the ``bits`` of each non-empty ``shard``, and their total ``size`` in bytes."""

    table: DataFrame
    shards: int
    size: int

    def gather(self) -> tuple[np.ndarray, np.ndarray]:
        """Collect the filter's bytes and shard offsets to the driver. Check that ``size`` fits in memory first."""
        sizes = np.full(self.shards, BLOCK_BYTES)
        for shard, size in self.table.select("shard", "size").collect():
            sizes[shard] = size
        starts = lengths_to_offsets(sizes)
        bits = np.zeros(starts[-1], np.uint8)
        for shard, shard_bits in self.table.select("shard", "bits").toLocalIterator():
            bits[starts[shard] : starts[shard + 1]] = np.frombuffer(
                shard_bits, np.uint8
            )
        return bits, starts

    def answer(self, requests: DataFrame) -> DataFrame:
        """Look up packed ``levels`` for each row of ``block``, ``shard`` and packed ``keys``, partitioned by shard.

        Each shard's bits sort ahead of its requests, so any number of requests can be streamed against them.
        """
        rows = self.table.drop("size").unionByName(requests, allowMissingColumns=True)
        sorted_rows = rows.repartition("shard").sortWithinPartitions(
            "shard", F.col("bits").isNull()
        )
        return sorted_rows.mapInArrow(
            _probe_shards, "block long, shard long, levels binary"
        )


def estimate_num_shards(num_occurrences: int) -> int:
    """Return the number of shards needed for the given number of key occurrences."""
    return num_occurrences // SHARD_COUNTS + 1


def to_shard_addresses(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Convert 64-bit ``keys`` to addresses by mapping the high 32 bits to a shard id and keeping the low 32 bits."""
    return (keys >> 32) % num_shards << 32 | keys & 0xFFFFFFFF


def compute_partial_counts(keys: np.ndarray, num_shards: int) -> pa.RecordBatch:
    """Count ``keys`` and pack them into one row per shard, sorted by address (see `to_shard_addresses`)."""
    addresses, counts = np.unique(
        to_shard_addresses(keys, num_shards), return_counts=True
    )
    shard_starts = np.flatnonzero(run_start_mask(addresses >> 32))
    packed = [
        to_binary_array(
            values.astype(np.uint32), np.append(shard_starts, len(addresses))
        )
        for values in (addresses, counts)
    ]
    return pa.record_batch(
        [(addresses[shard_starts] >> 32).view(np.int64), *packed],
        ["shard", "keys", "counts"],
    )


def build_filter(partial_counts: DataFrame, num_shards: int) -> LogBloomFilter:
    """Sum the `compute_partial_counts` output of all tasks and materialize a filter of the totals."""
    table = spool(
        partial_counts.groupBy("shard").applyInArrow(
            _build_shard, "shard long, size long, bits binary"
        )
    )
    return LogBloomFilter(table, num_shards, table.agg(F.sum("size")).first()[0] or 0)


def probe(bits: np.ndarray, starts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the level of each key in an in-memory filter, or 0 if the key is absent."""
    shard_ids = ((keys >> 32) % (len(starts) - 1)).view(np.int64)
    blocks = bits.reshape(-1, BLOCK_BYTES)
    block_offsets = starts // BLOCK_BYTES
    first_blocks = block_offsets[shard_ids]
    block_counts = np.diff(block_offsets)[shard_ids].view(np.uint64)

    def filter_present(indices: np.ndarray, level: int) -> np.ndarray:
        block_ids, bit_positions = _probe_positions(
            keys[indices], np.uint64(level), block_counts[indices]
        )
        key_blocks = blocks.take(first_blocks[indices] + block_ids, axis=0)
        row_offsets = np.arange(len(indices)) * BLOCK_BYTES
        found = np.ones(len(indices), np.uint8)
        for position in bit_positions:
            found &= key_blocks.take(row_offsets + (position >> 3)) >> (
                position.astype(np.uint8) & 7
            )
        return indices[found.view(bool)]

    levels = np.zeros(len(keys), np.int8)
    active_indices = np.arange(len(keys))
    for level in range(1, MAX_LEVEL + 1):
        chunks = np.array_split(active_indices, len(active_indices) // KEYS_AT_ONCE + 1)
        active_indices = np.concatenate(
            [filter_present(chunk, level) for chunk in chunks]
        )
        if not len(active_indices):
            break
        levels[active_indices] = level
    return levels


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Convert each count to its logarithmic level."""
    return np.searchsorted(_level_lower_bounds(), counts, side="right")


def dequantize_counts(levels: np.ndarray) -> np.ndarray:
    """Convert each level to the geometric midpoint of its count range."""
    lower_bounds = _level_lower_bounds()
    return np.append(0.0, np.sqrt(lower_bounds[:-1] * (lower_bounds[1:] - 1)))[levels]


def _level_lower_bounds() -> np.ndarray:
    return BASE ** np.arange(MAX_LEVEL + 1)


def _probe_positions(
    keys: np.ndarray, levels: np.ndarray, num_blocks: np.ndarray | int
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return the block index within the shard for each key and level, and each probe's bit position in that block."""
    hashes = splitmix64(keys & 0xFFFFFFFF | levels << 32)
    bit_fields = splitmix64(hashes).view(np.int64)
    bit_positions = (
        bit_fields >> PLACE_BITS * probe_index & 2**PLACE_BITS - 1
        for probe_index in range(PROBES)
    )
    return ((hashes >> 32) * num_blocks >> 32).view(np.int64), bit_positions


def _probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard_cache: dict[int, np.ndarray] = {}
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(shard_ids)), len(batch)]
        ):
            shard = shard_ids[start]
            first_row_bits = batch["bits"][start]
            if first_row_bits.is_valid:
                shard_cache = {shard: np.frombuffer(first_row_bits.as_py(), np.uint8)}
            requests = batch[start + first_row_bits.is_valid : end]
            bits = shard_cache.get(shard, np.zeros(BLOCK_BYTES, np.uint8))
            keys = np.frombuffer(b"".join(requests["keys"].to_pylist()), np.uint32)
            offsets = lengths_to_offsets(
                pc.binary_length(requests["keys"]).to_numpy() // keys.itemsize
            )
            levels = to_binary_array(
                probe(bits, lengths_to_offsets([len(bits)]), keys.astype(np.uint64)),
                offsets,
            )
            yield requests.select(["block", "shard"]).append_column("levels", levels)


def _sum_counts_by_key(
    keys: list[np.ndarray], counts: list[np.ndarray]
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    return [unique_keys], [np.bincount(inverse, np.concatenate(counts))]


def _build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, counts = [], []
    for batch in batches:
        keys.append(np.frombuffer(b"".join(batch["keys"].to_pylist()), np.uint32))
        counts.append(np.frombuffer(b"".join(batch["counts"].to_pylist()), np.uint32))
        if sum(map(len, keys[1:])) > SHARD_COUNTS:
            keys, counts = _sum_counts_by_key(keys, counts)
    (unique_keys,), (totals,) = _sum_counts_by_key(keys, counts)
    levels = quantize_counts(totals)
    entries = np.repeat(unique_keys.astype(np.uint64), levels), concat_ranges(
        np.ones_like(levels), levels
    ).view(np.uint64)
    bits = np.zeros(
        (math.ceil(levels.sum() * BITS_PER_ENTRY / 2**PLACE_BITS), 2**PLACE_BITS), bool
    )
    block_ids, bit_positions = _probe_positions(*entries, len(bits))
    for position in bit_positions:
        bits[block_ids, position] = True
    packed = np.packbits(bits, bitorder="little").tobytes()
    yield pa.record_batch(
        {"shard": batch["shard"][:1], "size": [len(packed)], "bits": [packed]}
    )
