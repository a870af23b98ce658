"""Word shingle sets stored as sorted 64-bit hashes: construction, Chosen Path hashing and intersection."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from headway.llm.batches import (
    run_start_mask,
    splitmix64,
    split_words,
    iter_text_slices,
)

# Approximate limit on the number of elements in dense intermediate arrays, regardless of text length.
CELLS = 2**21

PARITY_BITS = 2_048


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the distinct ``width``-word shingle hashes of each ASCII-lowercased text.

    A text with fewer than ``width`` words has a single shingle, or none if it has no words.
    """
    for text_slice in iter_text_slices(texts):
        words = split_words(pc.ascii_lower(texts[text_slice]))
        word_hashes = shingle_hashes = words.vocabulary_hashes()[words.codes]
        for shift in range(1, width):
            shingle_hashes = splitmix64(shingle_hashes[:-1]) + word_hashes[shift:]
        shingle_hashes = splitmix64(shingle_hashes)
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= width:
                sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
                yield sorted_hashes[run_start_mask(sorted_hashes)]
            else:
                yield np.array(
                    (
                        [xxhash.xxh3_64_intdigest(word_hashes[start:end])]
                        if end > start
                        else []
                    ),
                    np.uint64,
                )


def path_hash_multipliers(
    nodes: np.ndarray, n_branches: int, n_tokens: int
) -> np.ndarray:
    """Return the odd multipliers of the hash functions that select MinHash tokens for each branch of each tree node."""
    seeds = splitmix64(np.arange(1, n_branches * n_tokens + 1, dtype=np.uint64))
    return (splitmix64(nodes.view(np.uint64)[:, None] + seeds) | np.uint64(1)).reshape(
        -1, n_tokens
    )


def child_nodes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the set's child node on each branch. Two sets share a child if all their MinHash tokens match."""
    chunk_size = max(1, CELLS // multipliers.size)
    chunks = (
        shingles[start : start + chunk_size]
        for start in range(0, len(shingles), chunk_size)
    )
    min_hashes = np.minimum.reduce(
        [(multipliers[..., None] * chunk).min(axis=-1) for chunk in chunks]
    )
    return splitmix64(min_hashes ^ multipliers).sum(axis=1).view(np.int64)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Return a bitmap of which of the `PARITY_BITS` hash buckets contain an odd number of shingles."""
    return np.packbits(
        np.bincount((shingles % PARITY_BITS).view(np.int64), minlength=PARITY_BITS) % 2
    ).tobytes()


def symmetric_difference_lower_bound(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return guaranteed lower bounds on the pairwise symmetric difference sizes, from two parity sketch matrices."""
    return np.array(
        [np.bitwise_count(right ^ sketch).sum(axis=1) for sketch in left], np.int64
    )


def intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes of the sets indexed by ``left`` and ``right`` as a matrix product.

    Entries that pair a set with itself are not valid, because elements unique to one set are dropped.
    """
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    is_first = run_start_mask(elements[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    set_ids = set_ids[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    sizes = np.zeros((len(left), len(right)), np.int64)
    chunk_size = max(1, CELLS // len(sets))
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(columns // chunk_size)), len(columns)]
    ):
        incidence = np.zeros((len(sets), columns[end - 1] % chunk_size + 1), np.float32)
        incidence[set_ids[start:end], columns[start:end] % chunk_size] = 1
        sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return sizes
