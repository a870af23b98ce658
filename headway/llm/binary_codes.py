"""Randomly rotated binary codes with unbiased cosine similarity estimates (RaBitQ; Gao and Long, 2024).

A vector's code is the sign bits of its rotated unit vector, and its correction factor is the cosine similarity
between the two. The dot product of a query and the code, divided by that factor, estimates the query's cosine
similarity to the vector. Queries are quantized to four bits with stochastic rounding to keep the estimate unbiased.
"""

import math

import numpy as np

# Probability that a pair at the similarity threshold falls outside its confidence bound.
BOUND_FAILURE_PROB = 1e-9

_MIDDLE_LEVEL = 7.5


def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Sample an orthogonal matrix uniformly at random."""
    q, r = np.linalg.qr(
        np.random.default_rng([seed, 0]).normal(size=(dimensions, dimensions))
    )
    return (q * np.sign(np.diag(r))).astype(np.float32)


def quantize(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed sign bits and correction factors of rotated unit vectors."""
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / math.sqrt(
        rotated.shape[1]
    )


def quantize_queries(rotated: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Quantize rotated unit vectors to 4-bit levels, packed two per byte; also return each vector's step size."""
    step_sizes = np.abs(rotated).max(axis=1) / _MIDDLE_LEVEL
    dither = np.random.default_rng([seed, 2]).random(rotated.shape[1])
    levels = (
        (rotated / step_sizes[:, None] + _MIDDLE_LEVEL + dither)
        .clip(0, 15)
        .astype(np.uint8)
    )
    levels = np.pad(levels, [(0, 0), (0, rotated.shape[1] % 2)])
    return levels[:, ::2] << 4 | levels[:, 1::2], step_sizes


def estimate_cosines(
    queries: np.ndarray,
    step_sizes: np.ndarray,
    codes: np.ndarray,
    factors: np.ndarray,
    dimensions: int,
) -> np.ndarray:
    """Estimate cosine similarities between quantized queries (rows) and quantized vectors (columns)."""
    levels = np.stack([queries >> 4, queries & 15], axis=2).reshape(
        len(queries), 2 * queries.shape[1]
    )
    dequantized = (
        levels[:, :dimensions].astype(np.float32) - _MIDDLE_LEVEL
    ) * step_sizes[:, None]
    signs = np.unpackbits(codes, axis=1, count=dimensions).astype(np.float32) * 2 - 1
    return dequantized @ (signs.T / (factors * math.sqrt(dimensions)))


def compute_error_bounds(
    max_step_size: float, factors: np.ndarray, dimensions: int, min_cosine: float
) -> np.ndarray:
    """Bound the underestimation error for pairs whose true cosine similarity is at least ``min_cosine``.

    Each bound fails with probability at most `BOUND_FAILURE_PROB`.
    """
    code_variance = (
        np.maximum(1 - factors**2, 0) * (1 - min_cosine**2) / max(dimensions - 1, 1)
    )
    return (
        np.sqrt(
            -2 * math.log(BOUND_FAILURE_PROB) * (code_variance + max_step_size**2 / 4)
        )
        / factors
    )
