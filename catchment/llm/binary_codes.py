"""Randomised binary quantisation of unit vectors for estimating cosine similarity.

A unit vector is randomly rotated and quantised to its signs. Dividing the signs by a correction
factor, which measures how well they fit the vector, and inverting the rotation gives an unbiased
estimate with a known error (Gao and Long, RaBitQ, SIGMOD 2024). Each vector is encoded under two
independent rotations, so one vector's first code and another's second code also give an unbiased
estimate of their cosine similarity, without needing either original vector.

Each sign bit is also a random-hyperplane locality-sensitive hash (LSH). A few bits of the codes
identify a bucket that similar vectors are likely to share, and using several hash tables keeps
the false negative rate low.
"""

from __future__ import annotations

import math
from functools import cached_property

import numpy as np

# Low-dimensional vectors are rotated up to this size, or their bounds would be too loose to prune.
_MIN_BITS = 256
# Allows for rounding error in single-precision estimates.
_ROUNDING_TOLERANCE = 1e-4


def tables_needed(threshold: float, bits: int, miss_rate: float) -> int:
    """Return the number of LSH tables needed, given ``bits`` bits per bucket key.

    A pair with cosine similarity ``threshold`` is missed with probability at most ``miss_rate``.
    """
    total_bits = 2 * _MIN_BITS
    flip_prob = math.acos(threshold) / math.pi
    matches = np.arange(total_bits + 1)
    log_binom = np.array([math.log(math.comb(total_bits, count)) for count in matches])
    pmf = np.exp(
        log_binom
        + matches * math.log1p(-flip_prob)
        + (total_bits - matches) * math.log(flip_prob)
    )
    draws = np.arange(bits)
    miss_prob = 1 - np.prod(
        np.maximum(matches[:, None] - draws, 0) / (total_bits - draws), axis=1
    )
    num_tables = 1
    while pmf @ miss_prob**num_tables > miss_rate:
        num_tables += 1
    return num_tables


class BinaryEncoder:
    """Encodes vectors of dimension ``length`` as binary codes, deterministically for a given seed."""

    def __init__(self, length: int, seed: int):
        self._length, self._seed = length, seed
        self._bits = max(_MIN_BITS, 64 * math.ceil(length / 64))

    @cached_property
    def _rotations(self) -> np.ndarray:
        rng = np.random.default_rng([self._seed, self._length])
        q, r = np.linalg.qr(rng.standard_normal((2, self._bits, self._length)))
        return (q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None]).astype(
            np.float32
        )

    def quantise(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's two codes, bit-packed together, and its inner product with each."""
        rotated = (
            unit_vectors.astype(np.float32)
            @ self._rotations.reshape(-1, self._length).T
        )
        factors = abs(rotated).reshape(len(unit_vectors), 2, -1).sum(2) / math.sqrt(
            self._bits
        )
        return np.packbits(rotated > 0, axis=1), factors

    def estimates(self, codes: np.ndarray, factors: np.ndarray) -> list[np.ndarray]:
        """Return two estimates of the vectors, decoded from their first and second codes."""
        signs = np.hsplit(np.unpackbits(codes, axis=1) * np.float32(2) - 1, 2)
        return [
            code_signs @ rotation / (factor[:, None] * math.sqrt(self._bits))
            for code_signs, rotation, factor in zip(signs, self._rotations, factors.T)
        ]

    def error_bounds(
        self, factors: np.ndarray, cosine: float, num_stddevs: float
    ) -> np.ndarray:
        """Bound the error in the inner product of each first estimate with any second estimate.

        The bounds are computed at the given ``cosine``. The error is smaller at higher cosines.
        """
        first_var, second_var = (np.maximum(factors**-2 - 1, 0) / (self._bits - 1)).T
        max_second_var = second_var.max()
        variance = (1 - cosine**2) * (
            first_var + max_second_var
        ) + first_var * max_second_var * (self._length - 1)
        return num_stddevs * np.sqrt(variance) + _ROUNDING_TOLERANCE

    def buckets(self, codes: np.ndarray, num_tables: int, bits: int) -> np.ndarray:
        """Return each code's bucket id in the first ``num_tables`` LSH tables, one row per table."""
        rng = np.random.default_rng(self._seed)
        signs = np.unpackbits(codes, axis=1)
        buckets = np.empty((num_tables, len(codes)), np.int64)
        for table in buckets:
            table[:] = signs[
                :, rng.permutation(2 * self._bits)[:bits]
            ] @ 2 ** np.arange(bits)
        return buckets
