"""HyperMinHash sketches: per bucket, the leading zeros and some mantissa bits of the smallest hash."""

from __future__ import annotations

import numpy as np

BANDS = 32
ROWS = 5
BUCKETS = BANDS * ROWS
MANTISSA_BITS = 6
BITS = 6 + MANTISSA_BITS

_STARTS = np.array([-(-(i << 64) // BUCKETS) for i in range(BUCKETS)], dtype=np.uint64)
_SHIFTS = np.arange(ROWS, dtype=np.uint64) * np.uint64(BITS)
#: For each bucket (column), all buckets in the order in which it borrows when it is empty, the same in every sketch.
_BORROW = np.random.Generator(np.random.PCG64(11)).permuted(np.tile(np.arange(BUCKETS)[:, None], BUCKETS), axis=0)


def registers(hashes: np.ndarray) -> np.ndarray:
    """BUCKETS registers of a non-empty sorted set of 64-bit hashes.

    The hash range is cut into equal buckets, so the smallest hash of each is
    the first at or after its start.  An empty bucket borrows from another by
    a fixed random order, which keeps the chance that two sets agree in a
    register at their Jaccard similarity.
    """
    at = np.searchsorted(hashes, _STARTS)
    ends = np.append(at[1:], len(hashes))
    full = at < ends
    value = (hashes[np.minimum(at, len(hashes) - 1)] - _STARTS) * np.uint64(BUCKETS)
    fraction, exponent = np.frexp(value.astype(np.float64) + 1)
    zeros = np.minimum(65 - exponent, 63)
    own = (zeros << MANTISSA_BITS | ((fraction - 0.5) * 2 * (1 << MANTISSA_BITS)).astype(np.int64)).astype(np.uint64)
    if not full.all():
        lender = _BORROW[full[_BORROW].argmax(0), np.arange(BUCKETS)]
        own = np.where(full, own, own[lender])
    return own


def bands(sketch: np.ndarray) -> np.ndarray:
    """The sketch as BANDS numbers, each of ROWS registers."""
    return (sketch.reshape(BANDS, ROWS) << _SHIFTS).sum(1, dtype=np.uint64).view(np.int64)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sets from their bands (rows of BANDS numbers), corrected for registers that agree by chance.

    Two different smallest hashes agree in their leading zeros with chance
    1/3, and then in the mantissa bits with chance 2^-MANTISSA_BITS.
    """
    differ = (a ^ b).view(np.uint64)[:, :, None] >> _SHIFTS & np.uint64((1 << BITS) - 1)
    equal = (differ == 0).mean((1, 2))
    chance = 1 / 3 / (1 << MANTISSA_BITS)
    return (equal - chance) / (1 - chance)


def least_estimate(threshold: float, sizes: np.ndarray) -> np.ndarray:
    """An estimate that sets of ``sizes`` elements at the threshold fall below about once in 10^9 pairs."""
    used = BUCKETS * -np.expm1(-sizes / BUCKETS)
    return threshold - 6 * np.sqrt(threshold * (1 - threshold) / used)
