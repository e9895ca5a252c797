"""Text helpers that run inside tasks: bounded chunks, byte classes, word hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches that hold at most ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if held and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit moves every output bit."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_1
    h = (h ^ (h >> np.uint64(27))) * _MIX_2
    return h ^ (h >> np.uint64(31))


def code_table(seed: int) -> np.ndarray:
    """One odd 64-bit value for each byte value, fixed by the seed."""
    return mix(np.arange(1, 257, dtype=np.uint64) * _STEP + np.uint64(seed)) | np.uint64(1)


_CODES = code_table(1)
_BASE = 0x5851F42D4C957F2D


def lower_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


_LOWER = lower_table()
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[list(SPACES)] = False


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each white-space separated word, A-Z taken as a-z."""
    return hashes_and_starts(text)[0]


def hashes_and_starts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """``word_hashes`` and the byte at which each word starts."""
    data = np.frombuffer(text, dtype=np.uint8)
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    if not len(edges):
        return np.empty(0, dtype=np.uint64), edges
    lengths = edges[1::2] - edges[::2]
    first = np.cumsum(lengths) - lengths
    offsets = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    powers = np.full(int(lengths.max()), _BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    return mix(np.add.reduceat(_CODES[_LOWER[data[inside]]] * powers[offsets], first)), edges[::2]


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words; a shorter text is one run; no word, no run."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    h = words[:count].copy()
    for k in range(1, size):
        h = h * _STEP + words[k : k + count]
    return np.unique(mix(h))
