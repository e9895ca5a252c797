"""Bucket identifiers of byte strings at every position of a text, refined from shorter ones."""

from __future__ import annotations

from functools import cache

import numpy as np

from saleslake.llm.text import code_table, mix

GRAM = 100
LENGTH = 200

_CODES = code_table(2)
_BASE = 0x5851F42D4C957F2D
_STEP = np.uint64(0x9E3779B97F4A7C15)
_POSITION = np.uint64((1 << 24) - 1)
#: String starts per segment; positions inside one fit the low bits of _POSITION.
SEGMENT = 1 << 20


@cache
def _powers(base: int) -> np.ndarray:
    values = np.full(SEGMENT + LENGTH + 1, base, dtype=np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


class Buckets:
    """Identifiers of the strings that start in ``raw``, a segment of LENGTH to SEGMENT + LENGTH bytes.

    ``gram[i]`` identifies the GRAM bytes from i on.  Identifiers are hashes:
    equal strings get equal ones in every task, so no global order is needed.
    """

    def __init__(self, raw: bytes | memoryview):
        data = np.frombuffer(raw, dtype=np.uint8)
        self.count = len(data) - LENGTH + 1
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * _powers(_BASE)[: len(data)], out=self.sums[1:])
        self.gram = mix((self.sums[GRAM:] - self.sums[:-GRAM]) * self._shift(0, len(data) - GRAM + 1))

    @staticmethod
    def _shift(start: int, stop: int) -> np.ndarray:
        return _powers(pow(_BASE, -1, 1 << 64))[start:stop]

    def strings(self, starts: np.ndarray) -> np.ndarray:
        """Identifiers of the LENGTH bytes from each start on.

        A bucket of GRAM bytes is refined by the bucket found at the later
        offset where the string's last GRAM bytes begin.
        """
        return mix(self.gram[starts] * _STEP + self.gram[starts + LENGTH - GRAM])

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs of string starts that share an anchor: first start, count, anchor, and identifier of the run's bytes.

        The anchor of a string is its gram with the smallest identifier, the
        leftmost if several are equal, so equal strings anywhere have equal
        anchors at the same place.
        """
        window = LENGTH - GRAM + 1
        least = (self.gram & ~_POSITION) | np.arange(len(self.gram), dtype=np.uint64)
        width = 1
        while 2 * width <= window:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: self.count], least[window - width : window - width + self.count])
        anchor = (least & _POSITION).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        size = np.diff(np.append(first, self.count))
        bytes_of_run = (self.sums[first + size + LENGTH - 1] - self.sums[first]) * _powers(pow(_BASE, -1, 1 << 64))[first]
        return first, size, self.gram[anchor[first]], mix(bytes_of_run + size.astype(np.uint64) * _STEP)
