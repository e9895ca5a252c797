"""Detection of periodic runs: stretches of text that repeat the same words again and again."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from saleslake.llm.text import chunks, mix

MIN_WORDS = 12
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"

_STEP = np.uint64(0x9E3779B97F4A7C15)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

Run = tuple[int, int, int]


def segments_that_may_repeat(words: np.ndarray, edges: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of ``words`` that may hold a run.

    ``edges`` are the places where texts begin and end.  A run holds each of its
    words at least twice, so a word that occurs once in a segment is in none and
    splits it.  The parts are split again until nothing changes.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = np.flatnonzero(words[order[1:]] == words[order[:-1]])
    before, after = np.full(n, -1), np.full(n, n)
    before[order[again + 1]] = order[again]
    after[order[again]] = order[again + 1]
    starts, ends = edges[:-1], edges[1:]
    stable = [(starts[:0], ends[:0])]
    while True:
        enough = ends - starts >= min_words
        starts, ends = starts[enough], ends[enough]
        if not len(starts):
            break
        sizes = ends - starts
        first = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(starts - first, sizes)
        lone = (before[at] < np.repeat(starts, sizes)) & (after[at] >= np.repeat(ends, sizes))
        split = np.logical_or.reduceat(lone, first)
        stable.append((starts[~split], ends[~split]))
        cuts = at[lone]
        starts, ends = np.sort(np.concatenate([starts[split], cuts + 1])), np.sort(np.concatenate([cuts, ends[split]]))
    starts, ends = (np.concatenate(x) for x in zip(*stable, strict=True))
    order = np.argsort(starts)
    return starts[order], ends[order]


def _agree_until(words: np.ndarray, at: int, lag: int) -> int:
    """The first place from ``at`` on whose word isn't repeated ``lag`` words later."""
    end, size = len(words) - lag, 64
    while at < end:
        stop = min(at + size, end)
        differ = np.flatnonzero(words[at:stop] != words[at + lag : stop + lag])
        if len(differ):
            return at + int(differ[0])
        at, size = stop, 2 * size
    return end


def runs_of_segment(words: np.ndarray, min_words: int = MIN_WORDS) -> list[Run]:
    """(start, length, period) of each maximal run in ``words``, by start and period.

    A run with period q has at least ``min_words`` words and at least two
    periods.  Lags are scanned from the smallest.  The words of a run agree with
    those one lag later over so long a stretch that it is enough to compare
    short grams at steps of about the lag; where two agree, the stretch is
    followed both ways.  That keeps the scan near n log n for n words.
    """
    n = len(words)
    gram = min_words // 2
    backward = words[::-1]
    grams = mix(words.astype(np.uint64))
    hashes = grams[: n - gram + 1].copy()
    for k in range(1, gram):
        hashes = hashes * _STEP + grams[k : k + n - gram + 1]
    runs: list[Run] = []
    wide: list[Run] = []
    for lag in range(1, n // 2 + 1):
        needed = max(min_words, 2 * lag)
        if needed > n:
            break
        step = needed - lag - gram + 1
        hits = np.flatnonzero(hashes[: len(hashes) - lag : step] == hashes[lag::step])
        if not len(hits):
            continue
        hits *= step
        wide = [r for r in wide if r[1] >= lag + gram]
        k = 0
        while k < len(hits):
            at = int(hits[k])
            # A run whose period divides the lag and that holds this whole stretch is the run itself.
            known = next((s + m - lag for s, m, p in wide if lag % p == 0 and s <= at and at + lag + gram <= s + m), None)
            if known is None:
                stop = _agree_until(words, at, lag)
                start = n - lag - _agree_until(backward, n - lag - at, lag)
                if stop - start + lag >= needed:
                    runs.append((start, stop - start + lag, lag))
                    wide.append(runs[-1])
                known = stop
            k = max(k + 1, int(np.searchsorted(hits, known)))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _detect(schema: list[str], min_words: int):
    def detect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            texts = [(t or b"").split() for t in part.column("text").cast(pa.binary()).to_pylist()]
            edges = np.cumsum([0, *map(len, texts)])
            ids: defaultdict[bytes, int] = defaultdict()
            ids.default_factory = ids.__len__
            words = np.fromiter((ids[w] for t in texts for w in t), np.int64, int(edges[-1]))
            found: list[list[Run]] = [[] for _ in texts]
            for start, end in zip(*(x.tolist() for x in segments_that_may_repeat(words, edges, min_words)), strict=True):
                row = int(np.searchsorted(edges, start, side="right")) - 1
                found[row] += [(start - int(edges[row]) + s, m, p) for s, m, p in runs_of_segment(words[start:end], min_words)]
            left = []
            for text, runs in zip(texts, found, strict=True):
                keep = np.ones(len(text), dtype=bool)
                for start, length, period in runs:
                    keep[start + period : start + length] = False
                left.append(b" ".join([w for w, k in zip(text, keep.tolist(), strict=True) if k] if runs else text).decode())
            rows = [[{"start": s, "length": m, "period": p} for s, m, p in runs] for runs in found]
            new = {"runs": pa.array(rows, pa.list_(_RUN)), "collapsed": pa.array(left, pa.string())}
            yield pa.RecordBatch.from_arrays([new[c] if c in new else part.column(c) for c in schema], names=schema)

    return detect


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` (text and any other columns) with the periodic runs of each text.

    Adds ``runs``, by start and period, and ``collapsed``: the words of the
    text, joined by single spaces, without those that any run has after its
    first period.  Columns of these names are replaced.  A run is a stretch of
    words in which each word equals the one ``period`` words later, for the
    smallest such period; it has at least ``min_words`` words and two periods,
    and no word beside it continues it.  Words are separated by white space and
    compared exactly.  A null text, or one without a word, has no runs and
    collapses to an empty text.  Each row is judged by itself, so repeated rows
    give equal results.
    """
    result = docs.drop("runs", "collapsed").withColumns({"runs": F.lit(None).cast(RUNS), "collapsed": F.lit("")}).schema
    return docs.drop("runs", "collapsed").mapInArrow(_detect(result.names, min_words), result)
