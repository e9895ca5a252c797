"""Benchmark decontamination: suffix arrays over training text, searched for every benchmark suffix."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from saleslake.llm.scratch import Scratch
from saleslake.llm.text import chunks

WINDOW = 13
BLOCK_BYTES = 8 << 20

# Everything that separates words: ASCII other than digits and letters.  A-Z become a-z.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


class BenchmarkBlock:
    """The distinct windows of some benchmark items as rows of word numbers, and the items of each.

    An item of fewer words than a window is one window; its row ends in zeros,
    which match any word.  Everything but the vocabulary is held in flat arrays.
    """

    def __init__(self, items: list[tuple[int | None, str | None]], window: int):
        self.window = window
        self.number: dict[bytes, int] = {}
        texts = [[self.number.setdefault(w, len(self.number) + 1) for w in words_of(text)] for _, text in items]
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        ids = np.zeros(int(sizes.sum()) + window, dtype=">u4")  # rows compare as bytes
        ids[: len(ids) - window] = np.fromiter((w for t in texts for w in t), dtype=np.uint32)
        windows = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
        owner = np.repeat(np.arange(len(items)), windows)
        starts = (np.cumsum(sizes) - sizes)[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        rows = ids[starts[:, None] + np.arange(window)]
        short = np.flatnonzero(sizes[owner] < window)
        rows[short] *= np.arange(window) < sizes[owner][short, None]
        keys, first, row = np.unique(rows.view(f"S{4 * window}").ravel(), return_index=True, return_inverse=True)
        self.rows = rows[first]
        self.lengths = np.minimum(sizes[owner][first], window)
        self.shortest = int(self.lengths.min(initial=window))
        # Items of window i: item_ids[item[offsets[i]:offsets[i + 1]]].
        self.item_ids = [item_id for item_id, _ in items]
        order = np.argsort(row, kind="stable")
        self.item = owner[order]
        self.offsets = np.searchsorted(row[order], np.arange(len(keys) + 1))

    def items(self, window: int) -> set[int]:
        """Ids of the items with a window; an item without an id is not listed."""
        found = {self.item_ids[i] for i in self.item[self.offsets[window] : self.offsets[window + 1]].tolist()}
        return found - {None}

    def search(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, window) of every occurrence in a run of word numbers (0: a word no item has)."""
        none = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(self.rows) or not len(ids):
            return none
        # Suffix array of the positions whose next words all occur in the benchmark, for as long as its shortest window.
        gap = np.concatenate([np.flatnonzero(ids == 0), [len(ids)]])
        known = gap[np.searchsorted(gap, np.arange(len(ids)))] - np.arange(len(ids))
        starts = np.flatnonzero(known >= self.shortest)
        if not len(starts):
            return none
        padded = np.concatenate([ids, np.zeros(self.window, ids.dtype)])
        suffixes = np.ascontiguousarray(padded[starts[:, None] + np.arange(self.window)].astype(">u4"))
        keys = suffixes.view(f"S{4 * self.window}").ravel()
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        # All suffixes that begin with a window lie between the window itself and the window followed by the largest words.
        wanted = self.rows.view(f"S{4 * self.window}").ravel()
        low, high = np.searchsorted(keys, wanted, side="left"), np.searchsorted(keys, wanted, side="right")
        short = np.flatnonzero(self.lengths < self.window)
        upper = np.where(np.arange(self.window) < self.lengths[short, None], self.rows[short], np.uint32(0xFFFFFFFF)).astype(">u4")
        high[short] = np.searchsorted(keys, upper.view(f"S{4 * self.window}").ravel(), side="right")
        found = high - low
        window = np.repeat(np.arange(len(found)), found)
        within = np.arange(len(window)) - np.repeat(np.cumsum(found) - found, found)
        return starts[order[low[window] + within]], window


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[int, str | None]]]:
    """Benchmark items in blocks of about ``block_bytes`` of text, fetched one after the other."""
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    count = size // block_bytes + 1
    for k in range(count):
        yield [tuple(r) for r in benchmark.select("item_id", "text").where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).collect()]


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with what each text shares word for word with benchmark items.

    Adds ``n_words``; ``spans``, the sorted disjoint runs (first word, length)
    covered by occurrences of windows of ``window`` consecutive item words; and
    ``items``, the sorted ids of the items with such windows.  An item of fewer
    words is one window; an item or text that is null or has no word matches
    nothing.  An item without an id marks words but is not listed.  Columns of
    ``docs`` with these names are replaced.

    Each task builds suffix arrays over the texts it holds and binary-searches
    the benchmark's windows in them.  The benchmark is a query set: it is spread
    in blocks of bounded size.  Each further block is a pass over the written
    result of the one before, so neither the driver nor a task holds more than
    one block's items.
    """
    scratch = Scratch(docs.sparkSession, "benchmark-text")
    kept = docs.drop("n_words", "spans", "items")
    found = kept.withColumns({
        "n_words": F.lit(0).cast("long"),
        "spans": F.array().cast("array<struct<first:bigint,length:bigint>>"),
        "items": F.array().cast("array<bigint>"),
    })
    for k, items in enumerate(_blocks(benchmark, block_bytes)):
        if k:
            found = scratch.save(found, f"blocks-{k}")
        if k > 1:
            scratch.drop(f"blocks-{k - 1}")
        found = found.mapInArrow(_marker(found.sparkSession.sparkContext.broadcast(BenchmarkBlock(items, window))), found.schema)
    return found


def _marker(spread):
    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = spread.value
        for part in chunks(batches):
            texts = [words_of(t) for t in part.column("text").to_pylist()]
            # One run of word numbers for the shard, with a 0 after each text so that no match crosses texts.
            number = block.number.get
            ids = np.fromiter((number(w, 0) for words in texts for w in (*words, None)), dtype=np.int64)
            ends = np.cumsum([len(w) + 1 for w in texts])
            at, window = block.search(ids)
            owner = np.searchsorted(ends, at, side="right")
            spans = [[(s["first"], s["length"]) for s in old] for old in part.column("spans").to_pylist()]
            items = [set(old) for old in part.column("items").to_pylist()]
            for doc, first, w in zip(owner.tolist(), at.tolist(), window.tolist(), strict=True):
                spans[doc].append((first - int(ends[doc]) + len(texts[doc]) + 1, int(block.lengths[w])))
                items[doc] |= block.items(w)
            new = {
                "n_words": pa.array([len(w) for w in texts], pa.int64()),
                "spans": pa.array([[{"first": a, "length": n} for a, n in merge(s)] for s in spans], part.schema.field("spans").type),
                "items": pa.array([sorted(i) for i in items], part.schema.field("items").type),
            }
            yield pa.RecordBatch.from_arrays([new.get(n, part.column(i)) for i, n in enumerate(part.schema.names)], schema=part.schema)

    return mark


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching (first, length) runs as disjoint ones."""
    merged: list[tuple[int, int]] = []
    for first, length in sorted(spans):
        if merged and first <= sum(merged[-1]):
            merged[-1] = (merged[-1][0], max(sum(merged[-1]), first + length) - merged[-1][0])
        else:
            merged.append((first, length))
    return merged


def covered_words(spans: str = "spans") -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["length"])


def is_contaminated(least_percent: int = 5) -> Column:
    """Whether benchmark windows cover any word of the text and at least ``least_percent`` of all."""
    hit = covered_words()
    return (hit > 0) & (100 * hit >= least_percent * F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their own columns."""
    return find_benchmark_text(docs, benchmark).where(~is_contaminated()).select(*docs.columns)
