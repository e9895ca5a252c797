"""Removal of long byte strings that occur more than once in a corpus, down to the byte."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from saleslake.llm.repeats import LENGTH, SEGMENT, Buckets
from saleslake.llm.scratch import Scratch
from saleslake.llm.text import chunks

CHUNK = 2 << 20


def _segments(text: str | None) -> Iterator[tuple[int, Buckets]]:
    """(offset, buckets) of the segments of a text, each string start in one of them."""
    raw = memoryview((text or "").encode())
    for start in range(0, len(raw) - LENGTH + 1, SEGMENT):
        yield start, Buckets(raw[start : start + SEGMENT + LENGTH - 1])


def _find_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of string starts; ``place`` holds the first start and, in its last 7 bits, their number."""
    for part in chunks(batches, limit=CHUNK):
        found = []
        for key, text in zip(part.column("key").to_pylist(), part.column("text").to_pylist(), strict=True):
            for offset, buckets in _segments(text):
                first, size, anchor, whole = buckets.runs()
                found.append((np.full(len(first), key), (first + offset) << 7 | size, anchor.view(np.int64), whole.view(np.int64)))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=["key", "place", "anchor", "whole"])


def _spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each of several runs, one after the other."""
    return np.arange(int(size.sum())) + np.repeat(first - (np.cumsum(size) - size), size)


def _strings_of_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of the runs in question, identified; ``alone`` marks those of runs that occur once."""
    for part in chunks(batches, limit=CHUNK):
        found = []
        for key, text, again, once in zip(part.column("key").to_pylist(), part.column("text").to_pylist(), part.column("again"), part.column("once"), strict=True):
            place = np.concatenate([again.values.to_numpy(), once.values.to_numpy()])
            alone = np.arange(len(place)) >= len(again.values)
            for offset, buckets in _segments(text):
                here = (place >> 7 >= offset) & (place >> 7 < offset + SEGMENT)
                size = place[here] & 127
                starts = _spread((place[here] >> 7) - offset, size)
                found.append((buckets.strings(starts).view(np.int64), np.full(len(starts), key), starts + offset, np.repeat(alone[here], size)))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=["string", "key", "start", "alone"])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches, limit=CHUNK):
        texts = [(t or "").encode() for t in part.column("text").to_pylist()]
        sizes = np.array([len(t) for t in texts])
        edges = np.concatenate([[0], np.cumsum(sizes)])
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        change = np.zeros(len(data) + 1, dtype=np.int32)
        for name, bits in (("again", 7), ("starts", 0)):
            column = part.column(name)
            values = pc.list_flatten(column).to_numpy()
            first = (values >> bits) + edges[pc.list_parent_indices(column).to_numpy()]
            np.add.at(change, first, 1)
            np.add.at(change, first + (values & 127 if bits else 1) - 1 + LENGTH, -1)
        gone = np.cumsum(change[:-1]) > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        heads = edges[:-1][sizes > 0]
        opens[heads] = gone[heads]
        total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[edges])
        removed = total(gone)
        rest = data[~gone].tobytes()
        ends = np.cumsum(sizes - removed).tolist()
        kept = [rest[i:j] for i, j in zip([0, *ends], ends, strict=False)]
        columns = [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(total(opens), pa.int64()), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Cut every byte that lies in a LENGTH-byte string which also starts elsewhere.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal cut runs) and ``kept``
    (the remaining bytes, which may end inside a character) for each row of ``docs`` (doc_id, text).  Texts are UTF-8 bytes, null is
    empty; repeats may overlap and lie in one text; every copy is cut, also of
    repeated rows.  Identifiers are 64-bit hashes.

    1. Buckets of GRAM bytes are formed at every position.  Each string is
       anchored at its smallest gram; neighbours with one anchor make a run,
       of which there is one in some 50 bytes.  Only runs are shuffled.
    2. An anchor found once settles its run: nothing repeats.  A run found
       again as a whole repeats throughout.
    3. What is left are runs with a known anchor and other surroundings, such
       as the ends of a shared passage.  There, the buckets of single strings
       are refined by those at the later offset and counted.
    """
    scratch = Scratch(docs.sparkSession, "substring-dedup")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("key", F.xxhash64("doc_id", "text"))
    runs = scratch.save(texts.where(F.octet_length("text") >= LENGTH).select("key", "text").mapInArrow(_find_runs, "key long, place long, anchor long, whole long"), "runs")
    counted = runs.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min("key").alias("sample"))
    counted = scratch.save(counted, "counted")
    shared = counted.groupBy("anchor").agg(F.sum("n").alias("n_anchor"), F.count("*").alias("kinds")).where("n_anchor > 1").drop("n_anchor")
    kinds = scratch.save(counted.join(shared, "anchor").select("whole", (F.col("n") > 1).alias("again"), (F.col("kinds") > 1).alias("mixed"), "sample"), "kinds")
    # Of runs found again, one text's copy stands for all when single strings are compared.
    compare = F.col("mixed") & (~F.col("again") | (F.col("key") == F.col("sample")))
    marked = runs.select("key", "place", "whole").join(kinds, "whole")
    places = lambda which: F.collect_set(F.when(which, F.col("place")))
    marked = marked.groupBy("key").agg(
        places(F.col("again")).alias("again"), places(compare & F.col("again")).alias("samples"), places(compare & ~F.col("again")).alias("once")
    )
    marked = scratch.save(marked, "marked")
    scratch.drop("runs", "counted", "kinds")

    asked = marked.where((F.size("samples") > 0) | (F.size("once") > 0)).select("key", F.col("samples").alias("again"), "once")
    # With doc_id, this side needs the columns of the last join, so Spark shuffles the texts once for both.
    strings = texts.join(asked, "key").select("key", "doc_id", "text", "again", "once").mapInArrow(_strings_of_runs, "string long, key long, start long, alone boolean")
    repeated = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    starts = strings.where("alone").join(repeated, "string").groupBy("key").agg(F.collect_set("start").alias("starts"))
    everything = texts.join(marked.select("key", "again"), "key", "left").join(starts, "key", "left")
    return everything.select("doc_id", "text", "again", "starts").mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
