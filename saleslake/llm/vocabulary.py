"""Word counts per group over a whole corpus."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from saleslake.llm.text import chunks

WORD = re.compile(r"[^\W\d_]+")
HELD_WORDS = 400_000


def word_counts(docs: DataFrame, group: str) -> DataFrame:
    """``group``, ``word``, ``n``: lower-cased words of letters in all texts, counted per group.

    Rows without group or text count nothing.  Each task adds up its own words
    first (holding at most HELD_WORDS of them at a time), so a very common word
    reaches the shuffle as a few sums.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}
        for part in chunks(batches):
            for name, text in zip(part.column("grp").to_pylist(), part.column("text").to_pylist(), strict=True):
                held.setdefault(name, Counter()).update(WORD.findall(text.lower()))
            if sum(map(len, held.values())) > HELD_WORDS:
                yield from flush(held)
                held = {}
        yield from flush(held)

    def flush(held: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for name, counter in held.items():
            if counter:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(counter), pa.string()), pa.array(list(counter), pa.string()), pa.array(list(counter.values()), pa.int64())],
                    names=["grp", "word", "n"],
                )

    texts = docs.select(F.col(group).cast("string").alias("grp"), "text").where("grp is not null and text is not null")
    counts = texts.mapInArrow(count, "grp string, word string, n long")
    return counts.groupBy("grp", "word").agg(F.sum("n").alias("n")).withColumnRenamed("grp", group)
