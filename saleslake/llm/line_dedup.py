"""Line deduplication across documents, up to one changed word, by deletion neighbourhoods."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from saleslake.llm.scratch import Scratch
from saleslake.llm.text import chunks, hashes_and_starts, mix

MIN_WORDS_TO_DIFFER = 8

_BASE = 0xD1342543DE82EF95
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SAME, _WHOLE, _SHORTER = 0, 1, 2


def _powers(base: int, count: int) -> np.ndarray:
    values = np.full(count + 1, base, dtype=np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


class WordRuns:
    """Hashes of any runs of the words of a text, equal for equal runs anywhere."""

    def __init__(self, words: np.ndarray):
        self.unpower = _powers(pow(_BASE, -1, 1 << 64), len(words) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(_BASE, len(words))[:-1])])

    def hash(self, start: np.ndarray, end: np.ndarray, place: int | np.ndarray = 0) -> np.ndarray:
        """Of words start to end; ``place`` words stand before them in the sequence that is hashed."""
        return (self.sums[end] - self.sums[start]) * self.unpower[start - place]


def _line_rows(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Row of the batch, line number, word count, line hash and the four half-line hashes of each line with a word."""
    texts = [t or "" for t in part.column("text").to_pylist()]
    raw = "\n".join(texts).encode()
    words, starts = hashes_and_starts(raw)
    feeds = np.flatnonzero(np.frombuffer(raw, dtype=np.uint8) == 10)
    edges = np.concatenate([[0], np.searchsorted(starts, feeds), [len(words)]])
    first, end = edges[:-1], edges[1:]
    lines = np.array([t.count("\n") + 1 for t in texts])
    row = np.repeat(np.arange(len(texts)), lines)
    number = np.arange(len(row)) - np.repeat(np.cumsum(lines) - lines, lines)
    use = end > first
    first, end, row, number = first[use], end[use], row[use], number[use]
    n = end - first
    runs = WordRuns(words)
    size = n.astype(np.uint64)
    # Two lines of equal length that differ in one word have an equal half.  If one has a word more, its halves
    # around the extra word are those of the shorter line; so each line also gives its halves as the longer one.
    halves = []
    for length, skip in ((n, 0), (n - 1, 1)):
        cut = first + length // 2
        label = length.astype(np.uint64) * np.uint64(4)
        halves += [mix(runs.hash(first, cut) + label * _STEP), mix(runs.hash(cut + skip, end) + (label + np.uint64(1)) * _STEP)]
    return row, number, n, mix(runs.hash(first, end) + size * _STEP), np.stack(halves, axis=1)


def _find_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches):
        row, number, n, line, halves = _line_rows(part)
        near = [h if k >= MIN_WORDS_TO_DIFFER else [] for h, k in zip(halves.view(np.int64).tolist(), n.tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [part.column("id").take(pa.array(row)), part.column("key").take(pa.array(row)), pa.array(number), pa.array(line.view(np.int64)), pa.array(near, pa.list_(pa.int64()))],
            names=["id", "key", "number", "line", "halves"],
        )


def _line_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of the asked lines of each text."""
    for part in chunks(batches):
        rows = []
        for row_id, key, text, asked in zip(*(part.column(c).to_pylist() for c in ("id", "key", "text", "numbers")), strict=True):
            lines = text.split("\n")
            rows += [{"at": {"id": row_id, "key": key, "number": k}, "words": hashes_and_starts(lines[k].encode())[0].view(np.int64)} for k in asked]
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("at", _AT), ("words", pa.list_(pa.int64()))]))


_AT = pa.struct([("id", pa.int64()), ("key", pa.int64()), ("number", pa.int64())])
_AT_SQL = "struct<id:bigint,key:bigint,number:bigint>"


def _variants(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line without each of its words, hashed with the place of the gap and without it, and the line itself."""
    for batch in batches:
        keys, roles, owner = [], [], []
        for i, words in enumerate(batch.column("words").to_pylist()):
            n = len(words)
            runs = WordRuns(np.array(words, dtype=np.int64).view(np.uint64))
            gap = np.arange(n)
            left = runs.hash(np.zeros(n, np.int64), gap) + runs.hash(gap + 1, np.full(n, n), gap)
            whole = runs.hash(np.array([0]), np.array([n]))
            keys += [mix(left + (gap + 1).astype(np.uint64) * _STEP), mix(left), mix(whole)]
            roles.append(np.repeat([_SAME, _SHORTER, _WHOLE], [n, n, 1]))
            owner.append(np.full(2 * n + 1, i))
        if keys:
            columns = [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(roles)), batch.column("at").take(pa.array(np.concatenate(owner)))]
            yield pa.RecordBatch.from_arrays(columns, names=["variant", "role", "at"])


def within_one_word(a: list[int], b: list[int]) -> bool:
    """Whether one word changed, added or left out turns ``a`` into ``b``."""
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[same + 1 :] == b[same + 1 :] or a[same:] == b[same + 1 :] or a[same + 1 :] == b[same:]


def _verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = batch.column("words").to_pylist(), batch.column("earlier_words").to_pylist()
        yield batch.select(["at"]).filter(pa.array([within_one_word(x, y) for x, y in zip(a, b, strict=True)], pa.bool_()))


def _cut(schema: pa.Schema):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            texts, counts, gone = [], [], []
            for text, numbers in zip(part.column("text").to_pylist(), part.column("numbers").to_pylist(), strict=True):
                drop = set(numbers or ())
                lines = text.split("\n") if text is not None else []
                texts.append("\n".join(x for i, x in enumerate(lines) if i not in drop) if drop else text)
                counts.append(len(lines))
                gone.append(len(drop))
            new = {"text": pa.array(texts, pa.string()), "n_lines": pa.array(counts, pa.int64()), "n_removed": pa.array(gone, pa.int64())}
            rest = part.column("rest")
            yield pa.RecordBatch.from_arrays([new[n] if n in new else pc.struct_field(rest, n) for n in schema], names=schema)

    return cut


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without lines that an earlier line repeats.

    Adds n_lines and n_removed; columns of these names are replaced.  A line goes if an earlier one has the same
    words, or, from MIN_WORDS_TO_DIFFER words on, differs by one word changed,
    added or left out.  Earlier means a smaller doc_id (null last), then the
    line's place.  Words are separated by white space, A-Z taken as a-z, so a
    line of a script without spaces is one word.  Lines without a word always
    stay, so do null texts; rows equal in id and text are the same document and
    keep the same lines.

    Equal lines are reduced to their first occurrence.  Only lines that share
    a half with another can be one word away from it: these are spelled out
    into all variants with a word left out, equal variants are joined, and the
    edit distance of each pair found is checked on the words.
    """
    scratch = Scratch(docs.sparkSession, "line-dedup")
    docs = docs.drop("n_lines", "n_removed")
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    keyed = docs.select(rest, "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id"), F.xxhash64("doc_id", "text").alias("key"))
    texts = keyed.select("id", "key", "text").where("text is not null")
    lines = scratch.save(texts.mapInArrow(_find_lines, "id long, key long, number long, line long, halves array<long>"), "lines")
    at = F.struct("id", "key", "number")
    distinct = scratch.save(lines.groupBy("line").agg(F.min(at).alias("first"), F.count("*").alias("n"), F.first("halves").alias("halves")), "distinct")
    copies = lines.join(distinct.where("n > 1").select("line", "first"), "line").where(at != F.col("first")).select("id", "key", "number")

    halves = distinct.select("first", F.explode("halves").alias("half"))
    common = scratch.save(halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half"), "common-halves")
    asked = halves.join(common, "half").select("first.*").groupBy("id", "key").agg(F.collect_set("number").alias("numbers"))
    words = scratch.save(texts.join(asked, ["id", "key"]).mapInArrow(_line_words, f"at {_AT_SQL}, words array<long>").dropDuplicates(["at"]), "words")
    variants = scratch.save(words.mapInArrow(_variants, f"variant long, role long, at {_AT_SQL}"), "variants")
    earliest = lambda role: F.min(F.when(F.col("role") == role, F.col("at")))
    groups = variants.groupBy("variant").agg(F.count("*").alias("n"), *[earliest(r).alias(f"first_{r}") for r in (_SAME, _WHOLE, _SHORTER)]).where("n > 1")
    # A line without a word meets lines with the same gap, or the shorter line itself.
    partner = F.when(F.col("role") == _SAME, F.col(f"first_{_SAME}")).when(F.col("role") == _WHOLE, F.col(f"first_{_SHORTER}")).otherwise(F.col(f"first_{_WHOLE}"))
    pairs = variants.join(groups, "variant").select("at", partner.alias("earlier")).where("earlier < at").distinct()
    spelled = pairs.join(words, "at").join(words.select(F.col("at").alias("earlier"), F.col("words").alias("earlier_words")), "earlier")
    near = spelled.select("at", "words", "earlier_words").mapInArrow(_verify, f"at {_AT_SQL}").select("at.*")

    gone = scratch.save(copies.union(near).groupBy("id", "key").agg(F.collect_set("number").alias("numbers")), "gone")
    scratch.drop("lines", "distinct", "common-halves", "words", "variants")
    joined = keyed.join(gone, ["id", "key"], "left").select("rest", "text", "numbers")
    result = docs.withColumns({"n_lines": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return joined.mapInArrow(_cut(result.names), result)
