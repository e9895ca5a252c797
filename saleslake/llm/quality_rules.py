"""Quality rules: fixed counts per document, and how far its letters and words stray from its language."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from saleslake.llm.scratch import Scratch
from saleslake.llm.text import chunks
from saleslake.llm.vocabulary import WORD, word_counts

SYMBOLS = "#*$%&|<>"
COMMON_WORDS = 40
MIN_WORDS = 50

# A distance is too large beyond the median of similar documents plus so many times their middle half's width.
CLASS_SPREAD = 12
WORD_SPREAD = 2.5
LEAST_MARGIN = 0.05
# With fewer similar documents than this, fixed limits hold.
LEAST_SIMILAR = 30
MAX_CLASS_DISTANCE = 0.30
MAX_WORD_DISTANCE = 0.37

# Byte classes: small letters, capitals, digits, white space, sentence marks, other ASCII, bytes of other letters, separators.
_CLASS = np.full(256, 5, dtype=np.uint8)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 0, 1, 2, 6
_CLASS[list(b" \t\n\r\x0b\x0c")] = 3
_CLASS[list(b".,;:?'\"()-")] = 4
_CLASS[list(b"|/\\_=~^")] = 7
N_CLASSES = 8


def class_histogram(raw: bytes) -> np.ndarray:
    return np.bincount(_CLASS[np.frombuffer(raw, dtype=np.uint8)], minlength=N_CLASSES)


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of ``p`` to each row of ``q``."""
    p = p / np.maximum(p.sum(-1, keepdims=True), 1)
    q = q / np.maximum(q.sum(-1, keepdims=True), 1)
    p, q = p[:, None, :], q[None, :, :]
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        d = np.where(p > 0, p * np.log2(p / m), 0).sum(-1) + np.where(q > 0, q * np.log2(q / m), 0).sum(-1)
    return np.sqrt(np.maximum(d, 0) / 2)


def language_references(docs: DataFrame) -> dict[str, tuple[np.ndarray, dict[str, int]]]:
    """Per language: the byte-class histogram of all its texts, and its COMMON_WORDS most frequent words with counts.

    The last entry of the words, under the empty string, counts all other
    words.  The result has a fixed size per language.
    """

    def classes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for part in chunks(batches):
            for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist(), strict=True):
                held[lang] = held.get(lang, 0) + class_histogram(text.encode())
        if held:
            yield pa.RecordBatch.from_pylist([{"lang": k, "class": i, "n": int(n)} for k, v in held.items() for i, n in enumerate(v)])

    known = docs.where("lang is not null and text is not null").select("lang", "text")
    totals = known.mapInArrow(classes, "lang string, class long, n long").groupBy("lang", "class").agg(F.sum("n").alias("n"))
    scratch = Scratch(docs.sparkSession, "language-references")
    words = scratch.save(word_counts(docs, "lang"), "words")
    top = words.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word")))
    histograms: dict[str, np.ndarray] = {}
    for lang, k, n in totals.collect():
        histograms.setdefault(lang, np.zeros(N_CLASSES))[k] = n
    common: dict[str, dict[str, int]] = {}
    rest = dict(words.groupBy("lang").agg(F.sum("n")).collect())
    for lang, word, n in top.where(F.col("rank") <= COMMON_WORDS).select("lang", "word", "n").collect():
        common.setdefault(lang, {})[word] = n
        rest[lang] -= n
    scratch.drop("words")
    return {lang: (histograms[lang], words | {"": rest[lang]}) for lang, words in sorted(common.items())}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three words found twice or more."""
    runs = list(zip(words, words[1:], words[2:], strict=False))
    count = Counter(runs)
    if len(count) == len(runs):
        return 0
    again = np.array([count[r] > 1 for r in runs])
    hit = np.zeros(len(words), dtype=bool)
    for k in range(3):
        hit[k : k + len(runs)] |= again
    return int(hit.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def distance_limits(measured: DataFrame) -> DataFrame:
    """max_class and max_word for each ``length`` and ``nearest`` language of ``measured``, and for each length alone.

    Rows for a length alone have a null ``nearest``.  Exact copies count once.
    Distances are rounded, so a group's state has a fixed size.
    """
    quartiles = lambda c: F.percentile(F.round(c, 3), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    limit = lambda q, spread: F.col(q)[1] + F.greatest(F.lit(LEAST_MARGIN), spread * (F.col(q)[2] - F.col(q)[0]))
    return (
        measured.where("not base_failed and nearest is not null")
        .select("length", "nearest", "class_distance", "word_distance")
        .distinct()
        .rollup("length", "nearest")
        .agg(F.count("*").alias("n"), quartiles("class_distance").alias("by_class"), quartiles("word_distance").alias("by_word"))
        .where((F.col("n") >= LEAST_SIMILAR) & F.col("length").isNotNull())
        .select("length", "nearest", limit("by_class", CLASS_SPREAD).alias("max_class"), limit("by_word", WORD_SPREAD).alias("max_word"))
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang): its counts, distances and whether to keep it.

    A document fails the base rules with under 50 words or with more than half
    of its words in repeated three-word runs.  Otherwise its byte classes and its
    common words are compared with the nearest language reference by
    Jensen-Shannon distance.  Short texts stray further by chance, so the limits
    come from the documents of that language with about as many words (up to
    twice as many), or of all languages where these are few.  A null text has
    no words and fails; without any reference (no row has a language) the base
    rules decide alone.  Columns other than these three are ignored.
    """
    references = language_references(docs)
    histograms = np.array([h for h, _ in references.values()]).reshape(-1, N_CLASSES)
    common = [(list(w), np.array([list(w.values())], dtype=float)) for _, w in references.values()]

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                text = text or ""
                raw = text.encode()
                words = raw.split()
                n, repeats = len(words), repeated_words(words)
                failed = n < MIN_WORDS or 100 * repeats > 50 * n
                by_class = by_word = nearest = None
                if references and n:
                    by_class = float(js_distance(class_histogram(raw)[None, :], histograms).min())
                if references and n >= MIN_WORDS:
                    count = Counter(WORD.findall(text.lower()))
                    total = sum(count.values())
                    strays = []
                    for names, reference in common:
                        own = [count.get(w, 0) for w in names[:-1]]
                        strays.append(float(js_distance(np.array([[*own, total - sum(own)]]), reference)[0, 0]))
                    by_word = min(strays)
                    nearest = strays.index(by_word)
                rows.append({
                    "doc_id": doc_id,
                    "n_words": n,
                    "word_chars": len(text) - sum(map(text.count, " \t\n\x0b\x0c\r")),
                    "n_symbols": sum(map(text.count, SYMBOLS)),
                    "n_dup_lines": repeated_lines(text),
                    "n_repeat_words": repeats,
                    "base_failed": failed,
                    "class_distance": by_class,
                    "word_distance": by_word,
                    "length": (n // MIN_WORDS).bit_length(),
                    "nearest": nearest,
                })
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema(
        [("doc_id", pa.int64())]
        + [(c, pa.int64()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
        + [("base_failed", pa.bool_()), ("class_distance", pa.float64()), ("word_distance", pa.float64()), ("length", pa.int64()), ("nearest", pa.int64())]
    )
    measured = docs.select("doc_id", "text").mapInArrow(
        judge,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, class_distance double, word_distance double, length long, nearest long",
    )
    scratch = Scratch(docs.sparkSession, "quality-rules")
    measured = scratch.save(measured, "measured")
    limits = scratch.save(distance_limits(measured), "limits")
    own = limits.where("nearest is not null")
    pooled = limits.where("nearest is null").select("length", F.col("max_class").alias("pooled_class"), F.col("max_word").alias("pooled_word"))
    # A few rows for each language: broadcast, as most documents share a few lengths.
    limited = measured.join(F.broadcast(own), ["length", "nearest"], "left").join(F.broadcast(pooled), "length", "left")
    near = lambda distance, *most: F.coalesce(F.col(distance) <= F.coalesce(*most), F.lit(True))
    kept = ~F.col("base_failed") & near("class_distance", "max_class", "pooled_class", F.lit(MAX_CLASS_DISTANCE)) & near("word_distance", "max_word", "pooled_word", F.lit(MAX_WORD_DISTANCE))
    return limited.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "class_distance", "word_distance"
    )
