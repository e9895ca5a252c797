"""Language identification: known words first, then ever shorter character n-grams for the others."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from saleslake.llm.scratch import Scratch
from saleslake.llm.text import chunks
from saleslake.llm.vocabulary import WORD, word_counts

UNDETERMINED = "und"
GRAM_SIZES = (4, 3, 2, 1)
MIN_SHARE = 1e-5


@dataclass
class FrequencyTable:
    """How frequent each key is in the languages that know it.

    Entries ``starts[i]`` to ``starts[i + 1]`` belong to key number i: a
    language's number, and how far the key's log frequency there lies above
    that of a key the language doesn't know.
    """

    numbers: dict[str, int]
    starts: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def from_rows(cls, rows: pa.Table, languages: list[str]) -> FrequencyTable:
        """From rows (lang, key, gain)."""
        keys = rows.column("key").combine_chunks().dictionary_encode()
        order = np.argsort(keys.indices.to_numpy(), kind="stable")
        starts = np.append(0, np.cumsum(np.bincount(keys.indices.to_numpy(), minlength=len(keys.dictionary))))
        column = pc.index_in(rows.column("lang"), pa.array(languages, pa.string())).to_numpy()
        return cls({key: i for i, key in enumerate(keys.dictionary.to_pylist())}, starts, column[order].astype(np.int32), rows.column("gain").to_numpy()[order].astype(np.float32))

    def total(self, numbers: list[int], weights: list[float], languages: int) -> np.ndarray:
        """Weighted sum of the gains of keys, for each language."""
        at = np.array(numbers, dtype=np.int64)
        first = self.starts[at]
        length = self.starts[at + 1] - first
        before = np.cumsum(length) - length
        entries = np.repeat(first - before, length) + np.arange(length.sum())
        return np.bincount(self.languages[entries], self.gains[entries] * np.repeat(weights, length), minlength=languages)


@dataclass
class LanguageModel:
    """Frequencies of known words and of character n-grams in each of ``languages``."""

    languages: list[str]
    words: FrequencyTable
    grams: FrequencyTable

    def backoff(self, word: str) -> list[int]:
        """Numbers of the known ones among the word's longest n-grams of which any is known."""
        padded = f"_{word}_"
        numbers = self.grams.numbers
        for size in GRAM_SIZES:
            known = [numbers[g] for i in range(len(padded) - size + 1) if (g := padded[i : i + size]) in numbers]
            if known:
                return known
        return []

    def gains(self, words: Iterable[str]) -> np.ndarray:
        """Sum over ``words``, for each language, of the word's gain or else the mean gain of its n-grams."""
        numbers, weights, grams, shares = [], [], [], []
        for word, times in Counter(words).items():
            number = self.words.numbers.get(word)
            if number is not None:
                numbers.append(number)
                weights.append(times)
            elif known := self.backoff(word):
                grams += known
                shares += [times / len(known)] * len(known)
        return self.words.total(numbers, weights, len(self.languages)) + self.grams.total(grams, shares, len(self.languages))


def train(docs: DataFrame, min_share: float = MIN_SHARE) -> LanguageModel:
    """Learn from all rows of ``docs`` that have a text and a ``lang``.

    Words and n-grams of the whole corpus are counted on the executors.  A
    language knows those that make up at least ``min_share`` of its words, or of
    its n-grams of that size; rarer words are judged by their n-grams.  So the
    model has at most 5 / ``min_share`` entries a language, however large the
    corpus, and usually some tens of thousands.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    words = scratch.save(word_counts(docs, "lang").withColumnRenamed("word", "key"), "words")
    padded = F.concat(F.lit("_"), "key", F.lit("_"))
    starts = lambda size: F.filter(F.sequence(F.lit(1), F.length(padded)), lambda i: i <= F.length(padded) - size + 1)
    pieces = lambda size: F.transform(starts(size), lambda i: F.substring(padded, i, F.lit(size)))
    grams = scratch.save(words.select("lang", "n", F.explode(F.concat(*map(pieces, GRAM_SIZES))).alias("key")).groupBy("lang", "key").agg(F.sum("n").alias("n")), "grams")

    def known(counts: DataFrame, size: Column) -> pa.Table:
        """Keys frequent enough in a language; a gain of 0 stands for a tenth of ``min_share``."""
        sized = counts.withColumn("size", size)
        # One row for each language and n-gram size.
        totals = F.broadcast(sized.groupBy("lang", "size").agg(F.sum("n").alias("total")))
        share = F.col("n") / F.col("total")
        return sized.join(totals, ["lang", "size"]).where(share >= min_share).select("lang", "key", F.log(share * 10 / min_share).alias("gain")).toArrow()

    word_rows, gram_rows = known(words, F.lit(0)), known(grams, F.length("key"))
    scratch.drop("words", "grams")
    languages = sorted(pc.unique(word_rows.column("lang")).to_pylist())
    return LanguageModel(languages, FrequencyTable.from_rows(word_rows, languages), FrequencyTable.from_rows(gram_rows, languages))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (doc_id, text) with ``lang_pred`` and ``score`` (0 to 1, the posterior of the predicted language).

    A null text or one without any letter is ``und`` with score 0, as is every
    text under a model that has learned no language.  Ties go to the language
    first in code-point order.
    """
    spread = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = spread.value
        for part in chunks(batches):
            names, scores = [], []
            for text in part.column("text").to_pylist():
                words = WORD.findall((text or "").lower())
                if not words or not m.languages:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                total = m.gains(words)
                odds = np.exp(total - total.max())
                best = int(total.argmax())
                names.append(m.languages[best])
                scores.append(float(odds[best] / odds.sum()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
