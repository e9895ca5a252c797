"""Quality classifier: boosted trees over statistics of the whole text."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from saleslake.llm import boosted_trees
from saleslake.llm.text import chunks

MAX_SAMPLE = 20_000

# Counted bytes: one group per symbol that junk repeats, then capitals, small letters, digits, other letters, sentence marks.
_GROUP = np.zeros(256, dtype=np.uint8)
_GROUP[65:91], _GROUP[97:123], _GROUP[48:58], _GROUP[128:] = 1, 2, 3, 4
_GROUP[list(b".,;:?'\"()-")] = 5
_GROUP[list(b"#*$%&<>@^~_=+\\/{}[]`")] = 6
_GROUP[list(b"|")] = 7
_GROUP[list(b"!")] = 8
_GROUP[list(b" \t\r\x0b\x0c")] = 9
_GROUP[list(b"\n")] = 10
N_FEATURES = 20


def document_statistics(text: str) -> list[float]:
    """N_FEATURES numbers that describe a text: shares of byte groups, word and line shape, repetition, evenness."""
    raw = text.encode()
    if not raw:
        return [0.0] * N_FEATURES
    count = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    groups = np.bincount(_GROUP, count, 11) / len(raw)
    share = count[count > 0] / len(raw)
    words = raw.split()
    n = max(len(words), 1)
    lines = raw.split(b"\n")
    return [
        *groups.tolist(),
        float(-(share * np.log2(share)).sum()),
        float(np.log1p(len(words))),
        len(raw) / n,
        len(set(words)) / n,
        sum(map(operator.eq, words, words[1:])) / n,
        sum(map(operator.eq, words, words[2:])) / n,
        len(set(lines)) / len(lines),
        len(raw) / len(lines),
        max(map(len, words), default=0),
    ]


def train(docs: DataFrame, labels: DataFrame, max_sample: int = MAX_SAMPLE) -> boosted_trees.Trees:
    """Fit on the labelled rows (doc_id, label 0 or 1) of ``docs``.

    Of more than ``max_sample`` labelled ids, an even share chosen by the hash
    of the id is used, so the sample (and what reaches the driver) stays near
    that bound.  Null ids and labels are left out; repeated labels count again.
    """
    labels = labels.select("doc_id", F.col("label").cast("double").alias("label")).where("doc_id is not null and label is not null")
    share = min(1.0, max_sample / max(labels.count(), 1))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            stats = [document_statistics(t or "") for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(stats, pa.list_(pa.float64()))], names=["label", "stats"])

    # The sample is bounded by max_sample rows of two numbers.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text")
    rows = rows.mapInArrow(measure, "label double, stats array<double>").toPandas()
    x = np.array(rows["stats"].tolist(), dtype=float).reshape(-1, N_FEATURES)
    y = rows["label"].to_numpy(dtype=float)
    order = np.lexsort([*x.T, y])  # rows arrive in any order; the model shall not depend on it
    return boosted_trees.fit(x[order], y[order])


def score_quality(docs: DataFrame, model: boosted_trees.Trees) -> DataFrame:
    """``docs`` with ``score`` (probability of label 1) and ``predicted`` (1 from 0.5 on).

    Null and empty texts are scored like any other, from all-zero statistics.
    Columns named ``score`` or ``predicted`` are replaced.
    """
    kept = docs.drop("score", "predicted")
    schema = kept.withColumn("score", F.lit(0.0)).schema

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            stats = np.array([document_statistics(t or "") for t in part.column("text").to_pylist()])
            values = pa.array(model.probability(stats.reshape(-1, N_FEATURES)))
            yield pa.RecordBatch.from_arrays([*part.columns, values], names=[*part.schema.names, "score"])

    return kept.mapInArrow(score, schema).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
