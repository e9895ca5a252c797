"""Token counts of whole texts under a sentencepiece BPE model, without token ids per document."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from saleslake.llm.text import chunks

SPACE = "▁"
PRE_TOKEN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
HELD_PRE_TOKENS = 500_000


def check_splittable(model: sentencepiece.SentencePieceProcessor) -> None:
    """Raise unless no piece holds a space after another character, or a line feed.

    Merges then never cross the start of a run of spaces or a line feed, and a
    text has as many tokens as its pre-tokens have together.
    """
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if "\n" in piece or SPACE in piece.lstrip(SPACE):
            raise ValueError(f"piece {piece!r} crosses pre-tokens; this model can't be counted by pre-token")


class PieceCounter:
    """Pieces per pre-token, each distinct one encoded once while it is held."""

    def __init__(self, model_bytes: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        self.held: dict[str, int] = {}

    def learn(self, pre_tokens: set[str]) -> None:
        """Encode pre-tokens not yet held; a line feed before each keeps the model's own leading space apart."""
        if len(self.held) > HELD_PRE_TOKENS:
            self.held = {}
        new = [p for p in pre_tokens if p not in self.held]
        ids = self.model.encode(["\n" + p for p in new], num_threads=1)
        self.held.update(zip(new, (len(x) - 2 for x in ids), strict=True))

    def count(self, texts: list[str]) -> list[int]:
        frequencies = []
        feeds = []
        for text in texts:
            pieces: Counter = Counter()
            if text:
                for line in (SPACE + text.replace(" ", SPACE)).split("\n"):
                    pieces.update(PRE_TOKEN.findall(line))
            frequencies.append(pieces)
            feeds.append(text.count("\n"))
        self.learn(set().union(*frequencies))
        held = self.held
        return [n + sum(held[p] * k for p, k in f.items()) for n, f in zip(feeds, frequencies, strict=True)]


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens) for each row of ``docs``.

    Counts equal the library's for the whole text, without begin or end
    tokens.  Within a task each distinct pre-token is encoded once and joined
    to the pre-token frequencies of its documents; no document's ids are ever
    made.  A null text has 0 bytes and 0 tokens.
    """
    with open(model_file, "rb") as f:
        model_bytes = f.read()
    check_splittable(sentencepiece.SentencePieceProcessor(model_proto=model_bytes))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model_bytes)
        for part in chunks(batches):
            tokens = counter.count([t or "" for t in part.column("text").to_pylist()])
            sizes = pc.binary_length(part.column("text")).fill_null(0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), sizes, pa.array(tokens, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
