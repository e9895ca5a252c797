"""Periodic runs against a brute-force version, on small made-up rows, odd ones included."""

import random
import time

import numpy as np

from saleslake.llm.periodic_runs import find_periodic_runs, runs_of_segment, segments_that_may_repeat

SCHEMA = "doc_id long, text string, runs string, words int"


def brute_force(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((s, m, p) for (s, m), p in found.items())


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + m for s, m, p in runs))


def made_up_texts() -> list[list[str]]:
    texts = []
    for seed in range(150):
        rng = random.Random(seed)
        text = []
        for _ in range(rng.randrange(1, 6)):
            part = rng.choices("abcdefghij"[: rng.choice([1, 2, 3, 10])], k=rng.randrange(1, 14))
            text += part * rng.choice([1, 1, 2, 3, 7]) + part[: rng.randrange(len(part))]
            text += [f"w{rng.randrange(30)}" for _ in range(rng.randrange(6))]
        texts.append(text)
    return texts


def test_runs_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, "  ".join(t), "x", 1) for i, t in enumerate(texts)], SCHEMA)
    found = find_periodic_runs(docs)
    assert found.columns == ["doc_id", "text", "words", "runs", "collapsed"]
    rows = {r.doc_id: r for r in found.collect()}
    for i, text in enumerate(texts):
        expected = brute_force(text)
        assert [tuple(r) for r in rows[i].runs] == expected, text
        assert rows[i].collapsed == collapse(text, expected)
    assert sum(len(r.runs) for r in rows.values()) > 100


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "no " * 12), (4, "no " * 12), (5, "no " * 11), (None, "a b " * 6 + "a b\n" * 6)], "doc_id long, text string")
    found = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in find_periodic_runs(docs).collect()), key=str)
    assert found == sorted(
        [(1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 12, 1)], "no"), (4, [(0, 12, 1)], "no"), (5, [], " ".join(["no"] * 11)), (0, [(0, 12, 1)], "a b")], key=str
    )
    assert find_periodic_runs(docs.limit(0)).count() == 0


def test_words_that_occur_once_split_again_and_again():
    words = np.array([*range(20), 50, *range(20), 60, *[1, 2, 3] * 5])
    starts, ends = segments_that_may_repeat(words, np.array([0, len(words)]))
    assert list(zip(starts.tolist(), ends.tolist(), strict=True)) == [(42, 57)]


def test_very_long_texts_take_near_linear_time():
    began = time.process_time()
    assert runs_of_segment(np.zeros(300_000, dtype=np.int64)) == [(0, 300_000, 1)]
    block = np.random.default_rng(1).integers(0, 50, 70_000)
    assert (0, 210_000, 70_000) in runs_of_segment(np.tile(block, 3))
    assert time.process_time() - began < 60
