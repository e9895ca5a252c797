"""Benchmark search against a brute-force version, on made-up texts."""

import random

import pytest

from saleslake.llm import decontaminate


def windows(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


@pytest.mark.parametrize("block_bytes", [400, 1 << 20])
def test_search_equals_brute_force(spark, block_bytes):
    rng = random.Random(3)
    text = lambda n: rng.choices("abcde", k=n)
    items = {i: text(rng.choice([2, 4, 5, 9, 20])) for i in range(60)}
    docs = {i: text(rng.randrange(1, 60)) + rng.choice(list(items.values())) * (i % 3 == 0) for i in range(120)} | {500: [], 501: text(40_000)}
    found = decontaminate.find_benchmark_text(
        spark.createDataFrame([(i, " ".join(t).upper()) for i, t in docs.items()], "doc_id long, text string"),
        spark.createDataFrame([(i, ", ".join(t)) for i, t in items.items()], "item_id long, text string"), window=5, block_bytes=block_bytes)
    rows = {r.doc_id: r for r in found.collect()}
    of_window: dict[tuple, set] = {}
    for i, t in items.items():
        for w in windows(t, 5):
            of_window.setdefault(w, set()).add(i)
    for d, words in docs.items():
        hit, matched = set(), set()
        for n in range(1, 6):
            for at in range(len(words) - n + 1):
                if (w := tuple(words[at : at + n])) in of_window:
                    hit |= set(range(at, at + n))
                    matched |= of_window[w]
        covered = {k for s in rows[d].spans for k in range(s["first"], s["first"] + s["length"])}
        assert (covered, set(rows[d]["items"]), rows[d].n_words) == (hit, matched, len(words))


def test_index_of_much_text_stays_small():
    rng = random.Random(1)
    words = [f"w{i}" for i in range(50_000)]
    items = [(i, " ".join(rng.choices(words, k=500))) for i in range(2000)]
    block = decontaminate.BenchmarkBlock(items, 13)
    size = sum(a.nbytes for a in (block.rows, block.lengths, block.item, block.offsets))
    assert len(block.rows) > 950_000 and size < 14 * sum(len(t) for _, t in items)
