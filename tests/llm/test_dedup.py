"""Line, near-duplicate and substring deduplication on small made-up rows, odd ones included."""

import random

import numpy as np
import pytest

from saleslake.llm import hyperminhash, line_dedup, near_duplicates, substring_dedup
from saleslake.llm.text import shingle_set, word_hashes

SCHEMA = "doc_id long, text string, source string, first string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_rows():
    base = words(1, 60)
    near = [*base[:30], "changed", *base[31:]]
    return [
        (1, " ".join(base), "a", "x"), (2, " ".join(near), None, "x"), (2, " ".join(near), None, "x"),
        (3, " ".join(base).upper(), "b", None), (4, None, "b", "x"), (5, "", None, None), (6, " \n\t", "c", "x"),
        (None, " ".join(words(2, 40)), "c", "x"), (7, "one", "c", "x"), (8, "ONE", "c", "x"), (9, " ".join(words(3, 30_000)), "d", "y"),
    ]


def test_near_duplicates(spark, odd_rows):
    docs = spark.createDataFrame(odd_rows, SCHEMA)
    found = {(r.doc_id, r.n_shingles > 0): r.component_id for r in near_duplicates.link_near_duplicates(docs, 2).collect()}
    assert found == {
        (1, True): 1, (2, True): 1, (3, True): 1, (4, False): 4, (5, False): 5, (6, False): 6,
        (None, True): None, (7, True): 7, (8, True): 7, (9, True): 9,
    }
    kept = near_duplicates.keep_one_of_each(docs, 2)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0 for r in kept.collect())) == [0, 1, 4, 5, 6, 7, 9]
    assert near_duplicates.link_near_duplicates(docs.limit(0)).count() == 0


def test_links_equal_brute_force_around_the_threshold(spark):
    base = words(4, 80)
    texts = []
    for seed in range(40):
        rng = random.Random(seed)
        copy = [w if rng.random() > 0.06 else f"new{seed}x{i}" for i, w in enumerate(base)]
        texts.append((seed, " ".join(copy)))
    sets = {i: set(zip(t.split(), t.split()[1:])) for i, t in texts}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] < group[b]:
                    group[b], changed = group[a], True
    found = near_duplicates.link_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), 2)
    assert {r.doc_id: r.component_id for r in found.collect()} == group


def test_short_texts_at_the_threshold_are_linked(spark):
    # Pairs of texts with 4 and 5 shingles, 4 of them in common: exactly 80 %.
    pairs = [words(100 + i, 6) for i in range(300)]
    texts = [(2 * i + k, " ".join(w[: 5 + k])) for i, w in enumerate(pairs) for k in (0, 1)]
    sets = {i: set(zip(t.split(), t.split()[1:])) for i, t in texts}
    expected = {i: min(j for j in sets if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])) for i in sets}
    found = near_duplicates.link_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), 2)
    assert {r.doc_id: r.component_id for r in found.collect()} == expected


def test_sketch_estimates_similarity():
    a, b = words(5, 2_000), words(6, 200)
    x, y = (shingle_set(word_hashes(" ".join(t).encode()), 1) for t in (a, a[:1_800] + b))
    sketch = [hyperminhash.bands(hyperminhash.registers(s))[None, :] for s in (x, y)]
    true = len(np.intersect1d(x, y)) / len(np.union1d(x, y))
    assert abs(hyperminhash.estimated_similarity(*sketch)[0] - true) < 0.15


def test_line_dedup(spark):
    line = "the quick brown fox jumps over the lazy dog today"
    rows = [
        (1, f"{line}\nshort one\nshort one", "a", "x"), (2, f"keep this very line\n{line.upper()}", "a", "x"),
        (3, line.replace("brown", "red"), None, None), (4, line.replace("quick ", ""), "a", "x"), (5, "a much older text says " + line, "a", "x"),
        (6, None, "a", "x"), (7, "", "a", "x"), (None, line, "a", "x"), (1, f"{line}\nshort one\nshort one", "a", "x"),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    cut = line_dedup.remove_repeated_lines(docs)
    assert cut.columns == [*docs.columns, "n_lines", "n_removed"]
    assert {(r.doc_id, r.text, r.n_removed) for r in cut.collect()} == {
        (1, f"{line}\nshort one", 1), (2, "keep this very line", 1), (3, "", 1), (4, "", 1), (5, rows[4][1], 0), (6, None, 0), (7, "", 0), (None, "", 1),
    }
    assert cut.count() == len(rows) and line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def test_line_dedup_removes_copies_of_any_length(spark):
    unspaced = "今日は朝から雨が降っていたので駅まで歩かずにバスに乗った"
    rows = [(1, f"Menu\n\n{unspaced}\nRead more\nMenu"), (2, f"menu\n\nread  more\nread less\n{unspaced}"), (3, f"{unspaced}。\n-")]
    cut = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in cut.collect()} == {
        1: (f"Menu\n\n{unspaced}\nRead more", 5, 1), 2: ("\nread less", 5, 3), 3: (rows[2][1], 2, 0),
    }


def test_substring_dedup_equals_brute_force(spark, odd_rows):
    shared = " ".join(words(7, 40)) + "é"
    texts = [r[1] for r in odd_rows[:9]] + ["x" * 450, f"a {shared} b", f"c {shared}", shared[:199], shared[:150] + "?" + shared[150:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    raw = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for t in raw:
        for k in range(len(t) - 199):
            seen[t[k : k + 200]] = seen.get(t[k : k + 200], 0) + 1
    expected = {}
    for i, t in enumerate(raw):
        gone = np.zeros(len(t), dtype=bool)
        for k in range(len(t) - 199):
            if seen[t[k : k + 200]] > 1:
                gone[k : k + 200] = True
        expected[i] = (len(t), int(gone.sum()), bytes(b for b, g in zip(t, gone) if not g))
    found = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in substring_dedup.remove_repeated_strings(docs).collect()}
    assert found == expected
    assert substring_dedup.remove_repeated_strings(docs.limit(0)).count() == 0
