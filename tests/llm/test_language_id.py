"""Language identification with many languages, against a plain version, and on odd texts."""

import math
from collections import Counter

import numpy as np
import pytest

from saleslake.llm import language_id

LETTERS = "abcdefghijklmnopqrstuvwxyz"


@pytest.fixture(scope="module")
def hundred(spark):
    """Texts of 100 made-up languages: words of each language's own eight letters, every tenth word borrowed."""
    rng = np.random.default_rng(5)
    vocabularies = []
    for _ in range(100):
        letters = rng.choice(list(LETTERS), 8, replace=False)
        vocabularies.append(["".join(rng.choice(letters, rng.integers(2, 8))) for _ in range(300)])
    def text(lang, words):
        return " ".join(vocabularies[lang if rng.random() < 0.9 else rng.integers(100)][min(299, rng.zipf(1.3) - 1)] for _ in range(words))
    train = [(lang * 10 + i, text(lang, 400), f"l{lang:02}") for lang in range(100) for i in range(4)]
    held = [(lang, text(lang, 12), f"l{lang:02}") for lang in range(100)]
    schema = "doc_id long, text string, lang string"
    return spark.createDataFrame(train, schema), spark.createDataFrame(held, schema)


def test_a_hundred_languages_stay_small(hundred):
    train, held = hundred
    model = language_id.train(train, min_share=0.002)
    assert len(model.languages) == 100
    for table in (model.words, model.grams):
        per_language = np.bincount(table.languages, minlength=100)
        assert 0 < per_language.max() <= 4 / 0.002
        assert table.gains.nbytes + table.languages.nbytes + table.starts.nbytes < 2_000_000
    found = language_id.identify(held.drop("lang"), model).join(held, "doc_id")
    assert found.where("lang_pred = lang").count() >= 97


def test_scores_equal_a_plain_version(hundred):
    train, held = hundred
    share = 0.002
    words: dict[str, Counter] = {}
    for row in train.collect():
        words.setdefault(row.lang, Counter()).update(row.text.split())
    pieces = lambda word, size: [f"_{word}_"[i : i + size] for i in range(len(word) + 3 - size)]
    grams = {size: {lang: Counter() for lang in words} for size in (4, 3, 2, 1)}
    for lang, counted in words.items():
        for word, n in counted.items():
            for size, table in grams.items():
                for gram in pieces(word, size):
                    table[lang][gram] += n

    def gains(tables: dict[str, Counter], key: str) -> dict[str, float]:
        parts = {lang: table[key] / table.total() for lang, table in tables.items()}
        return {lang: math.log(part * 10 / share) for lang, part in parts.items() if part >= share}

    def expected(text: str) -> str:
        total = Counter()
        for word in text.split():
            found = gains(words, word)
            for size in (4, 3, 2, 1) if not found else ():
                known = [g for gram in pieces(word, size) if (g := gains(grams[size], gram))]
                if known:
                    found = {lang: sum(g.get(lang, 0) for g in known) / len(known) for lang in words}
                    break
            total.update(found)
        return min(words, key=lambda lang: (-total[lang], lang))

    rows = held.limit(20).collect()
    predicted = {r.doc_id: r.lang_pred for r in language_id.identify(held, language_id.train(train, share)).collect()}
    assert {r.doc_id: predicted[r.doc_id] for r in rows} == {r.doc_id: expected(r.text) for r in rows}


def test_empty_tables_and_very_long_texts(spark):
    schema = "doc_id long, text string, lang string"
    docs = spark.createDataFrame([(1, "the cat " * 400_000, "en"), (2, "die katze", "de"), (3, "x" * 3_000_000, None)], schema)
    model = language_id.train(docs)
    rows = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert (rows[1].lang_pred, rows[2].lang_pred) == ("en", "de") and rows[3].lang_pred in ("de", "en")
    assert language_id.identify(docs.limit(0), model).count() == 0
    untrained = language_id.identify(docs, language_id.train(docs.limit(0)))
    assert {(r.lang_pred, r.score) for r in untrained.collect()} == {("und", 0.0)}
