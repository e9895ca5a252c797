"""Classifiers, rules, token counts, decontamination and mixing on small made-up rows."""

import os

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from saleslake.llm import boosted_trees, curriculum, decontaminate, language_id, quality_classifier, quality_rules, token_counts, url_filter

ODD_TEXTS = [None, "", "  \n\n ", "é ▁ x\n\ty", "<s> </s>", "a" * 9_000, "word " * 3_000]


def test_language_id(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, "le chat et le chien", "fr"), (4, None, "en"), (5, "no label", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs)
    asked = spark.createDataFrame([(1, "the dogs"), (2, "die hunde"), (3, None), (4, "12 !"), (5, "les chiens")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language_id.identify(asked, model).collect()} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "fr"}


def test_boosted_trees_learn_an_interaction():
    x = np.random.default_rng(1).normal(size=(2_000, 4))
    y = ((x[:, 0] > 0) ^ (x[:, 2] > 0.3)).astype(float)
    model = boosted_trees.fit(x[:1_500], y[:1_500])
    assert ((model.probability(x[1_500:]) > 0.5) == y[1_500:]).mean() > 0.95
    assert boosted_trees.fit(x[:0], y[:0]).probability(x[:2]).tolist() == [0.5, 0.5]


def test_quality_classifier(spark):
    rows = [(i, ("a fine sentence with words " * 5) if i % 2 else "$$$ ### " * 20, i % 2) for i in range(80)] + [(None, None, None), (900, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality_classifier.train(docs.drop("label"), docs.select("doc_id", "label"))
    scored = quality_classifier.score_quality(docs, model)
    assert scored.where("label is not null and label <> predicted").count() == 0
    assert scored.where("score between 0 and 1").count() == len(rows)


def test_quality_rules(spark):
    text = "one two three four. " * 3 + "\nsame line\nsame line"
    docs = spark.createDataFrame([(1, text, "en"), *[(i, t, None) for i, t in enumerate(ODD_TEXTS, 2)]], "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    first = rows[1]
    assert (first.n_words, first.n_dup_lines, first.n_repeat_words, first.base_failed, first.kept) == (16, 1, 12, True, False)
    assert len(rows) == 8 and not rows[2].kept and rows[2].n_words == 0
    assert quality_rules.judge_quality(docs.limit(0)).count() == 0


def test_quality_rules_reject_short_runs_of_cells(spark):
    # Made-up texts: sentences of a few common and many rare words, and table cells without common words.
    rng = np.random.default_rng(3)
    rare = ["".join(rng.choice(list("abcdefghijklmno"), 5)) for _ in range(3_000)]
    common = "the of and to in is that it was for".split()
    sentence = lambda: " ".join(rng.choice(common if rng.random() < 0.5 else rare) for _ in range(9)).capitalize() + "."
    texts = [" ".join(sentence() for _ in range(8)) for _ in range(80)]
    cells = [" | ".join(rng.choice(rare, 40)) for _ in range(4)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts + cells)], "doc_id long, text string, lang string")
    rows = quality_rules.judge_quality(docs).collect()
    assert not any(r.base_failed for r in rows)
    assert {r.doc_id for r in rows if not r.kept} == {80, 81, 82, 83}


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    expected = {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(ODD_TEXTS)}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect()} == expected


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_decontamination(spark, block_bytes):
    item = " ".join(f"w{i}" for i in range(15))
    benchmark = spark.createDataFrame([(1, item), (2, "Tiny item"), (3, None), (4, "?!")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"x {item.upper()} y"), (2, "a tiny, ITEM b"), (3, None), (4, "w0 w1 w2"), (5, "tiny")], "doc_id long, text string")
    found = decontaminate.find_benchmark_text(docs, benchmark, block_bytes=block_bytes)
    rows = {r.doc_id: (r.n_words, [tuple(s) for s in r.spans], r["items"]) for r in found.collect()}
    assert rows == {1: (17, [(1, 15)], [1]), 2: (4, [(1, 2)], [2]), 3: (0, [], []), 4: (3, [], []), 5: (1, [], [])}
    assert [r.doc_id for r in decontaminate.remove_contaminated(docs, benchmark).orderBy("doc_id").collect()] == [3, 4, 5]


def test_mixing_meets_its_targets(spark):
    rows = [(i, "abc"[i % 3] if i % 7 else None, i % 50) for i in range(600)] + [(None, "a", 0)]
    mixed = curriculum.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), curriculum.cyclic_weights())
    by_source = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size")).collect()
    assert all(abs(r.taken - r.target) <= 1 and r.target <= 2 * r.size for r in by_source)
    assert abs(sum(r.target for r in by_source) - 1.5 * sum(r.size for r in by_source)) < 1e-6
    assert mixed.where("taken > 2 * size or position not between 0 and 1").count() == 0 and mixed.count() == len(rows)


def test_mixing_places_every_reading(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], 10) for i in range(400)], "doc_id long, source string, size long")
    rows = curriculum.mix_sources(docs, curriculum.cyclic_weights((5, 1))).collect()
    assert all(len(r.positions) == -(-r.taken // r.size) and r.positions == sorted(r.positions) for r in rows)
    assert all(r.position == (r.positions[0] if r.positions else None) for r in rows)
    # Source a is read twice, more densely towards the end of the run.
    repeated = [p for r in rows if r.source == "a" for p in r.positions]
    assert len(repeated) == 400 and max(repeated) > 0.99 and sum(p > 0.5 for p in repeated) > 230


def test_url_filter(spark):
    rules = [url_filter.Rule("net", "/", "block"), url_filter.Rule("ok.net", "/en/", "allow")]
    urls = ["http://A.ok.net/en/1?x=1", "http://ok.net/de", "https://notok.net", "http://bad.net/#a", None, "nothing", "http://x.org/a/b?c=d"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.filter_urls(pages, rules).collect()}
    assert rows == {
        0: ("a.ok.net", "/en/1", "ok.net/en/"), 1: ("ok.net", "/de", "net/"), 2: ("notok.net", "", None), 3: ("bad.net", "/", "net/"),
        4: ("", "", None), 5: ("", "", None), 6: ("x.org", "/a/b", None),
    }
    assert url_filter.filter_urls(pages, []).where("verdict <> 'allow'").count() == 0
