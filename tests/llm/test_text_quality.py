"""The classifier is tested by its accuracy on held-out documents; all texts are made up."""

import random
import string

import numpy as np

from bronzelake.llm import text_quality


def sentence(rng, letters):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(rng.randint(30, 120))) + "."


def corpus():
    rng = random.Random(4)
    good = [(i, sentence(rng, "eeeettaaoinshr"), ["en", None, "xx"][i % 20 % 3] if i % 20 > 17 else "en") for i in range(600)]
    bad = [(1000 + i, "".join(rng.choices("QZX#%&!? jk", k=400)), "en") for i in range(100)]
    odd = [(2000, None, "en"), (2001, "", None), (2002, "a", "en"), (None, "eat the tea", "en"), (2003, "tea eat " * 200_000, "zz")]
    return good, bad, odd


def test_held_out_documents_are_told_apart(spark):
    good, bad, odd = corpus()
    docs = spark.createDataFrame([(*r, 1.0, "x") for r in good + bad + odd], "doc_id long, text string, lang string, perplexity double, accepted string")
    labels = [(i, 1, 0) for i, *_ in good[:300]] + [(i, 0, 0) for i, *_ in bad[:50]] + [(None, 1, 0), (5, None, 0), (0, 1, 0)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    kept = text_quality.without_low_quality(docs, labels)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert sum(i is not None and 300 <= i < 600 for i in ids) >= 285
    assert sum(i is not None and 1050 <= i < 1100 for i in ids) == 0
    assert {2000, 2001, 2002} <= set(ids)
    assert text_quality.without_low_quality(docs.limit(0), labels).count() == 0
    assert text_quality.without_low_quality(docs, labels.limit(0)).count() == docs.count()


def test_a_few_foul_words_in_a_long_text_are_noticed(spark):
    good, *_ = corpus()
    foul = [(1000 + i, f"{a} zugkwub {b} {a}", "en") for i, ((_, a, _), (_, b, _)) in enumerate(zip(good[300:350], good[350:400], strict=True))]
    docs = spark.createDataFrame(good + foul, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(300)], "doc_id long, quality int, toxic int")
    ids = [r.doc_id for r in text_quality.without_low_quality(docs, labels).collect()]
    assert sum(300 <= i < 600 for i in ids) >= 285
    assert not [i for i in ids if i >= 1000]


def test_garbled_text_is_told_apart_in_every_script(spark):
    rng = random.Random(6)
    words = ["天气", "今天", "很好", "我们", "喝茶", "学习", "中文"]
    clean = ["".join(rng.choices(words, k=60)) for _ in range(300)]
    garbled = ["".join(rng.sample(t, len(t))) for t in clean[:50]]  # deliberately corrupted for this test
    latin = [(i, sentence(rng, string.ascii_letters), "en") for i in range(600)]
    rows = latin + [(1000 + i, t, "zh") for i, t in enumerate(clean)] + [(2000 + i, t, "zh") for i, t in enumerate(garbled)]
    labels = spark.createDataFrame([(i, 1, 0) for i in [*range(600), *range(1000, 1200)]], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    ids = [r.doc_id for r in text_quality.without_low_quality(docs, labels).collect()]
    assert sum(1200 <= i < 1300 for i in ids) >= 95
    assert not [i for i in ids if i >= 2000]


def test_probabilities_of_each_context_add_up_to_one(spark):
    good, *_ = corpus()
    model = text_quality.trained(spark.createDataFrame(good, "doc_id long, text string, lang string"))
    contexts = np.append(model[-1].contexts, [0, int.from_bytes(b"QZ ea"), int.from_bytes(b"ea QZ")])
    following = (contexts[:, None] << 8 | np.arange(256)).reshape(-1)
    totals = np.exp(text_quality.log_probabilities(model, following)).reshape(-1, 256).sum(axis=1)
    assert np.allclose(totals, 1, atol=1e-3)


def test_the_model_reaches_the_driver_one_size_of_n_grams_at_a_time(spark, monkeypatch):
    good, *_ = corpus()
    fetched, level = [], text_quality._level
    monkeypatch.setattr(text_quality, "_level", lambda shorter, rows: fetched.append(rows.num_rows) or level(shorter, rows))
    monkeypatch.setattr(text_quality, "_GRAMS", 100)
    model = text_quality.trained(spark.createDataFrame(good, "doc_id long, text string, lang string"))
    assert fetched == [len(own.grams) for own in model]
    assert all((np.diff(own.grams) > 0).all() and (np.diff(own.contexts) > 0).all() for own in model)


def test_every_trusted_document_teaches_a_model(spark, monkeypatch):
    good, *_ = corpus()
    taught, count = [], text_quality._longest
    monkeypatch.setattr(text_quality, "_longest", lambda texts: taught.extend(texts.collect()) or count(texts))
    docs = spark.createDataFrame(good, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(400)], "doc_id long, quality int, toxic int")
    judge = text_quality.QualityFilter(docs, labels)
    assert sorted(r.text for r in taught) == sorted(text for _, text, _ in good[:400])
    assert {r.half for r in taught} == {0, 1}
    assert judge.shared is not None
