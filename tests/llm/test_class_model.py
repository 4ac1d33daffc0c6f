"""The class model against exact word statistics and by its fit to held-out texts, made up here."""

import collections
import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from bronzelake.llm import class_model
from bronzelake.llm.words import find_words


def corpus():
    rng = random.Random(5)
    kinds = [[f"{c}{i}{e}" for i in range(40)] for c, e in (("de", "en"), ("le", "eau"), ("th", "ing"))]
    rows = []
    for i in range(400):
        words = rng.choice(kinds)
        rows.append((i, " ".join(rng.choices(words, k=rng.randint(1, 60))) + (f" Rare{i} once" if i % 5 == 0 else "")))
    return rows + [(400, None), (401, ""), (402, " \n"), (None, "LE1eau le1eau"), (404, "le2eau " * 200_000)]


def test_counts_are_exact_and_held_out_texts_fit_better(spark, monkeypatch):
    rows = corpus()
    df = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, n_tokens int")
    tokens = {i: (t or "").lower().split() + [None] for i, t in rows}
    counts = collections.Counter(w for i, ws in tokens.items() if i is None or i % 4 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for common in (200_000, 30):
        monkeypatch.setattr(class_model, "COMMON_WORDS", common)
        got = class_model.scored(df, F.col("doc_id") % 4 != 0).collect()
        assert len(got) == len(rows)
        for r in got:
            own = tokens[r.doc_id]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
            assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
        held_out = [r for r in got if not r.learned and r.n_tokens > 5 and r.doc_id < 400]
        assert sum(r.score for r in held_out) > 0.97 * sum(r.base_score for r in held_out)
        familiar = [r for r in held_out if r.n_known == r.n_tokens]
        assert sum(r.score > r.base_score for r in familiar) > 0.95 * len(familiar) > 50
    assert class_model.scored(df.limit(0), F.lit(True)).count() == 0
    assert class_model.scored(df, F.lit(False)).agg(F.max("n_known")).first()[0] == 0


def test_scores_follow_from_the_classes_of_all_words(spark, monkeypatch):
    rows = [(i, t) for i, t in corpus() if i != 404]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for common in (200_000, 30):
        monkeypatch.setattr(class_model, "COMMON_WORDS", common)
        texts = df.where(F.coalesce(F.col("doc_id") % 4 != 0, F.lit(True)))
        vocabulary, least = class_model._vocabulary(class_model._word_counts(texts))
        words, contexts, model, _ = class_model._clustered(texts, vocabulary, least)
        table = {r["word"]: (r["class"], r["n"]) for r in words.collect()}
        assert len(table) == class_model._word_counts(texts).count()

        def plain(text):
            total, before = 0.0, contexts.end
            for word in [*(text or "").split(), None]:
                found = word and find_words(pa.array([word]))
                key = int(found.hashes.view(np.int64)[0]) if word else 0
                own, n = table.get(key) or (int(contexts.endings[class_model._endings(found)[0]]), 0)
                total += model.transitions[before, own] - model.sizes[own] + math.log10(n + 1)
                before = int(contexts.of(found)[0]) if word else None
            return total

        got = {r.doc_id: r.score for r in class_model.scored(df, F.col("doc_id") % 4 != 0).collect()}
        assert all(math.isclose(got[i], plain(t), rel_tol=1e-9) for i, t in rows)


def likelihood(follows, own, classes):
    member = np.eye(classes)[own]
    between = member.T @ follows @ member
    info = lambda x: (x * np.log(np.maximum(x, 1))).sum()
    return info(between) - info(between.sum(axis=0)) - info(between.sum(axis=1))


def test_exchange_finds_a_local_optimum():
    rng = np.random.default_rng(1)
    follows = rng.poisson(np.kron(np.array([[1, 9], [9, 1]]), np.ones((6, 6)))).astype(float)
    own = class_model.exchange(follows, 2, 50)
    best = likelihood(follows, own, 2)
    for item in range(12):
        other = own.copy()
        other[item] = 1 - other[item]
        assert likelihood(follows, other, 2) <= best + 1e-6
    assert len(set(own[:6])) == len(set(own[6:])) == 1
