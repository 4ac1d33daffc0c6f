"""Near duplicates against brute force over plain Python sets; all texts are made up for the tests."""

import random
import re

import pyarrow as pa

from bronzelake.llm.near_duplicates import near_duplicates, without_near_duplicates
from bronzelake.llm.words import shingle_sets


def shingles(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [shingles(t) for _, t in rows]
    label = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return {i: (len(s), c) for (i, _), s, c in zip(rows, sets, label, strict=True)}


def corpus(rng):
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(2, 6)))
    rows = []
    for _ in range(40):
        base = [word() for _ in range(rng.randint(60, 300))]
        for edits in (0, 0, 2, 4):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy) if edits else "\n".join(copy).upper().replace("É", "é"))
    rows += ["", None, " \t\n", "one two", "ONE  two", "one two three", "x" * 700_000, "b " * 300_000]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_matches_brute_force(spark):
    rows = corpus(random.Random(3))
    df = spark.createDataFrame([(i, t, "a", 1) for i, t in rows], "doc_id long, text string, node string, n int")
    got = {r.doc_id: r for r in near_duplicates(df).collect()}
    want = expected(rows)
    assert {i: r.n_shingles for i, r in got.items()} == {i: n for i, (n, _) in want.items()}
    wrong = [i for i, (_, c) in want.items() if got[i].component_id != c]
    assert len(wrong) <= 1  # a pair just above the threshold may miss all tables
    assert all(r.kept == (i == r.component_id) for i, r in got.items())
    kept = without_near_duplicates(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}


def test_null_ids_repeated_rows_and_empty_table(spark):
    text = "the quick brown fox jumps over the lazy dog again"
    df = spark.createDataFrame([(None, text), (5, text), (5, text), (7, None), (None, "alone")], "doc_id long, text string")
    got = sorted(map(str, near_duplicates(df).select("doc_id", "component_id", "kept").collect()))
    assert got == sorted([
        "Row(doc_id=None, component_id=5, kept=False)",
        "Row(doc_id=5, component_id=5, kept=True)",
        "Row(doc_id=5, component_id=5, kept=True)",
        "Row(doc_id=7, component_id=7, kept=True)",
        "Row(doc_id=None, component_id=None, kept=True)",
    ])
    assert sorted(str(r.doc_id) for r in without_near_duplicates(df).collect()) == ["5", "7", "None"]
    assert near_duplicates(df.limit(0)).count() == 0


def test_shingles_do_not_cross_texts_or_depend_on_blocks():
    texts = ["ab", "cd ef", None, "", "g " * 400_000 + "end", "ab"]
    sets = list(shingle_sets(pa.array(texts), 5))
    assert [len(s) for s in sets] == [1, 1, 0, 0, 2, 1]
    assert sets[0].tolist() == sets[5].tolist()
