"""Codes and codebooks against a plain version that compares every part with every entry."""

import numpy as np

from bronzelake.llm import vector_codes
from pyspark.sql import functions as F


def plain(vectors, parts, entries, rounds):
    """Codebooks and codes in plain Python integers."""
    whole = {i: [int(np.floor(x * 256)) for x in v] for i, v in vectors.items()}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def assign():
        far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
        return {i: [min((far(part, e), k) for k, e in enumerate(book)) for part, book in zip(v, books, strict=True)] for i, v in cut.items()}

    for _ in range(rounds):
        found = assign()
        for p, book in enumerate(books):
            for k in range(len(book)):
                own = [cut[i][p] for i in cut if found[i][p][1] == k]
                if own:
                    book[k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return books, assign()


def test_codes_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = {i: v for i, v in enumerate(np.round(rng.normal(0, 0.1, (300, 16)), 2).tolist())}
    vectors[7] = vectors[3]  # ties between entries
    vectors[299] = [0.0] * 16
    rows = [(i, v, i % 3 or None, "extra") for i, v in vectors.items()]
    rows += [(900, None, 1, "x"), (901, [0.1] * 15 + [None], 1, "x"), (902, [float("nan")] * 16, 1, "x"), (903, [float("-inf")] * 16, 1, "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string").repartition(3)
    whole = vector_codes.whole_numbers(df)
    books = vector_codes.trained(whole, parts=4, entries=20)
    want_books, want = plain(vectors, 4, 20, 2)
    assert [b.entries.tolist() for b in books] == want_books
    got = {r.vec_id: (list(r.code), r.error) for r in vector_codes.coded(whole, books).collect()}
    assert got == {i: ([k for _, k in found], sum(d for d, _ in found)) for i, found in want.items()}
    near = vector_codes.restored(bytes(got[299][0]), books)
    assert round(float(((near * 256) ** 2).sum())) == got[299][1]


def test_few_vectors_and_none(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0], None), (2, [1.0, 2.5], None)], "vec_id long, embedding array<double>, label int")
    whole = vector_codes.whole_numbers(df)
    books = vector_codes.trained(whole, parts=2)
    assert [r.error for r in vector_codes.coded(whole, books).collect()] == [0, 0]
    none = whole.where(F.lit(False))
    assert vector_codes.trained(none) == [] and vector_codes.coded(none, []).count() == 0
