"""Packing must be an exact round trip, mixing must match a plain model; texts are made up."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from bronzelake.llm import mixing, packing
from bronzelake.operators.durable import stored

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["Hello, World! it's 42", "", None, "a\tb\r\nc\x0b d\xa0e \x1cf\x85g", "Été  où — naïvé x", "z" * 5000, "the cat " * 9000]


def test_pieces_join_to_the_tokenizers_own_ids(spark):
    rng = random.Random(1)
    texts = TEXTS + [" ".join(rng.choices(["alpha", "Beta.", "γ", "12", "don't"], k=rng.randint(0, 900))) for _ in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    pieces = stored(packing.cut(stored(packing.tokenize(df, VOCABULARY)), 256))
    tokenizer = Tokenizer.from_file(VOCABULARY)
    by_doc, filled = {}, {}
    for r in pieces.collect():
        by_doc.setdefault(r.doc_id, []).append(r)
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length
    for i, text in enumerate(texts):
        parts = sorted(by_doc[i], key=lambda r: r.start)
        assert [r.start for r in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        ids = np.frombuffer(b"".join(r.ids for r in parts), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert sorted(filled) == list(range(len(filled)))
    for k, spans in filled.items():
        ends = 0
        for offset, length in sorted(spans):
            assert offset == ends
            ends += length
        assert ends == 256 or k == len(filled) - 1
    joined = {r.sequence_id: r.ids for r in packing.sequences(pieces).collect()}
    assert all(len(joined[k]) == 1024 for k in range(len(filled) - 1))
    assert packing.packed(df.limit(0)).count() == 0


def model_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [s for s in sizes if s is None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, free, target = 1.5 * sum(sizes.values()), set(names), {}
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 2 * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = 2 * sizes[s]
            left -= target[s]
        free -= over
    return target


def test_targets_and_copies(spark):
    rng = random.Random(2)
    rows = [
        (i, " ".join("w" * rng.randint(1, 9) for _ in range(rng.randint(0, 40))), rng.choice(["b", "a", "é", "Z", None, "hot", "hot", "hot"]), i)
        for i in range(3000)
    ] + [(None, None, "nothing", 0), (5000, "", "nothing", 0), (5001, "one\x0btwo", "tiny", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mixing.with_copies(df.drop("size")).drop("text").collect()
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want, taken = model_targets(sizes), {}
    for r in got:
        assert abs(r.target - want[r.source]) < 1e-6 and r.source_size == sizes[r.source] and 0 <= r.copies <= 2
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
    for s in ("hot", "a", "b", "é", "Z", None):
        assert abs(taken[s] - want[s]) < 0.15 * want[s]
        assert abs(taken[s] - want[s]) <= 60  # half as much again as the longest document
    out = mixing.mixed(df)
    assert out.columns == df.columns
    assert out.count() == sum(r.copies for r in got)
    assert mixing.mixed(df.limit(0)).count() == 0
