"""Flows against brute force, layouts as exact round trips, fingerprints against plain Python."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from bronzelake.llm import fingerprints, resharding


def least_moved(sizes, capacities):
    """Fewest units that must move, by trying every way to fill the new shards."""
    units = [old for old, size in sizes.items() for _ in range(size)]
    best = len(units)
    for target in set(itertools.permutations([n for n, c in enumerate(capacities) for _ in range(c)], len(units))):
        best = min(best, sum(a != b for a, b in zip(units, target, strict=True)))
    return best


@pytest.mark.parametrize(("sizes", "capacities"), [({0: 4, 1: 1}, [2, 2, 1]), ({0: 1, 1: 2, 2: 3}, [3, 3]), ({1: 5}, [2, 3, 2]), ({}, [0, 0])])
def test_flow_is_cheapest_and_complete(sizes, capacities):
    flow = resharding.transfers(sizes, capacities)
    assert sum(t.high - t.low for t in flow if t.old != t.new) == least_moved(sizes, capacities)
    for old, size in sizes.items():
        assert sorted(x for t in flow if t.old == old for x in range(t.low, t.high)) == list(range(size))
    for new, capacity in enumerate(capacities):
        assert sum(t.high - t.low for t in flow if t.new == new) <= capacity


def test_rows_survive_resharding(spark, scratch):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, "", "é" * rng.randint(1, 300)]), min(3, rng.randint(0, 9)), "x") for i in range(2000)] + [(5, "same", 0, "y")] * 3
    old = spark.createDataFrame(rows, "doc_id long, text string, shard int, slot string").repartition(3)
    old = old.withColumns({"new": F.lit(1), "first": F.lit("a"), "_id": F.lit(2)})
    old.write.partitionBy("shard").parquet(f"{scratch}/old")
    done = resharding.reshard(spark, f"{scratch}/old", 6, f"{scratch}/new")
    got = done.rows.collect()
    assert {(r["new"], r["first"], r["_id"]) for r in got} == {(1, "a", 2)}
    key = lambda r: (r[0], r[1] or "", r[1] is None)
    assert sorted(map(key, got)) == sorted(map(key, rows))
    sizes = {}
    for r in got:
        sizes.setdefault(r.shard, []).append((r.slot, len((r.text or "").encode()) + 8))
    assert sorted(sizes) == list(range(6))
    assert all(sorted(s for s, _ in v) == list(range(len(v))) for v in sizes.values())
    total = [sum(n for _, n in v) for v in sizes.values()]
    assert max(total) - min(total) < 3000
    files = done.files.collect()
    read = [r for f in files for r in [(f.shard, *map(lambda x: x, row)) for row in spark.read.parquet(f.path).select("doc_id").collect()]]
    assert sorted(read) == sorted((r.shard, r.doc_id) for r in got)


def model(text):
    return [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text or "").split(" ") if w]


def test_fingerprints(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["a", "bb", "ccc", "é", "x.", "y", "zz"], k=n)) for n in (1, 2, 3, 50, 400, 90_000)]
    texts += [None, "", " \t", texts[4], "  " + texts[3].replace(" ", "\n ")]
    df = spark.createDataFrame(list(enumerate(texts)), "k long, text string")
    got = {r.k: r.fingerprint for r in fingerprints.with_fingerprint(df, "text", "k").collect()}
    assert got[6] == got[7] == got[8] == 0 and got[4] == got[9] and got[3] == got[10]
    for k, text in enumerate(texts):
        words = model(text)
        terms = list(zip(words, words[1:], strict=False)) or [(w, None) for w in words]
        hashed = {
            (r.a, r.b): r.h % 2**64
            for r in spark.createDataFrame(list(set(terms)) or [("", "")], "a string, b string").select("a", "b", F.xxhash64("a", "b").alias("h")).collect()
        }
        votes = [sum(1 if hashed[t] >> bit & 1 else -1 for t in terms) for bit in range(64)]
        assert got[k] % 2**64 == sum(1 << bit for bit, v in enumerate(votes) if v > 0)


def test_a_long_text_may_repeat_one_word(spark):
    df = spark.createDataFrame([(0, "tea " * 100_000), (1, "tea tea")], "k long, text string")
    long, short = fingerprints.with_fingerprint(df, "text", "k").orderBy("k").collect()
    assert long.fingerprint == short.fingerprint == df.select(F.xxhash64(F.lit("tea"), F.lit("tea"))).first()[0]


def test_all_pairs_within_the_radius(spark):
    rng = random.Random(9)
    values = [rng.getrandbits(64) for _ in range(30)]
    for v in list(values):
        for flips in (1, 2, 3, 4):
            values.append(v ^ sum(1 << b for b in rng.sample(range(64), flips)))
    signed = sorted({v - 2**64 if v >> 63 else v for v in values})
    want = {(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= 3}
    df = spark.createDataFrame([(v,) for v in [*signed, signed[0], None]], "fingerprint long")
    got = [(r.a, r.b) for r in fingerprints.near_fingerprints(df).collect()]
    assert len(got) == len(set(got)) and set(got) == want
