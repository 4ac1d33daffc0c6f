import random

from bronzelake.operators.components import connected_components, smallest_reachable


def brute_force(pairs):
    label = {n: n for p in pairs for n in p}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_long_chain_and_random_links_match_brute_force(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(100)]
    rng.shuffle(chain)
    noise = [(1000 + rng.randrange(60), 1000 + rng.randrange(60)) for _ in range(45)]
    hub = [(5000, 5000 + i) for i in range(1, 50)]
    pairs = chain + noise + hub
    df = spark.createDataFrame([*pairs, (None, 3), (7, None)], "a long, b long")
    got = {r.node: r.component for r in smallest_reachable(df, "a", "b").collect()}
    expected = {n: c for n, c in brute_force(pairs).items() if n != c}
    assert got == expected


def test_shared_keys_link_entities(spark):
    rows = [("b", "k1"), ("a", "k1"), ("c", "k2"), ("b", "k2"), ("z", "k3"), ("b", "k1")]
    df = spark.createDataFrame(rows, "entity string, key string")
    got = {r.entity: r.component for r in connected_components(df).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "z": "z"}


def test_no_links(spark):
    df = spark.createDataFrame([], "a long, b long")
    assert smallest_reachable(df, "a", "b").count() == 0
