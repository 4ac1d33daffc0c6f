"""Links of vectors against brute force over all pairs."""

import numpy as np

from bronzelake.llm import vector_links


def brute_force(rows):
    ok = [v is not None and lab is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v, lab, _ in rows]
    links, label = [0] * len(rows), [i for i, *_ in rows]
    pairs = []
    for a, (_, v, lab, _) in enumerate(rows):
        for b in range(a):
            w = rows[b][1]
            if ok[a] and ok[b] and lab == rows[b][2] and len(v) == len(w):
                x, y = np.array(v, np.float32).astype(float), np.array(w, np.float32).astype(float)
                if x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= 0.93:
                    pairs.append((a, b))
                    links[a] += 1
                    links[b] += 1
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return {i: (links[k], label[k]) for k, (i, *_) in enumerate(rows)}


def test_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vectors = []
    for dims in (64, 64, 64, 6, 1):
        for _ in range(12):
            center = rng.standard_normal(dims)
            vectors += [(center + s * rng.standard_normal(dims)).tolist() for s in (0, 0, 0.1, 0.25, 0.27, 0.3, 0.4)]
    rows = [(k, v, int(rng.integers(0, 2)), "x") for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 64, [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1e-30] * 64, [1e15] * 64]
    rows += [(1000 + k, v, 1, "y") for k, v in enumerate(odd)] + [(2000, vectors[0], None, "z"), (2001, [1.0] * 64, 1, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, node string")
    want = brute_force(rows)
    for tile in (2048, 7):
        monkeypatch.setattr(vector_links, "TILE", tile)
        got = vector_links.linked_vectors(df).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
        assert all(r.kept == (r.vec_id == r.component_id) for r in got) and len(got) == len(rows)
    assert vector_links.linked_vectors(df.limit(0)).count() == 0
