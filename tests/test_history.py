"""Board history jobs compared with straightforward Python over the snapshot rows."""

import collections
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bronzelake.plans import history as H

COLS = ["board_group_id", "engine_id", "market_id", "boardid", "board_title", "is_traded", "has_candles", "is_primary"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def boards(request, data_dir):
    base = os.path.join(data_dir, request.param)
    by_date = collections.defaultdict(list)
    for r in pq.read_table(f"{base}/board_snapshots.parquet").to_pylist():
        by_date[r["load_date"]].append(r)
    return base, by_date


def test_snapshot_changes(spark, boards):
    base, by_date = boards
    dates = sorted(by_date)
    want = []
    for p, l in zip(dates, dates[1:]):
        pub = [c for c in COLS if any(r[c] is not None for r in by_date[p]) and any(r[c] is not None for r in by_date[l])]
        sets = []
        for d in (p, l):
            s = collections.defaultdict(set)
            for r in by_date[d]:
                s[r["id"]].add(tuple(r[c] for c in pub))
            sets.append(s)
        sp, sl = sets
        for i in set(sp) | set(sl):
            change = "added" if i not in sp else "removed" if i not in sl else "changed" if sp[i] != sl[i] else None
            if change:
                want.append((l, p, i, change))
    got = [tuple(r) for r in H.snapshot_changes(spark, base).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def _single_rows(by_date):
    per, open_ids = collections.defaultdict(dict), set()
    for d, rows in by_date.items():
        seen = {}
        for r in rows:
            if r["id"] is None:
                continue
            v = tuple(r[c] for c in COLS)
            if seen.get(r["id"], v) != v:
                open_ids.add(r["id"])
            seen[r["id"]] = v
        for i, v in seen.items():
            per[i][d] = v
    return per, open_ids


def test_board_history_scd2(spark, boards):
    base, by_date = boards
    dates = sorted(by_date)
    per, open_ids = _single_rows(by_date)
    want = []
    for i, m in per.items():
        if i in open_ids:
            continue
        cur = None
        for k, d in enumerate(dates):
            if d in m and cur and cur[2] == k - 1 and cur[3] == m[d]:
                cur[1], cur[2] = d, k
                continue
            if cur:
                want.append((i, cur[0], cur[1], cur[1] == dates[-1], *cur[3]))
            cur = [d, d, k, m[d]] if d in m else None
        if cur:
            want.append((i, cur[0], cur[1], cur[1] == dates[-1], *cur[3]))
    got = [tuple(r) for r in H.board_history_scd2(spark, base).collect() if r[0] not in open_ids]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_upsert_in_two_steps_equals_replay_and_is_idempotent(spark, boards, scratch):
    base, by_date = boards
    dates = sorted(by_date)
    tracked = ["boardid", "board_title", "market_id", "is_traded"]
    state, prev = {}, None
    _, open_ids = _single_rows(by_date)
    for d in dates:
        present = {}
        for r in by_date[d]:
            if r["id"] is not None:
                present.setdefault(r["id"], tuple(r[c] for c in tracked))
        for i, v in present.items():
            s = state.get(i)
            if s is None:
                state[i] = dict(v=v, first=d, last=d, changed=d)
                continue
            if s["last"] != prev or s["v"] != v:
                s["changed"] = d
            s["v"], s["last"] = v, d
        prev = d
    want = [(i, *s["v"], s["last"] != dates[-1], s["first"], s["last"], s["changed"]) for i, s in state.items() if i not in open_ids]
    table = spark.read.parquet(f"{base}/board_snapshots.parquet")
    H.upsert_boards(spark, table.where(F.col("load_date") <= dates[len(dates) // 2]), scratch).collect()
    for _ in range(2):
        got = [tuple(r) for r in H.upsert_boards(spark, table, scratch).collect() if r[0] not in open_ids]
        assert sorted(map(repr, got)) == sorted(map(repr, want))
