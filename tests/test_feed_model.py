"""Document-level queries compared with an ElementTree model of every landed response."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from bronzelake.operators.lake import read_dataset
from bronzelake.plans import documents as D
from bronzelake.plans import lake as L
from feed_model import lake_winners, load, unique


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, data_dir):
    base = os.path.join(data_dir, request.param)
    return base, load(base)


def same(got, want):
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_quarantine(spark, feed):
    base, docs = feed
    same([tuple(r) for r in D.quarantine_documents(spark, base).collect()],
         [(k, d["url"], d["status"], d["reason"]) for k, d in docs.items() if d["reason"]])


def test_blocks_and_headers(spark, feed):
    base, docs = feed
    same([tuple(r) for r in D.dataset_blocks(spark, base).collect()],
         [(k, b["idx"], b["id"], len(b["names"]), len(b["rows"])) for k, d in docs.items() if d["well_formed"] for b in d["blocks"]])
    same([tuple(r) for r in D.dataset_headers(spark, base).collect()],
         [(k, b["idx"], b["id"], i, n) for k, d in docs.items() if d["well_formed"] for b in d["blocks"] for i, n in enumerate(b["names"])])


def test_header_versions(spark, feed):
    base, docs = feed
    seen = {}
    for k, d in docs.items():
        for b in d["blocks"] if d["well_formed"] and 200 <= d["status"] <= 299 else []:
            if b["id"] is not None and None not in b["names"]:
                seen.setdefault((b["id"], tuple(b["names"])), {})[k] = d["fetched_at"]
    want = [(i, list(names), len(at), min(at.values()), max(at.values())) for (i, names), at in seen.items()]
    assert want
    same([tuple(r) for r in D.header_versions(spark, base).collect()], want)


def test_last_block_wins(spark, feed):
    base, docs = feed
    want = []
    for k, d in docs.items():
        if not d["well_formed"]:
            continue
        ids = {}
        for b in d["blocks"]:
            if b["id"] is None:
                continue
            e = ids.setdefault(b["id"], [0, None, None])
            e[0] += 1
            e[1] = b["idx"]
            if b["rows"]:
                e[2] = b["idx"]
        want += [(k, i, *v) for i, v in ids.items()]
    same([tuple(r) for r in D.last_block_wins(spark, base).collect()], want)


def test_decode_documents(spark, feed):
    base, docs = feed
    got = {r["doc_id"]: (r["charset"], r["ok"], r["text"]) for r in D.decode_documents(spark, base).collect()}
    for k, d in docs.items():
        body = d["body"]
        charset, ok, text = got[k]
        if body is None:
            assert (charset, ok, text) == (None, True, None)
            continue
        try:
            want = body.decode({"windows-1251": "cp1251"}.get(charset, charset))
        except UnicodeDecodeError:
            want = None
        assert ok == (want is not None)
        assert text == want


def test_datasets_schema_and_extract(spark, feed):
    base, docs = feed
    summary, columns = {}, {}
    extracted = []
    for k, d in sorted(docs.items()):
        if d["reason"]:
            continue
        for b in lake_winners(d["blocks"]):
            e = summary.setdefault(b["id"], [0, 0, None, None])
            e[0] += 1
            e[1] += len(b["rows"])
            e[2] = min(e[2] or d["fetched_at"], d["fetched_at"])
            e[3] = max(e[3] or d["fetched_at"], d["fetched_at"])
            u = columns.setdefault(b["id"], {})
            for pos, n in enumerate(unique(b["names"])):
                u.setdefault(n, [(k, pos), 0])[1] += 1
    same([tuple(r) for r in D.feed_dataset_summary(spark, base).collect()], [(i, *v) for i, v in summary.items()])
    same([tuple(r) for r in D.unified_schema(spark, base).collect()],
         [(i, o, n, v[1]) for i, u in columns.items() for o, (n, v) in enumerate(sorted(u.items(), key=lambda kv: kv[1][0]))])
    cols = [n for n, _ in sorted(columns.get("indices", {}).items(), key=lambda kv: kv[1][0])]
    for k, d in sorted(docs.items()):
        if d["reason"]:
            continue
        for b in lake_winners(d["blocks"]):
            if b["id"] == "indices":
                extracted += [(k, i, *[r.get(c) if c in b["names"] else None for c in cols]) for i, r in enumerate(b["rows"])]
    same([tuple(r) for r in D.extract_dataset(spark, base).collect()], extracted)


def test_ingest_bronze_matches_model_and_is_idempotent(spark, feed):
    base, docs = feed
    day = dt.date(2026, 11, 16)
    want = {}
    for k, d in sorted(docs.items()):
        if d["fetched_at"].date() != day or d["reason"]:
            continue
        for b in lake_winners(d["blocks"]):
            e = want.setdefault(b["id"], {"cols": [], "rows": [], "docs": set()})
            e["cols"] += [n for n in unique(b["names"]) if n not in e["cols"]]
            e["docs"].add(k)
            e["rows"] += [(b, r) for r in b["rows"]]
    for _ in range(2):
        manifest = sorted((r.dataset_id, r.load_date, r.n_rows, r.n_docs) for r in L.ingest_bronze(spark, base).collect())
        assert manifest == sorted((i, day, len(e["rows"]), len(e["docs"])) for i, e in want.items())
    layout = L.default_layout(spark, base)
    for i, e in want.items():
        df = read_dataset(spark, layout, i).where(F.col("load_date") == day).drop("load_date")
        assert df.columns == e["cols"]
        same([tuple(r) for r in df.collect()],
             [tuple(r.get(c) if c in b["names"] else None for c in e["cols"]) for b, r in e["rows"]])
