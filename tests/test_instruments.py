"""Instrument jobs compared with Python models of the listing and the specification pages."""

import collections
import os
import re
import urllib.parse

import pyarrow.parquet as pq
import pytest

from bronzelake.plans import crawl, instruments
from feed_model import load

API = "https://refdata.exchange.invalid/api/"
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def _pages(docs, kind, dataset, no_query, require_rows):
    newest = {}
    for k, d in docs.items():
        url = d["url"]
        if not url.startswith(API) or d["reason"]:
            continue
        path, _, query = url[len(API):].partition("?")
        parts = path.split("/")
        if kind == "security" and (len(parts) != 2 or parts[0] != "securities" or not parts[1].endswith(".xml")):
            continue
        if kind == "security_indices" and (len(parts) != 3 or parts[0] != "securities" or parts[2] != "indices.xml"):
            continue
        if no_query and "?" in url:
            continue
        secid = urllib.parse.unquote(parts[1][:-4] if kind == "security" else parts[1])
        blocks = [b for b in d["blocks"] if b["id"] == dataset and (b["rows"] or not require_rows)]
        if require_rows and not blocks:
            continue
        key = (d["fetched_at"], k)
        if secid not in newest or key > newest[secid][0]:
            newest[secid] = (key, blocks[-1]["rows"] if blocks else [])
    return newest


def test_security_boards_latest(spark, base):
    pages = _pages(load(base), "security", "boards", False, True)
    want = {}
    for secid, ((at, _), rows) in pages.items():
        for r in rows:
            if r.get("boardid") is not None:
                want.setdefault((secid, r["boardid"]), at)
    got = {(r.secid, r.boardid): r.as_of for r in instruments.security_boards_latest(spark, base).collect()}
    assert got == want


def test_security_description_latest(spark, base):
    pages = _pages(load(base), "security", "description", True, True)
    got = {r.secid: r for r in instruments.security_description_latest(spark, base).collect()}
    assert set(got) == set(pages)
    for secid, (_, rows) in pages.items():
        values = {}
        for r in rows:
            values[r.get("name")] = r.get("value")
        assert got[secid].isin == values.get("ISIN")
        assert got[secid].shortname == values.get("SHORTNAME")
        assert got[secid].faceunit == (values.get("FACEUNIT") or None)


def test_index_membership_keys(spark, base):
    pages = _pages(load(base), "security_indices", "indices", True, False)
    want = set()
    for secid, (_, rows) in pages.items():
        for r in rows:
            if r.get("SECID") is not None:
                want.add((secid, r["SECID"]))
    got = {(r.secid, r.index_secid) for r in instruments.index_membership(spark, base).collect()}
    assert got == want


def _snapshot(base, name):
    """The rows of the newest snapshot of a dictionary."""
    rows = pq.read_table(f"{base}/{name}.parquet").to_pylist()
    newest = max(r["load_date"] for r in rows)
    return [r for r in rows if r["load_date"] == newest]


def test_index_constituent_counts(spark, base):
    pages = _pages(load(base), "security_indices", "indices", True, False)
    days = sorted({r[c] for _, rows in pages.values() for r in rows for c in ("FROM", "TILL") if DATE.fullmatch(r.get(c) or "")})
    is_date = lambda text: DATE.fullmatch(text or "") is not None
    for day in ("2026-12-15", days[len(days) // 2]):
        members = collections.defaultdict(set)
        for secid, (_, rows) in pages.items():
            for r in rows:
                begun = is_date(r.get("FROM")) and r["FROM"] <= day
                if r.get("SECID") is not None and begun and not (is_date(r.get("TILL")) and r["TILL"] < day):
                    members[r["SECID"]].add(secid)
        got = {r.index_secid: r.n_members for r in instruments.index_constituent_counts(spark, base, day).collect()}
        assert got == {index: len(secids) for index, secids in members.items()}


def test_listing_vs_feed_mismatch(spark, base):
    pages = _pages(load(base), "security", "boards", False, True)
    want = []
    for s in pq.read_table(f"{base}/securities.parquet").to_pylist():
        (at, _), rows = pages.get(s["secid"], ((None, None), []))
        boards = {r["boardid"]: r for r in reversed(rows) if r.get("boardid") is not None}
        primary = min((b for b, r in boards.items() if r.get("is_primary") == "1"), default=None)
        if boards and s["primary_boardid"] != primary:
            want.append((s["secid"], s["primary_boardid"], primary, s["primary_boardid"] in boards, at))
    got = [tuple(r) for r in instruments.listing_vs_feed_mismatch(spark, base).collect()]
    assert want and sorted(got, key=repr) == sorted(want, key=repr)


def test_listings_per_market(spark, base):
    engines = {r["id"] for r in _snapshot(base, "engine_snapshots")} - {None}
    markets = {r["id"] for r in _snapshot(base, "market_snapshots") if r["trade_engine_id"] in engines} - {None}
    listed, traded = collections.defaultdict(set), collections.defaultdict(set)
    for secid, (_, rows) in _pages(load(base), "security", "boards", False, True).items():
        for r in {r["boardid"]: r for r in reversed(rows) if r.get("boardid") is not None}.values():
            if r.get("market_id") in markets:
                listed[r["market_id"]].add(secid)
                if r.get("is_traded") == "1":
                    traded[r["market_id"]].add(secid)
    got = {r.market_id: (r.n_securities, r.n_traded) for r in instruments.listings_per_market(spark, base).collect()}
    assert listed and got == {m: (len(s), len(traded[m])) for m, s in listed.items()}


def test_identity_clusters_match_union_find(spark, base):
    rows = pq.read_table(f"{base}/securities.parquet").to_pylist()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for r in rows:
        for kind in ("isin", "regnumber"):
            v = (r[kind] or "").strip()
            if v:
                a, b = find(r["secid"]), find((kind, v))
                if a != b:
                    parent[a] = b
    groups = {}
    for r in rows:
        groups.setdefault(find(r["secid"]), []).append(r["secid"])
    want = {s: (min(g), len(g)) for g in groups.values() if len(g) > 1 for s in g}
    got = {r.secid: (r.cluster_id, r.cluster_size) for r in instruments.instrument_identity_clusters(spark, base).collect()}
    assert got == want


def test_approx_column_cardinality_bounds(spark, base):
    table = pq.read_table(f"{base}/securities.parquet").to_pylist()
    got = {r.column: r for r in instruments.approx_column_cardinality(spark, base).collect()}
    for c in table[0]:
        exact = len({r[c] for r in table if r[c] is not None})
        est = got[c].approx_distinct
        assert est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact
        assert got[c].n_null == sum(r[c] is None for r in table)


def test_expand_endpoints_percent_encoding(spark, base):
    secs = [r["secid"] for r in pq.read_table(f"{base}/securities.parquet").to_pylist()]
    templates = pq.read_table(f"{base}/endpoint_templates.parquet").to_pylist()
    want = set()
    for t in templates:
        if "{secid}" in t["template"]:
            want |= {(t["template_id"], s, t["template"].replace("{secid}", urllib.parse.quote(s, safe="-._~"))) for s in secs}
        else:
            want.add((t["template_id"], None, t["template"]))
    got = {(r.template_id, r.secid, r.url) for r in crawl.expand_endpoints(spark, base).collect()}
    assert got == want


def test_heavy_hitters_are_the_top_counts(spark, base):
    counts = {}
    for k, d in load(base).items():
        path = d["url"][len(API):].split("?")[0] if d["url"].startswith(API) else ""
        parts = path.split("/")
        if len(parts) == 2 and parts[0] == "securities" and parts[1].endswith(".xml"):
            s = parts[1][:-4]
        elif len(parts) == 3 and parts[0] == "securities" and parts[2] == "indices.xml":
            s = parts[1]
        else:
            continue
        counts[urllib.parse.unquote(s)] = counts.get(urllib.parse.unquote(s), 0) + 1
    top = sorted(counts.values(), reverse=True)[:10]
    got = instruments_heavy = crawl.heavy_hitter_secids(spark, base).collect()
    assert [r.approx_count for r in got] == top
    assert all(counts[r.secid] == r.approx_count for r in instruments_heavy)
