"""Attribute versions, index changes, the instrument master and stale dictionaries, against plain versions."""

import collections
import datetime as dt
import os
import urllib.parse

import pyarrow.parquet as pq
import pytest

from bronzelake.plans import instruments, quality, timelines
from bronzelake.tables import DICTIONARIES
from feed_model import load


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def feed(request, data_dir):
    base = os.path.join(data_dir, request.param)
    return base, load(base)


def pages(docs, tail, dataset, need_rows):
    """{secid: its valid pages in order, each with the rows of the last block of a dataset}."""
    out = collections.defaultdict(list)
    for d in sorted(docs.values(), key=lambda d: (d["fetched_at"], d["doc_id"])):
        path = d["url"].split("/api/securities/")[-1]
        inner = path.removesuffix(tail)
        if d["reason"] or path == d["url"] or "?" in path or not path.endswith(tail) or "/" in inner:
            continue
        blocks = [b["rows"] for b in d["blocks"] if b["id"] == dataset and (b["rows"] or not need_rows)]
        if blocks or not need_rows:
            out[urllib.parse.unquote(inner)].append((d, blocks[-1] if blocks else []))
    return out


def test_attribute_versions(spark, feed):
    base, docs = feed
    want = set()
    for secid, seen in pages(docs, ".xml", "description", True).items():
        values = [{r["name"]: r.get("value") for r in rows if "name" in r} for _, rows in seen]
        for name in {n for v in values for n in v}:
            start = None
            for i in range(len(seen) + 1):
                ends = start is not None and (i == len(seen) or name not in values[i] or values[i][name] != values[start][name])
                if ends:
                    first, after = seen[start][0], seen[i][0]["fetched_at"] if i < len(seen) else None
                    want.add((secid, name, first["doc_id"], values[start][name], first["fetched_at"], after, i - start))
                    start = None
                if start is None and i < len(seen) and name in values[i]:
                    start = i
    got = [tuple(r) for r in timelines.security_attribute_history(spark, base).collect()]
    assert len(got) == len(want) > 0 and set(got) == want


def _date(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d").date()
    except (TypeError, ValueError):
        return None


def test_index_changes(spark, feed):
    base, docs = feed
    want = set()
    for secid, seen in pages(docs, "/indices.xml", "indices", False).items():
        before = None
        for d, rows in seen:
            day = d["fetched_at"].date()
            held = {
                r["SECID"] for r in rows
                if "SECID" in r and (since := _date(r.get("FROM"))) and since <= day and (_date(r.get("TILL")) or day) >= day
            }
            if before:
                want |= {(secid, i, d["doc_id"], "joined", d["fetched_at"], before[1]) for i in held - before[0]}
                want |= {(secid, i, d["doc_id"], "left", d["fetched_at"], before[1]) for i in before[0] - held}
            before = held, d["fetched_at"]
    got = [tuple(r) for r in timelines.index_membership_changes(spark, base).collect()]
    assert len(got) == len(want) and set(got) == want


def test_security_master(spark, feed):
    base, _ = feed

    def newest(table):
        rows = pq.read_table(f"{base}/{table}.parquet").to_pylist()
        last = max(r["load_date"] for r in rows)
        return sorted((r for r in rows if r["load_date"] == last), key=lambda r: [(v is not None, v) for v in r.values()])

    def first(rows, column, value):
        return next((r for r in rows if value is not None and r[column] == value), collections.defaultdict(lambda: None))

    types, groups, boards, markets, engines = map(
        newest, ("securitytype_snapshots", "securitygroup_snapshots", "board_snapshots", "market_snapshots", "engine_snapshots")
    )
    described = {r.secid: (r.facevalue, r.list_level) for r in instruments.security_description_latest(spark, base).collect()}
    on_boards = collections.Counter(r.secid for r in instruments.security_boards_latest(spark, base).collect())
    indices = {(r.secid, r.index_secid) for r in instruments.index_membership(spark, base).collect()}
    in_indices = collections.Counter(secid for secid, _ in indices)
    want = []
    for s in pq.read_table(f"{base}/securities.parquet").to_pylist():
        board = first(boards, "boardid", s["primary_boardid"])
        want.append((
            s["secid"], s["shortname"], s["isin"], first(types, "security_type_name", s["security_type"])["security_type_title"],
            first(groups, "name", s["security_group"])["title"], board["board_title"], first(markets, "id", board["market_id"])["market_title"],
            first(engines, "id", board["engine_id"])["title"], *described.get(s["secid"], (None, None)), on_boards[s["secid"]], in_indices[s["secid"]],
        ))
    got = [tuple(r) for r in instruments.publish_security_master(spark, base).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_stale_dictionaries(spark, feed):
    base, _ = feed
    found = {}
    for d in DICTIONARIES:
        table = pq.read_table(f"{base}/{d.table}.parquet").to_pylist()
        dates = collections.defaultdict(list)
        for r in table:
            dates[r["load_date"]].append({k: v for k, v in r.items() if k != "load_date"})
        days = sorted(dates)
        changed = days[:1]
        for a, b in zip(days, days[1:]):
            both = [c for c in dates[a][0] if all(any(r[c] is not None for r in dates[x]) for x in (a, b))]
            rows = [{tuple(r[c] for c in both) for r in dates[x]} for x in (a, b)]
            changed += [b] if rows[0] != rows[1] else []
        if days:
            found[d.name] = (days[-1], changed[-1])
    today = max(newest for newest, _ in found.values())
    got = {r[0]: tuple(r[1:]) for r in quality.stale_dictionaries(spark, base).collect()}
    assert got == {k: (newest, last, (today - last).days) for k, (newest, last) in found.items()}
