"""The response archive, outdated pages, the change log and exported dictionaries, against plain versions."""

import collections
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from bronzelake.plans import archive, change_log, export, reconcile
from bronzelake.sources.feed import read_feed
from bronzelake.sources.tsv import read_dictionary
from bronzelake.tables import DICTIONARIES
from feed_model import lake_winners, load, unique

INDEX = "https://refdata.exchange.invalid/api/index.xml"


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def feed(request, data_dir):
    base = os.path.join(data_dir, request.param)
    return base, load(base)


def daily_index(docs):
    """{(day, dataset): (declared columns, rows)} of the newest valid index document of each day."""
    newest = {}
    for d in sorted(docs.values(), key=lambda d: (d["fetched_at"], d["doc_id"])):
        if d["url"] == INDEX and not d["reason"]:
            newest[d["fetched_at"].date()] = d
    return {(day, b["id"]): (unique(b["names"]), b["rows"]) for day, d in newest.items() for b in lake_winners(d["blocks"])}


def test_archive_gives_every_response_back(spark, feed, scratch):
    base, docs = feed
    landed = read_feed(spark, base)
    columns = landed.columns
    first = landed.where("run_id % 2 = 0")
    archive.add_to_archive(first, scratch)
    got = [tuple(r) for r in archive.archive_responses(spark, base, scratch).collect()]
    shared = collections.defaultdict(list)
    for d in docs.values():
        if d["body"] is not None:
            shared[d["body"]].append((d["fetched_at"], d["doc_id"]))
    assert sorted(got) == sorted((min(s)[1], len(body), len(s), max(s)[0]) for body, s in shared.items())
    files = sorted(os.listdir(f"{scratch}/bodies") + os.listdir(f"{scratch}/responses"))
    archive.add_to_archive(landed, scratch)
    assert files == sorted(os.listdir(f"{scratch}/bodies") + os.listdir(f"{scratch}/responses"))
    assert spark.read.parquet(f"{scratch}/bodies").count() == len(shared)
    back = {r.doc_id: tuple(r) for r in archive.restored(spark, scratch).select(*columns).collect()}
    assert back == {i: tuple(d[c] for c in columns) for i, d in docs.items()}


def test_outdated_pages(spark, feed):
    base, docs = feed
    boards = lambda d: next((b for b in reversed(d["blocks"]) if b["id"] == "boards" and b["rows"]), None)
    pages, dictionary = [], []
    for d in docs.values():
        path = d["url"].removeprefix("https://refdata.exchange.invalid/api/")
        if d["reason"] or "?" in path or not boards(d):
            continue
        if path == "index.xml":
            dictionary.append(d)
        elif path.startswith("securities/") and path.count("/") == 1:
            pages.append(d)
    want = set()
    for p in pages:
        earlier = [d for d in dictionary if d["fetched_at"] <= p["fetched_at"]]
        if not earlier:
            continue
        index = max(earlier, key=lambda d: (d["fetched_at"], d["doc_id"]))
        for r in boards(p)["rows"]:
            if (board := r.get("boardid")) is None:
                continue
            same = [i for i in boards(index)["rows"] if i.get("boardid") == board]
            if not same:
                want.add((p["doc_id"], board, "boardid", board, index["doc_id"]))
                continue
            for f, c in reconcile.BOARD_FIELDS.items():
                declared = f in boards(p)["names"] and c in boards(index)["names"]
                if declared and r.get(f) not in [i.get(c) for i in same]:
                    want.add((p["doc_id"], board, f, r.get(f), index["doc_id"]))
    got = [tuple(r) for r in reconcile.outdated_pages(spark, base).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_pages_are_compared_with_declared_fields_of_the_newest_dictionary(spark):
    row = "struct<`@boardid`: string, `@title`: string, `@board_title`: string, `@board_group_id`: string, `@market_id`: string, `@engine_id`: string, `@is_traded`: string>"
    schema = f"doc_id string, fetched_at timestamp_ntz, rows array<{row}>, columns array<string>"
    at = lambda hour: dt.datetime(2026, 10, 1, hour)
    index = ["boardid", "board_title", "market_id"]
    dictionary = spark.createDataFrame([
        ("i1", at(1), [("A", None, "old", None, "1", None, None)], index),
        ("i2", at(2), [("A", None, "x", None, None, None, None), ("A", None, "y", None, "2", None, None), (None,) * 7], index),
        ("i3", at(2), [("A", None, "x", None, None, None, None)], ["board_title"]),
    ], schema)
    page = ["boardid", "title", "market_id", "is_traded"]
    pages = spark.createDataFrame([
        ("early", at(0), [("A", "old", None, None, "1", None, "1")], page),
        ("p1", at(1), [("A", "new", None, None, "1", None, "1"), ("B", "b", None, None, "1", None, "1")], page),
        ("p2", at(5), [("A", "y", None, None, None, None, "1"), (None, "n", None, None, "1", None, "1")], page),
    ], schema)
    rows = lambda d: sorted(tuple(r) for r in reconcile.page_contradictions(pages, d).collect())
    before = [("p1", "A", "title", "new", "i1"), ("p1", "B", "boardid", "B", "i1")]
    assert rows(dictionary.where("doc_id != 'i3'")) == before
    assert rows(dictionary) == before  # i3 ties with i2 and is the greater; it names no boards to compare
    assert rows(dictionary.where("false")) == []


def test_change_log(spark, feed):
    base, docs = feed
    published = daily_index(docs)
    want, states = set(), {}
    for d in DICTIONARIES:
        table = pq.read_table(f"{base}/{d.table}.parquet").to_pylist()
        columns = [c for c in pq.read_schema(f"{base}/{d.table}.parquet").names if c != "load_date"]
        days = collections.defaultdict(list)
        for r in table:
            days[r["load_date"]].append([r[c] for c in columns])
        last = max(days, default=dt.date.min)
        for (day, name), (declared, rows) in published.items():
            if name == d.name and day > last:
                days[day] = [[r.get(c) if c in declared else None for c in columns] for r in rows]
        before = {}
        for day in sorted(days):
            now = {}
            for r in sorted(days[day], key=lambda r: [(v is not None, (v or "").encode()) for v in r], reverse=True):
                entry = r[columns.index(d.key)]
                if entry is not None:
                    now[entry] = r
            for entry in now.keys() | before.keys():
                old, new = (x.get(entry, [None] * len(columns)) for x in (before, now))
                want |= {(d.name, day, entry, c, a, b) for c, a, b in zip(columns, old, new) if a != b}
            before = now
            states[d.name, day] = {e: {c: v for c, v in zip(columns, r) if v is not None} for e, r in now.items()}
    log = change_log.publish_change_log(spark, base)
    got = [tuple(r) for r in log.collect()]
    assert len(got) == len(want) and set(got) == want
    for name, day in [max(k for k in states if k[0] == "boards"), min(k for k in states if k[0] == "markets")]:
        assert {r.entry: r["values"] for r in change_log.dictionary_on(log, name, day).collect()} == states[name, day]


def test_exported_dictionaries(spark, feed, scratch):
    base, docs = feed
    want, rejected = {}, 0
    for key, (columns, rows) in daily_index(docs).items():
        values = [[r.get(c, "") for c in columns] for r in rows]
        fit = [v for v in values if not any(c in x for x in v for c in "\t\n\r")]
        rejected += len(values) - len(fit)
        want[key] = ["\t".join(v) for v in [columns, *fit]]
    for _ in range(2):  # again, over the files of the first export
        lines = export.export_dictionaries(spark, base, scratch).collect()
        got = collections.defaultdict(dict)
        for r in lines:
            got[r.load_date, r.dataset_id][r.line_no] = r.line
        assert {k: [v[n] for n in sorted(v)] for k, v in got.items()} == want
        assert all(sorted(v) == list(range(1, len(v) + 1)) for v in got.values())
        for (day, name), text in want.items():
            with open(f"{scratch}/{day}/{name}.txt", encoding="utf-8", newline="") as f:
                assert f.read() == "".join(line + "\n" for line in text)
    assert sum(spark.read.parquet(f"{scratch}/_rejected/{f}").count() for f in os.listdir(f"{scratch}/_rejected")) == 2 * rejected
    (day, name), text = next((k, v) for k, v in want.items() if k[1] == "boards")
    back = read_dictionary(spark, f"{scratch}/{day}/{name}.txt")
    assert back.columns == text[0].split("\t")
    assert [tuple(r) for r in back.collect()] == [tuple(v or None for v in line.split("\t")) for line in text[1:]]


def test_values_that_the_text_format_cannot_hold(spark):
    schema = "load_date date, dataset_id string, row_idx int, columns array<string>, row struct<`@a`: string, `@b`: string>"
    day = dt.date(2026, 10, 1)
    values = [("1", None), ("x\ty", "2"), ("", ' "q" '), ("x\ny", "\r"), ("1", "undeclared")]
    rows = [(day, "d", i, ["b", "a"] if i < 4 else ["a"], v) for i, v in enumerate(values[:4])]
    rows.append((day, "e", 0, ["a"], values[4]))
    got = export.dictionary_lines(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.dataset_id, r.line_no, r.line) for r in got if r.fits) == [
        ("d", 1, "b\ta"), ("d", 2, "\t1"), ("d", 3, ' "q" \t'), ("e", 1, "a"), ("e", 2, "1"),
    ]
    assert sorted(r.line for r in got if not r.fits) == ["\r\tx\ny", "2\tx\ty"]
