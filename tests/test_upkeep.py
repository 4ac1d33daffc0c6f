"""Late responses, retracted runs and headerless pages, against a plain model of what each partition holds."""

import collections
import os

import pytest

from bronzelake.operators.lake import LakeLayout, read_dataset
from bronzelake.plans import upkeep
from bronzelake.plans.lake import load_documents, manifest, quarantined
from bronzelake.sources.feed import read_feed
from feed_model import lake_winners, load, unique
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def feed(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    return read_feed(spark, base), load(base)


def partitions(docs):
    """{(dataset, date): (rows as sets of their values, documents)} of accepted ``docs``."""
    out = collections.defaultdict(lambda: ([], set()))
    for d in docs:
        for b in [] if d["reason"] else lake_winners(d["blocks"]):
            rows, ids = out[b["id"], d["fetched_at"].date()]
            rows += [frozenset((k, v) for k, v in r.items() if k in b["names"]) for r in b["rows"]]
            ids.add(d["doc_id"])
    return {k: (collections.Counter(rows), ids) for k, (rows, ids) in out.items()}


def held(spark, layout):
    out = collections.defaultdict(collections.Counter)
    for dataset_id in {r.dataset_id for r in manifest(spark, layout).collect()}:
        for row in read_dataset(spark, layout, dataset_id).collect():
            values = row.asDict()
            date = values.pop("load_date")
            out[dataset_id, date][frozenset((k, v) for k, v in values.items() if v is not None)] += 1
    return dict(out)


def rows_only(parts):
    return {k: rows for k, (rows, _) in parts.items()}


def test_late_responses_complete_their_partitions(spark, feed, scratch):
    responses, docs = feed
    layout = LakeLayout(scratch)
    load_documents(spark, responses.where(F.to_date("landed_at") <= F.to_date("fetched_at")), layout)
    got = {(r[0], r[1]): tuple(r[2:]) for r in upkeep.repair_late_partitions(spark, responses, layout).collect()}
    on_time = partitions(d for d in docs.values() if d["landed_at"].date() <= d["fetched_at"].date())
    late = partitions(d for d in docs.values() if d["landed_at"].date() > d["fetched_at"].date())
    whole = partitions(docs.values())
    want = {
        k: (on_time[k][0].total() if k in on_time else 0, whole[k][0].total(), len(ids)) for k, (_, ids) in late.items()
    }
    assert got == want
    assert held(spark, layout) == rows_only(whole)
    assert upkeep.repair_late_partitions(spark, responses, layout).count() == 0


def test_a_retracted_run_leaves_no_trace(spark, feed, scratch):
    responses, docs = feed
    layout = LakeLayout(scratch)
    load_documents(spark, responses, layout)
    got = {(r[0], r[1]): tuple(r[2:]) for r in upkeep.retract_run(spark, responses, layout).collect()}
    run = min(d["run_id"] for d in docs.values() if not d["reason"] and lake_winners(d["blocks"]))
    own = partitions(d for d in docs.values() if d["run_id"] == run)
    left = partitions(d for d in docs.values() if d["run_id"] != run)
    none = (collections.Counter(), ())
    assert got == {k: (rows.total(), left.get(k, none)[0].total(), len(left.get(k, none)[1])) for k, (rows, _) in own.items()}
    assert held(spark, layout) == rows_only(left)
    assert upkeep.retract_run(spark, responses, layout, run).count() == 0
    assert held(spark, layout) == rows_only(left)


def test_headerless_pages_borrow_the_latest_earlier_header(spark, feed, scratch):
    responses, docs = feed
    layout = LakeLayout(scratch)
    load_documents(spark, responses, layout)
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in upkeep.recover_headerless(spark, responses, layout).collect()}

    def kind(url):
        path = url.split("/api/")[-1].split("?")[0]
        return "index" if path == "index.xml" else path.count("/")

    want = {}
    for d in docs.values():
        if d["reason"] != "no_header":
            continue
        found = {}
        for b in lake_winners(d["blocks"]):
            lenders = [
                (e["fetched_at"], e["doc_id"], unique(w["names"]))
                for e in docs.values() if not e["reason"] and kind(e["url"]) == kind(d["url"]) and e["fetched_at"] <= d["fetched_at"]
                for w in lake_winners(e["blocks"]) if w["id"] == b["id"]
            ]
            lender = (None, None, unique(b["names"])) if b["names"] else max(lenders, default=None)
            found[d["doc_id"], b["id"]] = lender and (lender[1], lender[2], len(b["rows"]))
        if all(found.values()):
            want |= found
    assert got == want and want
    recovered = {doc for doc, _ in want}
    assert {r.doc_id for r in quarantined(spark, layout).collect()} == {k for k, d in docs.items() if d["reason"]} - recovered
    total = sum(rows.total() for rows, _ in partitions(docs.values()).values()) + sum(n for *_, n in want.values())
    assert sum(c.total() for c in held(spark, layout).values()) == total
    upkeep.recover_headerless(spark, responses, layout).collect()
    assert sum(c.total() for c in held(spark, layout).values()) == total
