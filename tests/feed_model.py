"""An independent per-document model of the feed, written with ElementTree on raw bytes."""

import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq

DATASET_ID = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


def analyse(body, status):
    d = {"status": status, "blocks": None, "well_formed": False}
    if body is not None:
        try:
            root = ET.fromstring(body)
            d["well_formed"] = True
        except ET.ParseError:
            root = None
        if root is not None:
            d["blocks"] = [
                dict(
                    idx=i, id=data.get("id"),
                    names=[c.get("name") for c in data.findall("./metadata/columns/column")],
                    rows=[dict(r.attrib) for r in data.findall("./rows/row")],
                )
                for i, data in enumerate(root.findall("./data"))
            ]
    reason = None
    if not 200 <= status <= 299:
        reason = "status"
    elif body is None or len(body) == 0:
        reason = "empty"
    elif not d["well_formed"]:
        reason = "malformed"
    else:
        b = d["blocks"]
        if any(x["id"] is None or not DATASET_ID.fullmatch(x["id"]) for x in b):
            reason = "dataset_id"
        elif any(n is None for x in b for n in x["names"]):
            reason = "column_name"
        elif any("load_date" in x["names"] or len(set(x["names"])) != len({n.lower() for n in x["names"]}) for x in b):
            reason = "reserved_column"
        elif any(x["rows"] and not x["names"] for x in b):
            reason = "no_header"
    d["reason"] = reason
    return d


def load(base):
    docs = {}
    for r in pq.read_table(f"{base}/feed_responses.parquet").to_pylist():
        if r["doc_id"] not in docs:
            a = analyse(r["body"], r["status"])
            a.update(r)
            docs[r["doc_id"]] = a
    return docs


def lake_winners(blocks):
    out = {}
    for b in blocks:
        if b["rows"]:
            out[b["id"]] = b
    return sorted(out.values(), key=lambda b: b["idx"])


def unique(names):
    seen = []
    for n in names:
        if n not in seen:
            seen.append(n)
    return seen
