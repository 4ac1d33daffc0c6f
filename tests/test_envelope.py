"""Hand-written envelopes for the per-document rules. All XML bodies here are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bronzelake.operators.lake import LakeLayout
from bronzelake.plans.lake import build_catalog, load_documents, CatalogError
from bronzelake.sources.datasets import document_index, extract_rows, one_response_per_doc, project_columns, unified_columns, winning_blocks
from bronzelake.sources.envelope import declared_charset, parse_documents, with_text

VENUES = """<?xml version="1.0" encoding="UTF-8"?>
<document>
  <data id="venues">
    <metadata><columns>
      <column name="id"/><column name="code"/><column name="title"/><column name="note"/>
    </columns></metadata>
    <rows>
      <row title="Рынок " code="007" id="1" extra="x"/>
      <row id="2" code="" title="A &amp; B"/>
      <row id="2" code="" title="A &amp; B"/>
      <row id="3" code="1.50" title="null"/>
      <row/>
    </rows>
  </data>
  <data id="empty">
    <metadata><columns><column name="a"/></columns></metadata>
    <rows/>
  </data>
</document>"""

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def responses(spark, docs, day=T0):
    rows = [
        (doc_id, 1, f"https://refdata.exchange.invalid/api/{doc_id}.xml", status, None, day, day,
         None if body is None else (body if isinstance(body, bytes) else body.encode("utf-8")))
        for doc_id, status, body in docs
    ]
    return spark.createDataFrame(
        rows, "doc_id string, run_id bigint, url string, status int, content_type string, "
        "fetched_at timestamp_ntz, landed_at timestamp_ntz, body binary",
    )


def table(spark, docs, dataset_id, mode="lake"):
    feed = responses(spark, docs)
    winners = winning_blocks(document_index(feed).where(F.col("reason").isNull()) if mode == "lake" else document_index(feed), mode)
    winners = winners.where(F.col("dataset_id") == dataset_id)
    cols = [r["column_name"] for r in unified_columns(winners).orderBy("ordinal").collect()]
    rows = extract_rows(one_response_per_doc(feed), cols, mode, mode == "lake", [dataset_id])
    out = rows.orderBy("doc_id", "row_idx").select(*project_columns(rows, cols))
    return cols, [tuple(r) for r in out.collect()]


def reasons(spark, docs):
    return {r["doc_id"]: r["reason"] for r in document_index(responses(spark, docs)).collect()}


def test_fixture_table_keeps_values_as_sent(spark):
    cols, rows = table(spark, [("d1", 200, VENUES)], "venues")
    assert cols == ["id", "code", "title", "note"]
    assert rows == [
        ("1", "007", "Рынок ", None),
        ("2", "", "A & B", None),
        ("2", "", "A & B", None),
        ("3", "1.50", "null", None),
        (None, None, None, None),
    ]


def test_lake_skips_empty_dataset_and_catalog_keeps_it(spark, scratch):
    feed = responses(spark, [("d1", 200, VENUES)])
    manifest = load_documents(spark, feed, LakeLayout(scratch)).collect()
    assert {r["dataset_id"] for r in manifest} == {"venues"}
    catalog = build_catalog(spark, feed, register=False)
    assert catalog.tables["empty"].columns == ["a"]
    assert catalog.tables["empty"].count() == 0
    assert {r["dataset_id"]: r["n_rows"] for r in catalog.summary.collect()} == {"venues": 5, "empty": 0}


def test_value_column_never_takes_row_text(spark):
    body = '<r><data id="t"><metadata><columns><column name="VALUE"/></columns></metadata><rows><row>text</row></rows></data></r>'
    assert table(spark, [("d", 200, body)], "t")[1] == [(None,)]


def test_repeated_id_lake_keeps_last_non_empty_catalog_keeps_last(spark):
    block = '<data id="x"><metadata><columns><column name="v"/></columns></metadata><rows>{}</rows></data>'
    body = "<r>" + block.format('<row v="1"/>') + block.format('<row v="2"/>') + block.format("") + "</r>"
    assert table(spark, [("d", 200, body)], "x")[1] == [("2",)]
    assert table(spark, [("d", 200, body)], "x", mode="catalog")[1] == []


def test_nested_data_ignored_and_wrappers_all_read(spark):
    body = (
        '<r><w><data id="x"><metadata><columns><column name="v"/></columns></metadata><rows><row v="nested"/></rows></data></w>'
        '<data id="x"><metadata><columns><column name="a"/></columns></metadata><metadata><columns><column name="b"/></columns></metadata>'
        '<rows><row a="1" b="2"/></rows><rows><row a="3"/></rows></data></r>'
    )
    cols, rows = table(spark, [("d", 200, body)], "x")
    assert cols == ["a", "b"]
    assert rows == [("1", "2"), ("3", None)]


def test_case_sensitive_attributes(spark):
    body = '<r><data id="x"><metadata><columns><column name="k"/></columns></metadata><rows><row K="upper"/></rows></data></r>'
    assert table(spark, [("d", 200, body)], "x")[1] == [(None,)]


def test_union_by_name_across_documents(spark):
    a = '<r><data id="x"><metadata><columns><column name="a"/><column name="b"/></columns></metadata><rows><row a="1" b="2" c="undeclared"/></rows></data></r>'
    b = '<r><data id="x"><metadata><columns><column name="a"/><column name="c"/></columns></metadata><rows><row a="3" c="4"/></rows></data></r>'
    cols, rows = table(spark, [("d1", 200, a), ("d2", 200, b)], "x")
    assert cols == ["a", "b", "c"]
    assert rows == [("1", "2", None), ("3", None, "4")]


def test_repeated_header_name_counts_once(spark):
    body = '<r><data id="x"><metadata><columns><column name="a"/><column name="b"/><column name="a"/></columns></metadata><rows><row a="1" b="2"/></rows></data></r>'
    assert table(spark, [("d", 200, body)], "x") == (["a", "b"], [("1", "2")])


def test_validation_rules_in_order(spark):
    ok = '<r><data id="x"><metadata><columns><column name="a"/></columns></metadata><rows><row a="1"/></rows></data></r>'
    got = reasons(spark, [
        ("ok", 200, ok),
        ("status", 503, "Service Temporarily Unavailable\n"),
        ("empty", 200, b""),
        ("null", 200, None),
        ("truncated", 200, ok[:40]),
        ("text", 200, "plain text"),
        ("noid", 200, '<r><data><rows/></data></r>'),
        ("badid", 200, '<r><data id="../x"><rows/></data></r>'),
        ("noname", 200, '<r><data id="x"><metadata><columns><column/></columns></metadata></data></r>'),
        ("reserved", 200, '<r><data id="x"><metadata><columns><column name="load_date"/></columns></metadata></data></r>'),
        ("case", 200, '<r><data id="x"><metadata><columns><column name="k"/><column name="K"/></columns></metadata></data></r>'),
        ("headless", 200, '<r><data id="x"><rows><row a="1"/></rows></data></r>'),
        ("html", 200, "<!DOCTYPE html>\n<html><body><h1>hi</h1></body></html>"),
    ])
    assert got == {
        "ok": None, "status": "status", "empty": "empty", "null": "empty", "truncated": "malformed",
        "text": "malformed", "noid": "dataset_id", "badid": "dataset_id", "noname": "column_name",
        "reserved": "reserved_column", "case": "reserved_column", "headless": "no_header", "html": None,
    }


def test_windows_1251_body_decodes_like_utf8(spark):
    utf8 = VENUES
    cp = VENUES.replace('encoding="UTF-8"', 'encoding="windows-1251"').encode("cp1251")
    a = table(spark, [("d", 200, utf8)], "venues")
    b = table(spark, [("d", 200, cp)], "venues")
    assert a == b
    decoded = with_text(responses(spark, [("d", 200, cp), ("cut", 200, "Рынок".encode("utf-8")[:-1])]))
    got = {r["doc_id"]: (r["charset"], r["decoded_ok"]) for r in decoded.collect()}
    assert got == {"d": ("windows-1251", True), "cut": ("utf-8", False)}


def test_catalog_fails_on_malformed_document(spark):
    with pytest.raises(CatalogError):
        build_catalog(spark, responses(spark, [("d", 404, "<html><body>")]), register=False)


ROWS = '<data id="t"><metadata><columns><column name="a"/></columns></metadata><rows><row a="{}"/></rows></data>'


def test_content_after_the_root_is_malformed(spark):
    good, bad = ("", " \n", "<!-- bye -->", "<?note x?>\n", "<!-- </r> -->"), ("junk", "<r/>", "<!-- open", " <x>y</x>")
    root = f"<r>{ROWS.format(1)}</r>"
    docs = [(f"g{i}", 200, root + tail) for i, tail in enumerate(good)] + [(f"b{i}", 200, root + tail) for i, tail in enumerate(bad)]
    got = {r.doc_id: r.reason for r in parse_documents(responses(spark, docs)).select("doc_id", "reason").collect()}
    assert got == {f"g{i}": None for i in range(len(good))} | {f"b{i}": "malformed" for i in range(len(bad))}


def test_a_document_has_exactly_one_root(spark):
    block = ROWS.format(1)
    good = (f"<!-- a --><r>{block}</r>", f"<!DOCTYPE r><r>{block}</r >\n", f'<?xml version="1.0"?><r a="1>0">{block}</r>', "<r/>")
    bad = (f"<r>{block}</r><r>{block}</r>", "<r/>junk", "<r/>junk</r>", f"<r>{block}</r>junk<!-- </r> -->", f"junk<r>{block}</r>")
    docs = [(f"g{i}", 200, text) for i, text in enumerate(good)] + [(f"b{i}", 200, text) for i, text in enumerate(bad)]
    assert reasons(spark, docs) == {f"g{i}": None for i in range(len(good))} | {f"b{i}": "malformed" for i in range(len(bad))}


def test_utf_16_documents(spark):
    text = "<?xml version='1.0' encoding='{}'?><r>" + ROWS.format("Рынок") + "</r>"
    docs = [("marked", 200, text.format("UTF-16").encode("utf-16")), ("little", 200, text.format("utf-16le").encode("utf-16-le"))]
    docs += [("wrong", 200, text.format("utf-8").encode("utf-16")), ("unknown", 200, text.format("no-such-charset").encode())]
    assert reasons(spark, docs) == {"marked": None, "little": None, "wrong": "malformed", "unknown": "malformed"}
    assert table(spark, docs[:2], "t")[1] == [("Рынок",), ("Рынок",)]


def test_declared_charsets_and_long_declarations(spark):
    texts = {"koi8-r": "Рынок", "iso-8859-15": "10 €", "windows-1252": "“é”", "windows-1251": "Рынок"}
    docs = [
        (name, 200, f"<?xml version='1.0'{' ' * pad} encoding='{name}'?><r>{ROWS.format(text)}</r>".encode(name))
        for pad, (name, text) in zip((0, 3, 0, 900), texts.items(), strict=True)
    ]
    for name, text in texts.items():
        assert table(spark, [d for d in docs if d[0] == name], "t")[1] == [(text,)]


def test_the_start_of_a_body_is_decoded_once(spark):
    plan = responses(spark, []).select(declared_charset(F.col("body")).alias("charset"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("substring(body#") - plan.count("hex(substring(body#") == 1
    assert plan.count("regexp_extract(") == 1


def test_failed_requests_are_dropped_before_rows_are_extracted(spark):
    body = "<r>" + ROWS.format("x") + "</r>"
    feed = responses(spark, [("ok", 200, body), ("failed", 404, body), ("empty", 200, ""), ("lost", None, None)])
    rows = extract_rows(feed, ["a"])
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "status#" in plan[plan.index("Repartition"):].split("Filter", 1)[-1].splitlines()[0]
    assert "Filter" in plan[plan.index("Repartition"):]
    assert {r.doc_id for r in rows.collect()} == {"ok"}


def test_child_elements_never_fill_a_column(spark):
    body = "<r>" + ROWS.format(1).replace('<row a="1"/>', "<row><_a>child</_a><a>child</a></row><row a='own'/>") + "</r>"
    assert ("own",) in (rows := table(spark, [("d", 200, body)], "t")[1])
    assert not any("child" in row for row in rows)
