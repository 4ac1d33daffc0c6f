"""Fetching, monitoring and load statistics on small inputs. All URLs, answers and XML are made up for the test."""

import datetime as dt
from unittest.mock import MagicMock

import pandas as pd
import pytest

from bronzelake.operators.lake import LakeLayout
from bronzelake.plans import crawl, documents, instruments, lake
from bronzelake.sources import feed as landed_feed
from bronzelake.sources import fetch
from bronzelake.streaming import ingest, monitor
from test_envelope import responses


def test_unanswered_and_failed_requests_are_landed_before_they_are_reported(spark, scratch):
    def transport(url):
        if url == "slow":
            raise TimeoutError
        return (404, None, b"gone") if url == "gone" else (200, None, b"x")

    urls = spark.createDataFrame([("slow",), ("gone",), ("good",)], "url string")
    with pytest.raises(fetch.FetchError):
        fetch.land(fetch.fetch(urls, transport, 1), scratch + "/landed")
    landed = spark.read.parquet(scratch + "/landed").collect()
    assert {r.url: r.status for r in landed} == {"slow": None, "gone": 404, "good": 200}


def test_answers_are_handed_on_together_unless_they_are_large():
    urls = MagicMock()
    fetch.fetch(urls, lambda url: (200, None, b"x" * int(url)), 1, 1)
    call = urls.select.return_value.repartition.return_value.mapInPandas.call_args.args[0]
    asked = lambda sizes: [len(part) for part in call(iter([pd.DataFrame({"url": [str(n) for n in sizes]})]))]
    assert asked([1] * 2500) == [1000, 1000, 500]
    assert asked([5 << 20] * 5) == [2, 2, 1]
    assert asked([]) == []


def test_more_tasks_parse_a_larger_feed(spark, scratch, monkeypatch):
    responses(spark, [(str(i), 200, "x" * 100) for i in range(100)]).coalesce(1).write.parquet(scratch + "/a feed")
    feed = spark.read.parquet(scratch + "/a feed")
    few = landed_feed.spread_documents(feed).rdd.getNumPartitions()
    monkeypatch.setattr(landed_feed, "TASK_BYTES", 20)
    assert landed_feed.spread_documents(feed).rdd.getNumPartitions() == landed_feed.input_bytes(feed) // 20 > few


def test_dealing_responses_out_takes_no_memory_for_bodies(spark, scratch):
    responses(spark, [(str(i), 200, "x") for i in range(100)]).write.parquet(scratch + "/feed")
    dealt = landed_feed.spread_documents(spark.read.parquet(scratch + "/feed"))
    # To deal rows in turn, Spark sorts them first, in memory and without showing it in the plan.
    assert "RoundRobin" not in dealt._jdf.queryExecution().executedPlan().toString()
    parts = [len(part) for part in dealt.rdd.glom().collect()]
    assert sum(parts) == 100 and max(parts) < 50


def test_a_shuffle_streams_to_its_tasks_for_as_long_as_they_can_grow():
    assert [landed_feed.tasks_for(n, 10) for n in (0, 1000, 2000, 8000, 12000)] == [0, 100, 200, 200, 300]


def test_more_tasks_extract_rows_from_larger_bodies(spark, scratch, monkeypatch):
    rows = '<row v="1"/>' * 1000  # repeats itself, so the files stay small
    body = f'<r><data id="a"><metadata><columns><column name="v"/></columns></metadata><rows>{rows}</rows></data></r>'
    responses(spark, [(str(i), 200, body) for i in range(40)]).write.parquet(scratch + "/feed")
    tasks = []
    monkeypatch.setattr(landed_feed, "BODY_BYTES", 10_000)
    monkeypatch.setattr(lake, "write_rows", lambda _, extracted, *rest: tasks.append(extracted.rdd.getNumPartitions()))
    lake.load_documents(spark, spark.read.parquet(scratch + "/feed"), LakeLayout(scratch + "/lake"))
    assert tasks == [40 * len(body) // 10_000]


def test_stream_ingest_reads_each_micro_batch_from_a_stored_copy(spark, scratch, monkeypatch):
    responses(spark, [("a", 200, "x"), ("b", 200, "y")]).write.parquet(scratch + "/in")
    files = []
    monkeypatch.setattr(ingest, "add_new_documents", lambda _, batch, layout: files.append(batch.inputFiles()))
    stream = spark.readStream.schema(spark.read.parquet(scratch + "/in").schema).parquet(scratch + "/in")
    ingest.run_ingest(stream, LakeLayout(scratch + "/lake"), scratch + "/checkpoint")
    assert files and all(files)


def test_templates_expand_to_one_url_per_instrument(spark):
    securities = spark.createDataFrame([("A B",), ("Ж",)], "secid string")
    templates = spark.createDataFrame([(1, "page", "/s/{secid}.xml"), (2, "index", "/i.xml")], "template_id int, name string, template string")
    got = {(r.template_id, r.secid, r.url) for r in crawl.expand_templates(securities, templates).collect()}
    assert got == {(1, "A B", "/s/A%20B.xml"), (1, "Ж", "/s/%D0%96.xml"), (2, None, "/i.xml")}


def test_very_late_responses_count_in_their_hour_once(spark, scratch):
    early, late = dt.datetime(2024, 1, 1, 10, 59), dt.datetime(2024, 3, 1, 9)
    schema = responses(spark, []).schema
    for part, docs, when in ((1, [("n", 200, "x")], late), (2, [("o", 500, "x")], early), (3, [("o", 500, "x"), ("p", 200, "x")], early)):
        responses(spark, docs, when).coalesce(1).write.mode("append").parquet(scratch + "/in")
        stream = spark.readStream.schema(schema).parquet(scratch + "/in")
        monitor.run_monitor(stream, scratch + "/table", scratch + "/checkpoint")
    got = {(r.hour, r.n_ok, r.n_failed, r.n_total) for r in monitor.current_counts(spark, scratch + "/table").collect()}
    assert got == {(dt.datetime(2024, 3, 1, 9), 1, 0, 1), (dt.datetime(2024, 1, 1, 10), 1, 1, 2)}


def test_distinct_values_count_empty_text_and_skip_nulls(spark, scratch):
    spark.createDataFrame([("a", ""), ("b", ""), ("b", None)], "secid string, isin string").write.parquet(scratch + "/securities.parquet")
    got = {r.column: tuple(r)[1:] for r in instruments.approx_column_cardinality(spark, scratch).collect()}
    assert got == {"secid": (3, 0, 2), "isin": (3, 1, 1)}


def test_a_dataset_missing_from_a_load_is_a_drop(spark, scratch):
    def body(dataset, n):
        rows = '<row v="1"/>' * n
        return f'<r><data id="{dataset}"><metadata><columns><column name="v"/></columns></metadata><rows>{rows}</rows></data></r>'

    days = [dt.datetime(2024, 1, d, 12) for d in (1, 2, 4)]
    feed = responses(spark, [("d1", 200, body("a", 4))], days[0])
    feed = feed.unionByName(responses(spark, [("d2", 200, body("a", 2)), ("d3", 200, body("b", 1))], days[1]))
    feed.unionByName(responses(spark, [("d4", 200, body("b", 1))], days[2])).write.parquet(scratch + "/feed_responses.parquet")
    got = {(r.dataset_id, r.load_date.day, r.n_rows, r.prev_n_rows, r.is_drop) for r in documents.dataset_row_drift(spark, scratch).collect()}
    assert got == {("a", 1, 4, None, False), ("a", 2, 2, 4, False), ("a", 4, 0, 2, True), ("b", 2, 1, 0, False), ("b", 4, 1, 1, False)}
    lineage = {(r.dataset_id, r.load_date.day, r.run_id, r.n_rows, r.n_docs) for r in documents.run_lineage(spark, scratch).collect()}
    assert lineage == {("a", 1, 1, 4, 1), ("a", 2, 1, 2, 1), ("b", 2, 1, 1, 1), ("b", 4, 1, 1, 1)}
