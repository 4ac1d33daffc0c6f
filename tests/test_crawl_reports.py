"""Crawl reports on a few responses that are made up for these tests."""

import datetime as dt

import pytest

from bronzelake.functions.urls import API_PREFIX
from bronzelake.plans import crawl


def at(day, hour=0):
    return dt.datetime(2026, 12, day, hour)


FEED = [
    ("a", "index.xml", 200, at(10), b"x" * 10),
    ("a", "index.xml", 200, at(10), b"x" * 10),  # landed twice
    ("b", "securities/S1.xml", 200, at(10), b"x" * 30),
    ("c", "securities/S1.xml?lang=en", 200, at(10), b"y"),
    ("d", "securities/S2/indices.xml", 200, at(11), b"z"),
    ("e", "securities/S2.xml", 404, at(11), b"gone"),
    ("f", "securities/S3.xml", 504, at(11), None),
    ("g", "securities/S1.xml", 200, at(25), b"x" * 20),
    ("h", "securities/S4.xml", 200, at(27), b""),
    ("i", "securities/S2/indices.xml", 200, at(29, 1), b"z"),
]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("crawl"))
    feed = [(i, 1, API_PREFIX + url, status, None, when, when, body) for i, url, status, when, body in FEED]
    schema = (
        "doc_id string, run_id bigint, url string, status int, content_type string, "
        "fetched_at timestamp_ntz, landed_at timestamp_ntz, body binary"
    )
    spark.createDataFrame(feed, schema).write.parquet(f"{folder}/feed_responses.parquet")
    listed = [(f"S{i}", f"short {i}", "share") for i in range(1, 6)]
    spark.createDataFrame(listed, "secid string, shortname string, security_type string").write.parquet(f"{folder}/securities.parquet")
    templates = [(1, "page", "securities/{secid}.xml"), (2, "index", "index.xml"), (3, "indices", "securities/{secid}/indices.xml")]
    templates = [(i, name, API_PREFIX + path, None) for i, name, path in templates]
    spark.createDataFrame(templates, "template_id int, name string, template string, note string").write.parquet(
        f"{folder}/endpoint_templates.parquet"
    )
    return folder


def same(df, *want):
    assert sorted((tuple(r) for r in df.collect()), key=repr) == sorted(want, key=repr)


def test_status_counts_each_response_once(spark, base):
    day = lambda n: dt.date(2026, 12, n)
    same(
        crawl.response_status_daily(spark, base),
        (day(10), "index", 200, 1, 10), (day(10), "security", 200, 2, 31), (day(11), "security_indices", 200, 1, 1),
        (day(11), "security", 404, 1, 4), (day(11), "security", 504, 1, 0), (day(25), "security", 200, 1, 20),
        (day(27), "security", 200, 1, 0), (day(29), "security_indices", 200, 1, 1),
    )
    same(
        crawl.approx_distinct_secids_daily(spark, base),
        (day(10), 2, 1), (day(11), 1, 1), (day(25), 1, 1), (day(27), 1, 1), (day(29), 1, 1),
    )


def test_body_sizes_of_successful_responses(spark, base):
    same(
        crawl.body_size_quantiles(spark, base),
        ("index", 1, 10, 10, 10), ("security", 4, 1, 30, 30), ("security_indices", 2, 1, 1, 1),
    )


def test_instruments_without_a_page(spark, base):
    missing = [(f"S{i}", f"short {i}", "share", attempts) for i, attempts in ((2, 1), (3, 1), (4, 1), (5, 0))]
    same(crawl.securities_without_fetch(spark, base), *missing)


def test_only_recent_successes_before_the_cutoff_spare_a_fetch(spark, base):
    page = lambda i: (1, f"S{i}", f"{API_PREFIX}securities/S{i}.xml", None)
    indices = lambda i, last: (3, f"S{i}", f"{API_PREFIX}securities/S{i}/indices.xml", last)
    same(
        crawl.refetch_plan(spark, base),
        (2, None, f"{API_PREFIX}index.xml", at(10)), *[page(i) for i in (2, 3, 4, 5)],
        indices(2, at(11)), *[indices(i, None) for i in (1, 3, 4, 5)],
    )
