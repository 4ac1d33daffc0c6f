"""Crawl monitoring over the landed feed: what was fetched, how often, and with what outcome.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the input tables. Counts of
responses are counts of distinct ``doc_id`` values, because a response can be landed twice.
Per-URL and per-secid work is done with aggregations (map-side partial aggregation absorbs the
hot global-index URL and the hot instruments) rather than with windows partitioned by URL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bronzelake.functions import urls
from bronzelake.operators.sequences import with_previous
from bronzelake.session import configure
from bronzelake.sources.feed import fetch_day, one_per_doc, read_feed, succeeded, with_url_parts
from bronzelake.tables import read_table

# Percentiles of body size reported for capacity planning.
BODY_SIZE_PERCENTILES = (0.5, 0.9, 0.99)
# Rank accuracy of percentile_approx: ranks are within n / accuracy of the exact rank.
PERCENTILE_ACCURACY = 10_000


def _distinct(col: str):
    return F.count_distinct(F.col(col))


def _ok_doc(status_col: str = "status"):
    return F.when(urls.is_ok_status(F.col(status_col)), F.col("doc_id"))


def classify_urls(spark: SparkSession, base: str) -> DataFrame:
    """Every requested URL with its endpoint, instrument and query, and how often it was fetched."""
    configure(spark)
    feed = read_feed(spark, base).select("doc_id", "url", "status")
    per_url = feed.groupBy("url").agg(
        _distinct("doc_id").alias("n_responses"),
        F.count_distinct(_ok_doc()).alias("n_ok"),
    )
    return with_url_parts(per_url).select("url", "endpoint", "secid", "query", "n_responses", "n_ok")


CLASSIFY_URLS_SQL = """
WITH p AS (
  SELECT url, doc_id, status,
         CASE WHEN starts_with(url, 'https://refdata.exchange.invalid/api/')
              THEN split_part(substr(url, 38), '?', 1) END AS path
  FROM feed_responses)
SELECT url,
       CASE WHEN path = 'index.xml' THEN 'index'
            WHEN regexp_matches(path, '^securities/([^/]+)/indices\\.xml$') THEN 'security_indices'
            WHEN regexp_matches(path, '^securities/([^/]+)\\.xml$') THEN 'security'
            ELSE 'other' END AS endpoint,
       url_decode(CASE WHEN regexp_matches(path, '^securities/([^/]+)/indices\\.xml$')
                         THEN regexp_extract(path, '^securities/([^/]+)/indices\\.xml$', 1)
                       WHEN regexp_matches(path, '^securities/([^/]+)\\.xml$')
                         THEN regexp_extract(path, '^securities/([^/]+)\\.xml$', 1) END) AS secid,
       CASE WHEN strpos(url, '?') > 0 THEN substr(url, strpos(url, '?') + 1) END AS query,
       count(DISTINCT doc_id) AS n_responses,
       count(DISTINCT CASE WHEN status BETWEEN 200 AND 299 THEN doc_id END) AS n_ok
FROM p GROUP BY url, path
"""


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per crawl run: responses, successes, failures, distinct URLs, fetch window, last landing."""
    configure(spark)
    feed = read_feed(spark, base).select("doc_id", "run_id", "url", "status", "fetched_at", "landed_at")
    return feed.groupBy("run_id").agg(
        _distinct("doc_id").alias("n_responses"),
        F.count_distinct(_ok_doc()).alias("n_ok"),
        F.count_distinct(F.when(~urls.is_ok_status(F.col("status")), F.col("doc_id"))).alias("n_failed"),
        _distinct("url").alias("n_urls"),
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


RUN_SUMMARY_SQL = """
SELECT run_id, count(DISTINCT doc_id) AS n_responses,
       count(DISTINCT CASE WHEN status BETWEEN 200 AND 299 THEN doc_id END) AS n_ok,
       count(DISTINCT CASE WHEN NOT (status BETWEEN 200 AND 299) THEN doc_id END) AS n_failed,
       count(DISTINCT url) AS n_urls, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
       max(landed_at) AS last_landed_at
FROM feed_responses GROUP BY run_id
"""


def top_fetched_urls(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k most fetched URLs (ties by URL in code-point order), ranked from 1."""
    configure(spark)
    feed = read_feed(spark, base).select("doc_id", "url", "status")
    per_url = feed.groupBy("url").agg(
        _distinct("doc_id").alias("n_responses"), F.count_distinct(_ok_doc()).alias("n_ok")
    )
    top = per_url.orderBy(F.desc("n_responses"), F.asc("url")).limit(k)
    # The window runs over the k surviving rows only.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_responses"), F.asc("url"))))
    return ranked.select("rank", "url", "n_responses", "n_ok")


TOP_FETCHED_URLS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n_responses DESC, url) AS INTEGER) AS rank, url, n_responses, n_ok
  FROM (SELECT url, count(DISTINCT doc_id) AS n_responses,
               count(DISTINCT CASE WHEN status BETWEEN 200 AND 299 THEN doc_id END) AS n_ok
        FROM feed_responses GROUP BY url)) WHERE rank <= 20
"""


def response_status_daily(spark: SparkSession, base: str) -> DataFrame:
    """Responses and bytes per fetch day, endpoint kind and HTTP status."""
    configure(spark)
    feed = read_feed(spark, base)
    narrow = with_url_parts(
        feed.select(
            "doc_id", "url", "status", fetch_day(F.col("fetched_at")).alias("day"),
            F.coalesce(F.octet_length("body"), F.lit(0)).cast("long").alias("n_bytes"),
        )
    )
    return one_per_doc(narrow).groupBy("day", "endpoint", "status").agg(
        F.count("*").alias("n_responses"), F.sum("n_bytes").alias("n_bytes")
    )


def late_landings(spark: SparkSession, base: str, max_delay_seconds: int = 3600) -> DataFrame:
    """Responses that landed more than ``max_delay_seconds`` after they were fetched."""
    configure(spark)
    feed = read_feed(spark, base).select("doc_id", "url", "status", "fetched_at", "landed_at")
    delay = F.timestamp_diff("MICROSECOND", F.col("fetched_at"), F.col("landed_at"))
    late = feed.where(delay > max_delay_seconds * 1_000_000).withColumn(
        "delay_seconds", F.floor(delay / 1_000_000).cast("long")
    )
    return one_per_doc(late).select(
        "doc_id", "url", "status", "fetched_at", "landed_at", "delay_seconds",
        fetch_day(F.col("fetched_at")).alias("fetch_day"), fetch_day(F.col("landed_at")).alias("land_day"),
    )


LATE_LANDINGS_SQL = """
SELECT DISTINCT doc_id, url, status, fetched_at, landed_at,
       CAST(floor(date_diff('microsecond', fetched_at, landed_at) / 1000000) AS BIGINT) AS delay_seconds,
       CAST(fetched_at AS DATE) AS fetch_day, CAST(landed_at AS DATE) AS land_day
FROM feed_responses WHERE date_diff('microsecond', fetched_at, landed_at) > 3600000000
"""


def duplicate_landings(spark: SparkSession, base: str) -> DataFrame:
    """doc_ids landed more than once, and whether all their copies are identical.

    Copies are compared on every column; bodies by SHA-256 and length, so only digests are
    shuffled.
    """
    configure(spark)
    feed = read_feed(spark, base)
    fingerprint = F.struct(
        *[F.col(c) for c in feed.columns if c != "body"],
        F.sha2(F.col("body"), 256).alias("body_sha256"),
        F.octet_length("body").alias("body_len"),
    )
    per_doc = feed.groupBy("doc_id").agg(
        F.count("*").alias("n_copies"), F.count_distinct(fingerprint).alias("_variants")
    )
    return per_doc.where("n_copies > 1").select("doc_id", "n_copies", (F.col("_variants") == 1).alias("identical"))


DUPLICATE_LANDINGS_SQL = """
SELECT doc_id, count(*) AS n_copies,
       count(DISTINCT (run_id, url, status, content_type, fetched_at, landed_at, body)) = 1 AS identical
FROM feed_responses GROUP BY doc_id HAVING count(*) > 1
"""


def failing_urls(spark: SparkSession, base: str) -> DataFrame:
    """URLs whose most recent response failed, with the last success and the failure streak.

    The latest response and latest success per URL come from one aggregation; the streak is a
    second aggregation over the responses of failing URLs joined to those keys (a skewed URL is
    split by adaptive skew-join handling, not sent to one task).
    """
    configure(spark)
    feed = read_feed(spark, base)
    resp = one_per_doc(
        feed.select(
            "doc_id", "url", "status", "fetched_at",
            succeeded(F.col("status"), F.col("body")).alias("ok"),
        )
    ).withColumn("_key", F.struct("fetched_at", "doc_id"))
    latest = resp.groupBy("url").agg(
        F.max_by(F.struct("status", "fetched_at", "ok"), "_key").alias("last"),
        F.max(F.when(F.col("ok"), F.col("_key"))).alias("last_ok"),
    ).where(~F.col("last.ok"))
    streak = (
        resp.join(latest.select("url", "last_ok"), "url")
        .where(F.col("last_ok").isNull() | (F.col("_key") > F.col("last_ok")))
        .groupBy("url").agg(F.count("*").alias("n_failures"))
    )
    return latest.join(streak, "url").select(
        "url",
        F.col("last.status").alias("last_status"),
        F.col("last.fetched_at").alias("last_fetched_at"),
        F.col("last_ok.fetched_at").alias("last_ok_at"),
        "n_failures",
    )


FAILING_URLS_SQL = """
WITH r AS (
  SELECT DISTINCT doc_id, url, status, fetched_at,
         (status BETWEEN 200 AND 299 AND body IS NOT NULL AND octet_length(body) > 0) AS ok
  FROM feed_responses),
o AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, doc_id DESC) AS rn FROM r),
last_ok AS (SELECT url, fetched_at AS ok_at, doc_id AS ok_doc
            FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, doc_id DESC) AS k
                  FROM r WHERE ok) WHERE k = 1)
SELECT o.url, o.status AS last_status, o.fetched_at AS last_fetched_at, l.ok_at AS last_ok_at,
       (SELECT count(*) FROM r r2 WHERE r2.url = o.url AND
          (l.ok_at IS NULL OR r2.fetched_at > l.ok_at OR (r2.fetched_at = l.ok_at AND r2.doc_id > l.ok_doc))) AS n_failures
FROM o LEFT JOIN last_ok l ON o.url = l.url
WHERE o.rn = 1 AND NOT o.ok
"""


def changed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per URL, how many distinct successive bodies it served and when it last changed.

    Bodies are reduced to SHA-256 digests before leaving their task, then each response is
    compared with the previous response of its URL (see ``with_previous``).
    """
    configure(spark)
    feed = read_feed(spark, base)
    resp = one_per_doc(
        feed.where(urls.is_ok_status(F.col("status")) & (F.octet_length("body") > 0)).select(
            "doc_id", "url", "fetched_at",
            F.sha2("body", 256).alias("digest"), F.octet_length("body").alias("size"),
        )
    ).withColumn("fingerprint", F.struct("digest", "size"))
    compared = with_previous(
        resp, "url", F.to_date("fetched_at"), ["fetched_at", "doc_id"], "fingerprint", "prev_fingerprint"
    )
    change = F.col("prev_fingerprint").isNotNull() & (F.col("prev_fingerprint") != F.col("fingerprint"))
    return compared.groupBy("url").agg(
        F.count("*").alias("n_ok"),
        (F.count_if(change) + 1).alias("n_versions"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.coalesce(F.max(F.when(change, F.col("fetched_at"))), F.min("fetched_at")).alias("last_change_at"),
    )


CHANGED_DOCUMENTS_SQL = """
WITH r AS (SELECT DISTINCT doc_id, url, fetched_at, body FROM feed_responses
           WHERE status BETWEEN 200 AND 299 AND octet_length(body) > 0),
s AS (SELECT *, lag(body) OVER (PARTITION BY url ORDER BY fetched_at, doc_id) AS prev FROM r),
c AS (SELECT *, prev IS NOT NULL AND prev <> body AS change FROM s)
SELECT url, count(*) AS n_ok, count(*) FILTER (WHERE change) + 1 AS n_versions,
       min(fetched_at) AS first_fetched_at,
       coalesce(max(fetched_at) FILTER (WHERE change), min(fetched_at)) AS last_change_at
FROM c GROUP BY url
"""


def body_size_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of successful body sizes per endpoint kind."""
    configure(spark)
    feed = read_feed(spark, base)
    sized = one_per_doc(
        with_url_parts(
            feed.where(urls.is_ok_status(F.col("status")) & F.col("body").isNotNull()).select(
                "doc_id", "url", F.octet_length("body").cast("long").alias("size")
            )
        ).select("doc_id", "endpoint", "size")
    )
    q = F.percentile_approx("size", list(BODY_SIZE_PERCENTILES), PERCENTILE_ACCURACY)
    return sized.groupBy("endpoint").agg(F.count("*").alias("n"), q.alias("q")).select(
        "endpoint", "n",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def _instrument_responses(feed: DataFrame) -> DataFrame:
    return with_url_parts(feed.select("doc_id", "url", "status", "fetched_at")).where(
        F.col("endpoint").isin("security", "security_indices")
    )


def approx_distinct_secids_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per fetch day, successful instrument responses and a sketch's estimate of distinct secids.

    The sketch is exact for the few thousand instruments of a usual day. Landed copies are dropped on
    narrow rows first, so that only one sketch per task and day is shuffled.
    """
    configure(spark)
    resp = _instrument_responses(read_feed(spark, base)).where(urls.is_ok_status(F.col("status")))
    once = one_per_doc(resp.select("doc_id", "secid", fetch_day(F.col("fetched_at")).alias("day")))
    return once.groupBy("day").agg(
        F.count("*").alias("n_responses"),
        F.theta_sketch_estimate(F.theta_sketch_agg("secid")).alias("approx_secids"),
    )


def heavy_hitter_secids(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k most fetched instruments with their counts.

    Counting per secid is an aggregation with map-side combining, so hot instruments collapse
    to one partial count per task before the shuffle; the counts it reports are exact, which
    is within any error bound of a sketch.
    """
    configure(spark)
    resp = _instrument_responses(read_feed(spark, base)).select("doc_id", "secid")
    counts = one_per_doc(resp).groupBy("secid").agg(F.count("*").alias("approx_count"))
    top = counts.orderBy(F.desc("approx_count"), F.asc("secid")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("approx_count"), F.asc("secid"))))
    return ranked.select("rank", "secid", "approx_count")


def expand_endpoints(spark: SparkSession, base: str) -> DataFrame:
    """The crawl list: one URL per instrument and instrument template, plus each fixed URL."""
    configure(spark)
    securities = read_table(spark, base, "securities")
    templates = read_table(spark, base, "endpoint_templates")
    return expand_templates(securities, templates)


def expand_templates(securities: DataFrame, templates: DataFrame) -> DataFrame:
    """Substitute every securities.secid into every template containing ``{secid}``; keep the others as they are.

    The crawl list is by definition the product of both tables, so this is the one join without a key.
    """
    per_secid = F.contains("template", F.lit(urls.SECID_PLACEHOLDER))
    expanded = templates.where(per_secid).crossJoin(securities.select("secid")).withColumn(
        "url", F.replace(F.col("template"), F.lit(urls.SECID_PLACEHOLDER), urls.percent_encode(F.col("secid")))
    )
    fixed = templates.where(~per_secid).select("*", F.lit(None).cast("string").alias("secid"), F.col("template").alias("url"))
    columns = [F.col("template_id").cast("int"), F.col("name").alias("template_name"), "secid", "url"]
    return expanded.select(*columns).unionByName(fixed.select(*columns))


def refetch_plan(
    spark: SparkSession, base: str, cutoff: str = "2026-12-29 00:00:00", max_age_days: int = 7
) -> DataFrame:
    """Candidate URLs with no successful fetch in the ``max_age_days`` before ``cutoff``."""
    configure(spark)
    t = dt.datetime.fromisoformat(cutoff)
    stale_before = (t - dt.timedelta(days=max_age_days)).isoformat(sep=" ")
    candidates = expand_endpoints(spark, base)
    feed = read_feed(spark, base)
    last_ok = (
        feed.where((F.col("fetched_at") < F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")) & succeeded(F.col("status"), F.col("body")))
        .groupBy("url").agg(F.max("fetched_at").alias("last_ok_at"))
    )
    return (
        candidates.join(last_ok, "url", "left")
        .where(F.col("last_ok_at").isNull() | (F.col("last_ok_at") < F.lit(stale_before).cast("timestamp_ntz")))
        .select("template_id", "secid", "url", "last_ok_at")
    )


def securities_without_fetch(spark: SparkSession, base: str) -> DataFrame:
    """Listed instruments whose specification page was never fetched successfully."""
    configure(spark)
    feed = read_feed(spark, base)
    spec = one_per_doc(
        with_url_parts(
            feed.select("doc_id", "url", succeeded(F.col("status"), F.col("body")).alias("ok"))
        ).where(F.col("endpoint") == "security").select("doc_id", "secid", "ok")
    )
    per_secid = spec.groupBy("secid").agg(F.count("*").alias("n_attempts"), F.count_if("ok").alias("n_ok"))
    securities = read_table(spark, base, "securities").select("secid", "shortname", "security_type")
    return (
        securities.join(per_secid, "secid", "left")
        .where(F.coalesce(F.col("n_ok"), F.lit(0)) == 0)
        .select("secid", "shortname", "security_type", F.coalesce("n_attempts", F.lit(0)).cast("long").alias("n_attempts"))
    )
