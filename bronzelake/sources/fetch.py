"""Fetch URLs on the executors and land the responses once.

The URL table is spread over ``n_partitions`` tasks, which bounds the number of concurrent
requests; each task calls the transport for its URLs inside ``mapInPandas``. A request without an
answer is recorded with a null status and never stops the others. Fetching is a side effect that a
task retry repeats, so responses are landed (written) once, before any status is checked, and every
later step reads the landed copy instead of fetching again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzelake.operators.lake import exists

# A transport maps a URL to (status, content_type, body).
Transport = Callable[[str], tuple[int, str | None, bytes | None]]
RESPONSE_SCHEMA = (
    "doc_id string, run_id bigint, url string, status int, content_type string, "
    "fetched_at timestamp_ntz, landed_at timestamp_ntz, body binary"
)


def http_transport(timeout_seconds: float = 30.0) -> Transport:
    """Plain HTTP GET with a timeout; HTTP errors are returned as responses, not raised."""

    def get(url: str) -> tuple[int, str | None, bytes | None]:
        try:
            with urllib.request.urlopen(url, timeout=timeout_seconds) as r:
                return r.status, r.headers.get("Content-Type"), r.read()
        except urllib.error.HTTPError as e:
            return e.code, e.headers.get("Content-Type") if e.headers else None, e.read()

    return get


# A task hands its answers on when it holds so many, or so many bytes of bodies.
_ANSWERS = 1000
_BODY_BYTES = 8 << 20


class FetchError(RuntimeError):
    """Some requests failed; all responses have been landed."""


def fetch(urls: DataFrame, transport: Transport, run_id: int, n_partitions: int | None = None) -> DataFrame:
    """Responses for every row of ``urls(url)``, by default from as many tasks at once as the session has cores."""

    columns = [f.split()[0] for f in RESPONSE_SCHEMA.split(", ")]

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for url in (url for batch in batches for url in batch["url"]):
            fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            try:
                status, content_type, body = transport(url)
            except (OSError, http.client.HTTPException):  # timeouts, refused and broken connections
                status, content_type, body = None, None, None
            landed = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            doc_id = hashlib.sha1(f"{run_id}\x00{url}".encode()).hexdigest()[:24]
            rows.append((doc_id, run_id, url, status, content_type, fetched, landed, body))
            size += len(body or b"")
            # Few answers at a time, so that a task never holds many bodies; a frame for each would cost more than fetching.
            if len(rows) >= _ANSWERS or size >= _BODY_BYTES:
                yield pd.DataFrame(rows, columns=columns).astype({"status": "Int32"})
                rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=columns).astype({"status": "Int32"})

    tasks = n_partitions or urls.sparkSession.sparkContext.defaultParallelism
    return urls.select("url").repartition(tasks).mapInPandas(call, RESPONSE_SCHEMA)


def land(responses: DataFrame, path: str, strict: bool = True) -> DataFrame:
    """Write fetched responses to the new folder ``path`` and return them as read from there.

    With ``strict``, a status from 400 to 599 or a missing answer then raises FetchError.
    """
    responses.write.parquet(path)
    landed = responses.sparkSession.read.schema(responses.schema).parquet(path)
    if strict:
        failed = landed.where(F.col("status").isNull() | F.col("status").between(400, 599)).select("url", "status")
        if examples := failed.limit(5).collect():
            raise FetchError("failed requests, among them: " + ", ".join(f"{r['url']} ({r['status'] or 'no answer'})" for r in examples))
    return landed


def fetch_missing(urls: DataFrame, transport: Transport, path: str, run_id: int) -> DataFrame:
    """Land an answer for each distinct URL that the folder ``path`` holds none for; return all that it holds.

    A run that was stopped or left requests unanswered can be repeated: it asks only for what is missing.
    """
    spark = urls.sparkSession
    wanted = urls.select("url").distinct()
    if exists(spark, path):
        answered = spark.read.schema(RESPONSE_SCHEMA).parquet(path).where("status is not null")
        wanted = wanted.join(answered.select("url"), "url", "left_anti")
    fetch(wanted, transport, run_id).write.mode("append").parquet(path)
    return spark.read.schema(RESPONSE_SCHEMA).parquet(path)


def outcomes(landed: DataFrame) -> DataFrame:
    """(url, outcome, status, n_bytes): how the request for each URL ended. An answer counts before any
    request that got none; of several answers the newest."""
    newest = landed.groupBy("url").agg(
        F.max_by(
            F.struct("status", F.coalesce(F.octet_length("body"), F.lit(0)).cast("long").alias("n_bytes")),
            F.struct(F.col("status").isNotNull(), "fetched_at", "doc_id"),
        ).alias("last")
    )
    status = F.col("last.status")
    outcome = F.when(status.isNull(), "no_answer").when(status.between(400, 599), "http_error").otherwise("ok")
    return newest.select("url", outcome.alias("outcome"), status.alias("status"), F.when(status.isNotNull(), F.col("last.n_bytes")).alias("n_bytes"))
