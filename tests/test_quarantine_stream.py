"""Responses that land far out of order are judged all the same; the bodies are made up for the test."""

import datetime as dt

from bronzelake.streaming.quarantine import run_quarantine

SCHEMA = "doc_id string, run_id long, url string, status int, fetched_at timestamp_ntz, landed_at timestamp_ntz, body binary"


def test_late_and_repeated_responses(spark, scratch):
    day = dt.datetime(2024, 1, 10)
    for hours_ago, ids in ((0, "ab"), (90, "bc"), (5, "ad")):
        landed = day - dt.timedelta(hours=hours_ago)
        rows = [(i, 1, "u", 404, landed, landed, b"x") for i in ids] + [(f"ok{hours_ago}", 1, "u", 200, landed, landed, b"<r/>")]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/in")
        run_quarantine(stream, f"{scratch}/out", f"{scratch}/checkpoint")
    assert sorted(r.doc_id for r in spark.read.parquet(f"{scratch}/out").collect()) == ["a", "b", "c", "d"]
