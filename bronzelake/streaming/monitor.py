"""Hourly health counts per endpoint kind, kept current as responses land.

Each micro-batch appends one narrow row for every response that the table does not hold yet, and the
counts are taken from that table. So a response counts in the hour it was fetched however late it
lands, a copy never counts twice, and a batch repeated after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzelake.functions.urls import endpoint, is_ok_status
from bronzelake.operators.lake import exists
from bronzelake.sources.feed import one_per_doc
from bronzelake.streaming import event_time, wall_clock

_HOUR = 3_600_000_000
_SCHEMA = "doc_id string, hour timestamp_ntz, endpoint string, ok boolean, day date"


def outcomes(responses: DataFrame) -> DataFrame:
    """One row per response: the hour and day it was fetched, its endpoint kind and whether it succeeded."""
    at = F.unix_micros(event_time(F.col("fetched_at")))
    return one_per_doc(
        responses.select(
            "doc_id", wall_clock(F.timestamp_micros(at - F.pmod(at, F.lit(_HOUR)))).alias("hour"),
            endpoint(F.col("url")).alias("endpoint"), F.coalesce(is_ok_status(F.col("status")), F.lit(False)).alias("ok"),
            F.to_date("fetched_at").alias("day"),
        )
    )


def run_monitor(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Process everything available now, then stop; rerunning resumes from the checkpoint."""

    def append(batch: DataFrame, _batch_id: int) -> None:
        rows = outcomes(batch)
        if exists(batch.sparkSession, table_path):
            # Copies of a response have the same day, so only the days of this batch are read.
            stored = batch.sparkSession.read.schema(_SCHEMA).parquet(table_path).select("doc_id", "day")
            known = stored.join(rows.select("day").distinct(), "day", "left_semi")
            rows = rows.join(known, ["doc_id", "day"], "left_anti")
        rows.write.mode("append").partitionBy("day").parquet(table_path)

    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()


def current_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(table_path).groupBy("hour", "endpoint").agg(
        F.count_if("ok").alias("n_ok"), F.count_if(~F.col("ok")).alias("n_failed"), F.count("*").alias("n_total")
    )
