"""Validate responses as they land and append rejected ones to a quarantine table, once each.

Validation is the same per-document rule chain as batch lake mode, evaluated inside each
micro-batch. A response may land again, or land late, at any time: each batch skips the doc_ids that
the table holds already, so nothing is judged too late to count and no copy is stored twice. The
same rule makes a batch that is repeated after a failure harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzelake.operators.lake import exists
from bronzelake.sources.envelope import parse_documents
from bronzelake.sources.feed import one_per_doc

_COLUMNS = ("doc_id", "url", "status", "reason", "fetched_at", "landed_at")


def rejected_responses(responses: DataFrame) -> DataFrame:
    """The responses that break a rule, once per doc_id, with the first rule they break."""
    judged = parse_documents(responses.select("doc_id", "url", "status", "fetched_at", "landed_at", "body"))
    return one_per_doc(judged.where(F.col("reason").isNotNull()).select(*_COLUMNS))


def run_quarantine(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Judge all responses that ``stream`` has available and append new rejected ones to the table."""

    def append(batch: DataFrame, _batch_id: int) -> None:
        rejected = rejected_responses(batch)
        if exists(batch.sparkSession, table_path):
            known = batch.sparkSession.read.schema(rejected.schema).parquet(table_path).select("doc_id")
            rejected = rejected.join(known, "doc_id", "left_anti")
        rejected.write.mode("append").parquet(table_path)

    query = stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()
