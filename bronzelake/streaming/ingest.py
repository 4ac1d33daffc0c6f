"""Continuous lake mode: every micro-batch of landed responses adds to its fetch dates.

A response belongs to the load date of its fetched_at however late it lands. Each micro-batch parses
only documents that the lake has not judged yet and adds their rows, so the work grows with what
lands, not with what a day already holds. After any sequence of batches, restarts included, each date
holds what one batch ingest of all its documents would write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bronzelake.operators.durable import stored
from bronzelake.operators.lake import LakeLayout
from bronzelake.plans.upkeep import add_new_documents
from bronzelake.session import configure


def run_ingest(stream: DataFrame, layout: LakeLayout, checkpoint: str) -> None:
    """Ingest all responses that ``stream`` has available; running it again resumes from ``checkpoint``."""

    def ingest_batch(batch: DataFrame, _batch_id: int) -> None:
        # A micro-batch reads its files whole on every use; once stored, each step reads only its columns.
        add_new_documents(configure(batch.sparkSession), stored(batch, "landed"), layout)

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(ingest_batch).trigger(availableNow=True).start()
    )
    query.awaitTermination()
