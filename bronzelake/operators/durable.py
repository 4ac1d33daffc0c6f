"""Intermediate results written as Parquet to the shared checkpoint folder and read back.

A stored result cuts the lineage like ``checkpoint()`` does, so a lost executor costs a re-read
and not a recomputation. Unlike a checkpoint it is columnar and compressed, is computed once, and
its size is known to the planner, which can then choose a broadcast join by itself where the
result is small and a shuffle join where it is not.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from bronzelake.session import checkpoint_root


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` to a new folder of its own under the checkpoint folder and return it as read."""
    path = f"{checkpoint_root(df.sparkSession)}/bronzelake/stored/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
