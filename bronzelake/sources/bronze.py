"""Read the bronze layer: daily all-string snapshots partitioned by ``load_date``.

A bronze dataset is either a lake directory (``<dataset>/load_date=YYYY-MM-DD/*.parquet``) or a
Parquet table holding a ``load_date`` column. Columns can be added or dropped over time, so
schemas are merged and a column missing on a date reads as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_bronze_range(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """Snapshots with ``start <= load_date <= end`` (inclusive). The date filter prunes
    partitions of a lake directory and row groups of a single table."""
    df = spark.read.option("mergeSchema", "true").parquet(path)
    return df.where(F.col("load_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def read_bronze_dataset(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(path)
