"""Compare each event with the previous event of the same key, without one task per hot key.

A window partitioned by the key puts every event of a hot key (the global index URL is fetched
far more often than any other) into one task. Here the sequence is split into buckets (a day of
events): the lag is taken inside each (key, bucket) partition, and only the first event of a
bucket looks up the last event of the key's previous bucket, which comes from a one-row-per-
bucket table. That table has at most one row per key and day, so its window stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame, key: str, bucket: Column, order: Sequence[str], value: str, out: str
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key in ``order``, null for the first.

    ``bucket`` must be monotone in ``order`` (for instance the day of an ordering timestamp).
    """
    order_key = F.struct(*[F.col(c) for c in order])
    df = df.withColumn("_bucket", bucket).withColumn("_order", order_key)
    inner = Window.partitionBy(key, "_bucket").orderBy("_order")
    df = df.withColumn("_prev_in_bucket", F.lag(value).over(inner)).withColumn(
        "_first_in_bucket", F.row_number().over(inner) == 1
    )
    last_per_bucket = df.groupBy(key, "_bucket").agg(F.max_by(value, "_order").alias("_bucket_last"))
    per_key = Window.partitionBy(key).orderBy("_bucket")
    carried = last_per_bucket.withColumn("_prev_bucket_last", F.lag("_bucket_last").over(per_key)).drop(
        "_bucket_last"
    )
    joined = df.join(carried, [key, "_bucket"], "left")
    return joined.withColumn(
        out, F.when(F.col("_first_in_bucket"), F.col("_prev_bucket_last")).otherwise(F.col("_prev_in_bucket"))
    ).drop("_bucket", "_order", "_prev_in_bucket", "_first_in_bucket", "_prev_bucket_last")


def latest_before(
    df: DataFrame, events: DataFrame, keys: Sequence[str], order: Sequence[str], tie: str, value: str, bucket: Column
) -> DataFrame:
    """As-of join: add ``value`` of the latest of ``events`` at or before each row, with equal ``keys``.

    Of events equal in ``order`` the one with the greatest ``tie`` counts. ``bucket`` must be monotone in
    ``order``. Inside a (keys, bucket) partition a running maximum finds the event; rows before the first
    event of their bucket look up the last one of an earlier bucket, so no key is sorted by one task.
    """
    at = F.struct(*order)
    asked = df.select("*", bucket.alias("_bucket"), at.alias("_at"), F.lit(None).alias("_event"))
    offered = events.select(
        *keys, bucket.alias("_bucket"), at.alias("_at"), F.struct(*order, tie, value).alias("_event")
    )
    running = Window.partitionBy(*keys, "_bucket").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = asked.withColumn("_asked", F.lit(True)).unionByName(offered.withColumn("_asked", F.lit(False)), allowMissingColumns=True)
    both = both.withColumn("_found", F.max("_event").over(running))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = both.groupBy(*keys, "_bucket").agg(F.max("_event").alias("_last")).withColumn("_carried", F.max("_last").over(earlier))
    joined = both.where("_asked").join(buckets.drop("_last"), [*keys, "_bucket"], "left")
    return joined.select(*df.columns, F.coalesce("_found", "_carried")[value].alias(value))


def numbered(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[Column | str], out: str) -> DataFrame:
    """Add ``out``: the place of each row among those with equal ``keys`` in ``order``, from 1.

    ``bucket`` must be monotone in ``order``. Rows are sorted within their bucket only; a key's buckets
    then get the number of rows before them. Null keys are a key of their own.
    """
    df = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = df.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    sizes = sizes.select(
        *[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_bucket").alias("_of"), F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before")
    )
    same = F.col("_bucket").eqNullSafe(F.col("_of"))
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    placed = df.withColumn(out, F.row_number().over(inner).cast("long")).join(sizes, same)
    return placed.withColumn(out, F.col(out) + F.col("_before")).drop("_bucket", "_of", "_before", *[f"_key_{k}" for k in keys])
