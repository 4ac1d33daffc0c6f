"""Whole-snapshot selection over bronze tables that hold one full copy per ``load_date``.

A point-in-time read takes the newest *whole* snapshot on or before a date. It is not the newest
row per key, which would revive rows deleted since. The date to read is found with an aggregate
over the ``load_date`` column only (column pruning keeps the scan narrow), and it is joined back
as a one-row broadcast, so the row scan needs no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _date(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def latest(df: DataFrame) -> DataFrame:
    """Rows of the greatest load_date."""
    newest = df.agg(F.max("load_date").alias("load_date"))
    return df.join(F.broadcast(newest), "load_date").select(*df.columns)


def as_of(df: DataFrame, date: str | dt.date) -> DataFrame:
    """Rows of the greatest load_date on or before ``date``; empty when there is none."""
    newest = df.where(F.col("load_date") <= _date(date)).agg(F.max("load_date").alias("load_date"))
    return df.join(F.broadcast(newest), "load_date").select(*df.columns)


def before(df: DataFrame, date: str | dt.date) -> DataFrame:
    """Rows of the greatest load_date strictly before ``date``."""
    newest = df.where(F.col("load_date") < _date(date)).agg(F.max("load_date").alias("load_date"))
    return df.join(F.broadcast(newest), "load_date").select(*df.columns)


def load_dates(df: DataFrame) -> DataFrame:
    return df.select("load_date").distinct()


def as_of_map(targets: DataFrame, source_dates: DataFrame, out: str) -> DataFrame:
    """For each target ``load_date``, the greatest source date on or before it, as column ``out``.

    Both inputs are distinct-date tables (one row per calendar day), so the single ordered
    window over their union is bounded by the number of days, not by the data.
    """
    tagged = targets.select("load_date", F.lit(True).alias("_target"), F.lit(None).cast("date").alias("_src")).unionByName(
        source_dates.select("load_date", F.lit(False).alias("_target"), F.col("load_date").alias("_src"))
    )
    w = Window.orderBy("load_date", F.col("_target").asc()).rowsBetween(Window.unboundedPreceding, 0)
    mapped = tagged.withColumn(out, F.last("_src", ignorenulls=True).over(w))
    return mapped.where("_target").select("load_date", out).distinct()


def previous_dates(dates: DataFrame, out: str = "prev_load_date") -> DataFrame:
    """Each distinct load_date with the previous existing one (null for the first)."""
    return dates.withColumn(out, F.lag("load_date").over(Window.orderBy("load_date")))
