"""Silver layer: typed copies of the newest bronze dictionaries, with a casting report."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzelake.functions.casting import INTEGER_TEXT, strict_flag, strict_int
from bronzelake.operators import snapshots
from bronzelake.session import configure, work_root
from bronzelake.tables import DICTIONARIES, read_table, value_columns

# Columns typed as int: ids, references and the candle interval fields.
INT_COLUMNS = ("id", "interval", "duration")


def silver_type(column: str) -> str:
    """Target type of a dictionary column, from its name."""
    if column in INT_COLUMNS or column.endswith("_id"):
        return "int"
    if column.startswith(("is_", "has_")):
        return "boolean"
    return "string"


def _typed(column: str) -> Column:
    kind = silver_type(column)
    c = F.col(column)
    if kind == "int":
        return strict_int(c).alias(column)
    if kind == "boolean":
        return strict_flag(c).alias(column)
    return c


def _bad(column: str) -> Column:
    """Non-empty text that does not convert to the column's target type."""
    kind = silver_type(column)
    v = F.col("value")
    filled = v.isNotNull() & (v != "")
    if kind == "int":
        return filled & ~(v.rlike(INTEGER_TEXT) & v.try_cast("int").isNotNull())
    if kind == "boolean":
        return filled & ~v.isin("0", "1")
    return F.lit(False)


def publish_silver_dictionaries(spark: SparkSession, base: str) -> DataFrame:
    """Write the newest snapshot of each dictionary as a typed table (load_date kept) to a new folder
    of this run, and report per column how many values were blank and how many failed to cast."""
    configure(spark)
    root = work_root(spark, "publish_silver_dictionaries", base) + f"/{uuid.uuid4().hex}"
    reports = []
    for d in DICTIONARIES:
        newest = snapshots.latest(read_table(spark, base, d.table))
        cols = value_columns(newest)
        newest.select(*[_typed(c) for c in cols], "load_date").write.parquet(f"{root}/{d.name}")
        long = newest.unpivot(["load_date"], cols, "column", "value")
        kind = F.lit(None).cast("string")
        bad = F.lit(False)
        for c in cols:
            kind = F.when(F.col("column") == c, F.lit(silver_type(c))).otherwise(kind)
            bad = F.when(F.col("column") == c, _bad(c)).otherwise(bad)
        reports.append(
            long.groupBy("column").agg(
                F.first(kind).alias("spark_type"),
                F.count("*").alias("n_rows"),
                F.count_if(F.col("value").isNull() | (F.col("value") == "")).alias("n_blank"),
                F.count_if(bad).alias("n_bad"),
            ).select(F.lit(d.name).alias("dictionary"), "column", "spark_type", "n_rows", "n_blank", "n_bad")
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
