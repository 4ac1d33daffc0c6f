"""One log of every changed value of the seven dictionaries, from which any day can be rebuilt.

The log spans the bronze history and the days that the feed has published since. A row is compared with
the same entry on the dictionary's day before by sending it to both days, so one grouped aggregation
finds all changes and nothing is ordered per entry.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bronzelake.plans.lake import daily_index_rows
from bronzelake.session import configure, work_root
from bronzelake.sources.datasets import project_columns
from bronzelake.sources.feed import read_feed
from bronzelake.tables import DICTIONARIES, read_table, value_columns


def publish_change_log(spark: SparkSession, base: str) -> DataFrame:
    """Write the change log of all dictionaries to a new folder of this run, and return it as read from there."""
    configure(spark)
    history = {d.name: read_table(spark, base, d.table) for d in DICTIONARIES}
    names = list(dict.fromkeys(c for table in history.values() for c in value_columns(table)))
    published = daily_index_rows(read_feed(spark, base), names)
    days = []
    for d in DICTIONARIES:
        columns = value_columns(history[d.name])
        own = published.where(F.col("dataset_id") == d.name)
        # One date; an empty history has none, and then every day of the feed counts.
        last = history[d.name].agg(F.max("load_date").alias("last"))
        later = own.join(F.broadcast(last), F.col("last").isNull() | (F.col("load_date") > F.col("last")))
        for rows in (history[d.name].select("load_date", *columns), later.select("load_date", *project_columns(later, columns))):
            values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])
            days.append(rows.select(F.lit(d.name).alias("dictionary"), "load_date", F.col(d.key).alias("entry"), values.alias("values")))
    path = f"{work_root(spark, 'change_log', base)}/{uuid.uuid4().hex}"
    log = value_changes(reduce(DataFrame.unionByName, days))
    log.write.parquet(path)
    return spark.read.schema(log.schema).parquet(path)


def value_changes(rows: DataFrame) -> DataFrame:
    """Changes between successive days of ``rows(dictionary, load_date, entry, values)``.

    ``values`` lists (column, value) in the order of the dictionary's columns. Of different rows of an
    entry on one day the smallest counts, nulls first. Rows without an entry only tell that their day
    exists. An absent entry has null in every column, as all have before the first day.
    """
    rows = rows.where("load_date is not null")
    dates = rows.select("dictionary", "load_date").distinct()
    dates = dates.withColumn("next", F.lead("load_date").over(Window.partitionBy("dictionary").orderBy("load_date")))
    none = F.lit(None).cast(rows.schema["values"].dataType)
    sides = F.array(
        F.struct(F.col("load_date").alias("day"), F.col("values").alias("new"), none.alias("old")),
        F.struct(F.col("next").alias("day"), none.alias("new"), F.col("values").alias("old")),
    )
    seen = rows.where("entry is not null").join(dates, ["dictionary", "load_date"]).select("dictionary", "entry", F.inline(sides))
    compared = seen.where("day is not null").groupBy("dictionary", F.col("day").alias("load_date"), "entry").agg(
        F.min("new").alias("new"), F.min("old").alias("old")
    )
    columns = F.transform(F.coalesce("new", "old"), lambda v: v["column"])
    pairs = F.transform(
        columns,
        lambda c, i: F.struct(c.alias("column"), F.get("old", i)["value"].alias("old_value"), F.get("new", i)["value"].alias("new_value")),
    )
    changed = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    return compared.select("dictionary", "load_date", "entry", F.inline(changed))


def dictionary_on(log: DataFrame, dictionary: str, day: str | dt.date) -> DataFrame:
    """(entry, values) of a dictionary on a day, rebuilt from the log alone; ``values`` maps the columns that
    are not null to their values."""
    until = log.where((F.col("dictionary") == dictionary) & (F.col("load_date") <= F.lit(str(day)).cast("date")))
    newest = until.groupBy("entry", "column").agg(F.max_by("new_value", "load_date").alias("value")).where("value is not null")
    return newest.groupBy("entry").agg(F.map_from_entries(F.collect_list(F.struct("column", "value"))).alias("values"))
