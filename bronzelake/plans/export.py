"""Export each day's dictionaries as tab-separated text, one file per dataset in a folder per day."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzelake.operators.durable import stored
from bronzelake.plans.lake import daily_index_rows
from bronzelake.session import configure, work_root
from bronzelake.sources.datasets import project_columns
from bronzelake.sources.envelope import ATTRIBUTE
from bronzelake.sources.feed import read_feed

_KEYS = ("load_date", "dataset_id")


def dictionary_lines(rows: DataFrame) -> DataFrame:
    """Text lines of ``rows``, as from ``daily_index_rows``: load_date, dataset_id, line_no, line, fits.

    Line 1 of a dataset names its declared columns; its rows follow in document order. Null and empty
    values both become an empty field. A row with a tab or line break inside a value does not fit the
    format: it has no line_no, and the lines after it close up.
    """
    names = [f.name.removeprefix(ATTRIBUTE) for f in rows.schema["row"].dataType.fields]
    values = F.map_from_arrays(F.array(*map(F.lit, names)), F.array(*project_columns(rows, names)))
    fields = F.transform("columns", lambda c: F.coalesce(F.try_element_at("values", c), F.lit("")))
    lines = rows.withColumn("values", values).withColumn("fields", fields).select(
        *_KEYS, "row_idx", F.array_join("fields", "\t").alias("line"), (~F.exists("fields", lambda v: v.rlike(r"[\t\n\r]"))).alias("fits")
    )
    header = rows.select(*_KEYS, F.lit(-1).alias("row_idx"), F.array_join("columns", "\t").alias("line"), F.lit(True).alias("fits"))
    # A dataset's rows of one day come from one document, so they are few enough to be held together.
    together = lines.unionByName(header.distinct()).groupBy(*_KEYS).agg(
        F.array_sort(F.collect_list(F.struct("row_idx", "line", "fits"))).alias("lines")
    )
    kept = F.transform(
        F.filter("lines", lambda l: l["fits"]), lambda l, i: F.struct((i + 1).cast("long").alias("line_no"), l["line"].alias("line"), l["fits"].alias("fits"))
    )
    rejected = F.transform(
        F.filter("lines", lambda l: ~l["fits"]), lambda l: F.struct(F.lit(None).cast("long").alias("line_no"), l["line"].alias("line"), l["fits"].alias("fits"))
    )
    return together.select(*_KEYS, F.inline(F.concat(kept, rejected)))


def write_dictionaries(lines: DataFrame, root: str) -> None:
    """Write ``lines(load_date, dataset_id, line_no, line)`` as ``<root>/<load_date>/<dataset_id>.txt``.

    Spark names its files itself. They are written below ``_written`` first, one for each day and
    dataset, and then take their final names, replacing a file of an earlier export.
    """
    spark = lines.sparkSession
    written = f"{root}/_written/{uuid.uuid4().hex}"
    ordered = lines.repartition(*_KEYS).sortWithinPartitions(*_KEYS, "line_no")
    ordered.select(*_KEYS, "line").write.partitionBy(*_KEYS).option("lineSep", "\n").text(written)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    files = hadoop.FileContext.getFileContext(hadoop.Path(root).toUri(), conf)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    for status in hadoop.Path(written).getFileSystem(conf).globStatus(hadoop.Path(f"{written}/load_date=*/dataset_id=*/part-*")):
        part = status.getPath()
        dataset_id = part.getParent().getName().removeprefix("dataset_id=")
        day = hadoop.Path(f"{root}/{part.getParent().getParent().getName().removeprefix('load_date=')}")
        files.mkdir(day, hadoop.permission.FsPermission.getDirDefault(), True)
        files.rename(part, hadoop.Path(day, f"{dataset_id}.txt"), options)


def export_dictionaries(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Export the dictionaries of each day's newest valid index document; return every line written. Rows that
    the format cannot hold are kept as a table in ``<root>/_rejected``, in a folder for each export."""
    configure(spark)
    root = root or work_root(spark, "dictionary_export", base)
    lines = stored(dictionary_lines(daily_index_rows(read_feed(spark, base))), "dictionary-lines")
    written = lines.where("fits").drop("fits")
    write_dictionaries(written, root)
    lines.where("not fits").select(*_KEYS, "line").write.parquet(f"{root}/_rejected/{uuid.uuid4().hex}")
    return written
