"""Daily snapshots on any Hadoop file system, in plain date partitions that every Parquet reader knows.

Layout: ``bronze/<source>/<domain>/<dataset>/load_date=YYYY-MM-DD/lake_load_id=<load>/part-*.parquet``.
A load only ever adds files. Once a partition is written, the manifest reports it with its load id, its
rows and the documents they came from. Of each date, readers take the newest finished load and whatever
later loads added to it; ``expired`` lists loads that are no longer wanted. ``retired_folders`` names the
folders that nobody reads any more, for the owner of the storage to delete.

Load ids sort by time. One dataset should have one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION_COLUMN = "load_date"
# Not a name that a dataset of the feed would use for a column of its own.
LOAD_COLUMN = "lake_load_id"
PARTITION_KEYS = ("domain", "dataset_id", "load_date")
MANIFEST_SCHEMA = (
    "domain string, dataset_id string, load_date date, n_rows bigint, n_docs bigint, content bigint, load_id string, adds boolean"
)
EXPIRED_SCHEMA = "domain string, dataset_id string, load_date date, load_id string"


@dataclass(frozen=True)
class LakeLayout:
    """The address of a lake: ``bronze/<source>`` below a root, and the domain a job works on."""

    root: str
    source: str = "exchange"
    domain: str = "refdata"

    def dataset(self, dataset_id: str, domain: str | None = None) -> str:
        return f"{self.root.rstrip('/')}/{relative_path(self.source, domain or self.domain, dataset_id)}"

    @property
    def manifest(self) -> str:
        return f"{self.root.rstrip('/')}/_manifest/{self.source}"

    @property
    def expired(self) -> str:
        return f"{self.root.rstrip('/')}/_expired/{self.source}"


def relative_path(source: str, domain: str, dataset_id: str, load_date: dt.date | None = None) -> str:
    """Where a dataset, or one date of it, lies below the root of the lake."""
    return f"bronze/{source}/{domain}/{dataset_id}" + (f"/{PARTITION_COLUMN}={load_date}" if load_date else "")


def new_load_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_partitions(rows: DataFrame, path: str, load_id: str) -> None:
    """Write ``rows``, which hold a load_date, as one load. Files per date follow from the size of the
    date, not from the number of tasks; a large date is written by several tasks."""
    spread = rows.withColumn(LOAD_COLUMN, F.lit(load_id)).hint("rebalance", F.col(PARTITION_COLUMN))
    spread.write.mode("append").partitionBy(PARTITION_COLUMN, LOAD_COLUMN).parquet(path)


def _append(spark: SparkSession, rows: Iterable[tuple], schema: str, path: str) -> None:
    # A folder of its own for every report, since datasets are written side by side.
    if listed := list(rows):
        spark.createDataFrame(listed, schema).coalesce(1).write.parquet(f"{path}/{uuid.uuid4().hex}")


def _table(spark: SparkSession, schema: str, path: str) -> DataFrame:
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def report(spark: SparkSession, layout: LakeLayout, rows: Iterable[tuple]) -> None:
    """List finished partitions, as in MANIFEST_SCHEMA."""
    _append(spark, rows, MANIFEST_SCHEMA, layout.manifest)


def finished_loads(spark: SparkSession, layout: LakeLayout) -> DataFrame:
    """Every partition that any load finished; none if nothing was loaded yet."""
    return _table(spark, MANIFEST_SCHEMA, layout.manifest)


def current_loads(spark: SparkSession, layout: LakeLayout) -> DataFrame:
    """Of each date the newest load that wrote it whole, and the loads that added to it since."""
    loads = finished_loads(spark, layout)
    newest = loads.where(~F.col("adds")).groupBy(*PARTITION_KEYS).agg(F.max("load_id").alias("newest"))
    current = loads.join(newest, [*PARTITION_KEYS], "left").where("newest is null or load_id >= newest").drop("newest")
    return current.join(_table(spark, EXPIRED_SCHEMA, layout.expired), [*PARTITION_KEYS, "load_id"], "left_anti")


def partitions(spark: SparkSession, layout: LakeLayout) -> DataFrame:
    """(domain, dataset_id, load_date, n_rows, n_docs): what readers find in the lake."""
    return current_loads(spark, layout).groupBy(*PARTITION_KEYS).agg(F.sum("n_rows").alias("n_rows"), F.sum("n_docs").alias("n_docs"))


def expire(spark: SparkSession, layout: LakeLayout, loads: DataFrame) -> None:
    """Take the partitions in ``loads`` (one row per dataset, date and load) out of the lake."""
    columns = [c.split()[0] for c in EXPIRED_SCHEMA.split(", ")]
    _append(spark, [tuple(r) for r in loads.select(*columns).collect()], EXPIRED_SCHEMA, layout.expired)


def read_dataset(
    spark: SparkSession,
    layout: LakeLayout,
    dataset_id: str,
    dates: Iterable[dt.date] | None = None,
    schema: str | None = None,
) -> DataFrame:
    """The current rows of a dataset on all load dates, or on some.

    Only the folders of current loads are read, so a column that none of them holds is gone. Columns
    are merged by name unless a schema is given. A dataset without partitions is an empty table.
    """
    loads = current_loads(spark, layout).where((F.col("domain") == layout.domain) & (F.col("dataset_id") == dataset_id))
    if dates is not None:
        loads = loads.where(F.col("load_date").isin(list(dates)))
    path = layout.dataset(dataset_id)
    folders = [f"{path}/{PARTITION_COLUMN}={r.load_date}/{LOAD_COLUMN}={r.load_id}" for r in loads.collect()]
    if not folders:
        return spark.createDataFrame([], schema or f"{PARTITION_COLUMN} date")
    reader = spark.read.option("basePath", path).option("mergeSchema", "true")
    return (reader.schema(f"{schema}, {LOAD_COLUMN} string") if schema else reader).parquet(*folders).drop(LOAD_COLUMN)


def retired_folders(spark: SparkSession, layout: LakeLayout) -> DataFrame:
    """(folder) of every finished load that readers no longer take."""
    keys = [*PARTITION_KEYS, "load_id"]
    old = finished_loads(spark, layout).select(*keys).join(current_loads(spark, layout).select(*keys), keys, "left_anti")
    root = F.lit(f"{layout.root.rstrip('/')}/bronze/{layout.source}")
    date = F.concat(F.lit(f"{PARTITION_COLUMN}="), F.col("load_date").cast("string"))
    load = F.concat(F.lit(f"{LOAD_COLUMN}="), "load_id")
    return old.select(F.concat_ws("/", root, "domain", "dataset_id", date, load).alias("folder"))


def exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def list_partitions_named(spark: SparkSession, path: str, column: str) -> list[dt.date]:
    """Dates present as ``<column>=YYYY-MM-DD`` directories under a path, ascending."""
    if not exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    return sorted(dt.date.fromisoformat(n.removeprefix(f"{column}=")) for n in names if n.startswith(f"{column}="))
