"""Change the number or capacity of a dataset's shards while moving the fewest bytes.

The dataset lies in Parquet files under ``shard=N`` folders. What moves is a minimum-cost flow from
the old shards to the new capacities, in which a byte that stays costs nothing and one that moves
costs one: every shard keeps what its capacity allows, and only the surplus flows, in blocks, to
shards with room. The flow has one row per transfer and is solved on shard sizes alone.

Blocks are cut by position. Row sizes are summed within each file, files within each shard, so each
file falls into a few runs of rows that share a new shard. Runs are all it takes to place a row:
texts never shuffle. Only files with a moved row are rewritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bronzelake.operators.durable import stored
from bronzelake.session import checkpoint_root

ROW_OVERHEAD_BYTES = 8


class Transfer(NamedTuple):
    """The bytes of an old shard from position ``low`` up to ``high`` that go to shard ``new``."""

    old: int
    new: int
    low: int
    high: int


def row_bytes(text: str) -> Column:
    """UTF-8 length of the text plus a fixed overhead; null texts have only the overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES


def equal_capacities(total: int, n: int) -> list[int]:
    return [total * (i + 1) // n - total * i // n for i in range(n)]


def transfers(sizes: dict[int, int], capacities: Sequence[int]) -> list[Transfer]:
    """The cheapest flow from old shard ``sizes`` to new ``capacities``, which must hold everything.

    Shards are numbered from 0; an old shard without a new capacity gives up all its bytes. Each
    shard keeps the smaller of its size and its capacity, and no flow can keep more than that.
    """
    if sum(sizes.values()) > sum(capacities):
        raise ValueError("the new capacities do not hold all bytes")
    room = {new: capacity - min(capacity, sizes.get(new, 0)) for new, capacity in enumerate(capacities)}
    free = iter([new for new, left in room.items() if left])
    target, flow = None, []
    for old, size in sorted(sizes.items()):
        at = min(size, capacities[old]) if old < len(capacities) else 0
        if at:
            flow.append(Transfer(old, old, 0, at))
        while at < size:
            if target is None or not room[target]:
                target = next(free)
            moved = min(size - at, room[target])
            flow.append(Transfer(old, target, at, at + moved))
            at, room[target] = at + moved, room[target] - moved
    return flow


def _with_place(rows: DataFrame) -> DataFrame:
    """Rows as read from Parquet, with the file and the place in it that each one has."""
    return rows.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})


class Resharded(NamedTuple):
    """The outcome: every row with its new ``shard`` and ``slot``, and the ``files`` of the new layout."""

    rows: DataFrame
    files: DataFrame


def reshard(spark: SparkSession, path: str, n_shards: int, out: str) -> Resharded:
    """Spread the dataset at ``path`` over ``n_shards`` shards of near-equal bytes.

    Rows need a column ``text``. Rewritten files go to the new folder ``out``; nothing at ``path``
    changes. ``files`` lists (shard, path, rewritten): old files that stay valid and, for the
    others, the folders under ``out`` that replace them. A row goes where its middle byte falls, so
    a shard differs from its capacity by at most half a row at each of its few cuts. ``rows`` is read
    from the new layout; there, ``slot`` numbers the rows of a shard from 0 without gaps, by file and
    place, and stands for any column of that name.
    """
    old_rows = _with_place(spark.read.parquet(path))
    sizes = old_rows.select("shard", "_file", "_row", row_bytes("text").alias("size"))
    so_far = Window.partitionBy("_file").orderBy("_row")
    placed = stored(sizes.withColumn("end", F.sum("size").over(so_far)), "row-sizes")
    files = placed.groupBy("shard", "_file").agg(F.sum("size").alias("bytes"))
    earlier = Window.partitionBy("shard").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = stored(files.withColumn("base", F.coalesce(F.sum("bytes").over(earlier), F.lit(0))), "files")

    old = {r["shard"]: r["bytes"] for r in files.groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect()}
    flow = transfers(old, equal_capacities(sum(old.values()), n_shards))
    # At most one transfer per shard, old or new, beyond those that stay: small whatever the data.
    blocks = F.broadcast(spark.createDataFrame(flow, "old int, new int, low long, high long"))
    middle = F.col("base") + F.col("end") - F.ceil(F.col("size") / 2)
    runs = (
        placed.join(files.drop("shard", "bytes"), "_file").withColumn("middle", middle)
        .join(blocks, (F.col("shard") == F.col("old")) & (F.col("middle") >= F.col("low")) & (F.col("middle") < F.col("high")))
        .groupBy(F.col("_file").alias("_run_file"), "old", F.col("new").alias("_new"), "low")
        .agg(F.min("_row").alias("_first"), F.max("_row").alias("_last"))
    )
    changed = F.max((F.col("old") != F.col("_new")).cast("int")).over(Window.partitionBy("_run_file")) == 1
    runs = stored(runs.withColumn("_changed", changed).drop("old", "low"), "runs")
    layout = runs.select(
        F.col("_new").alias("shard"),
        F.when(F.col("_changed"), F.concat(F.lit(f"{out}/shard="), "_new")).otherwise(F.col("_run_file")).alias("path"),
        F.col("_changed").alias("rewritten"),
    ).distinct()

    here = (F.col("_file") == F.col("_run_file")) & F.col("_row").between(F.col("_first"), F.col("_last"))
    columns = old_rows.drop("_file", "_row").columns
    moved = old_rows.join(runs.where("_changed"), here).withColumn("shard", F.col("_new")).select(*columns)
    moved.write.partitionBy("shard").parquet(out)

    rewritten = runs.where("_changed").select("_run_file").distinct()
    kept = old_rows.join(rewritten, F.col("_file") == F.col("_run_file"), "left_anti")
    return Resharded(_numbered(kept.unionByName(_with_place(spark.read.schema(moved.schema).parquet(out)))), layout)


def _numbered(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard by file and place, from row counts per file."""
    earlier = Window.partitionBy("shard").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("shard", "_file").agg(F.count(F.lit(1)).alias("_n"))
    files = files.select(F.col("_file").alias("_in"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    placed = rows.join(stored(files, "new-files"), F.col("_file") == F.col("_in"))
    return placed.withColumn("slot", F.col("_before") + F.col("_row")).drop("_file", "_row", "_in", "_before")


def new_folder(spark: SparkSession) -> str:
    """A folder of its own for one resharded dataset, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/bronzelake/resharded/{uuid.uuid4().hex}"


def shard_placement(spark: SparkSession, path: str, n_shards: int) -> DataFrame:
    """Reshard the documents at ``path`` and tell for each where it went."""
    rows = reshard(spark, path, n_shards, new_folder(spark)).rows
    return rows.select(
        "doc_id",
        row_bytes("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
