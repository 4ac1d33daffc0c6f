"""Document-level views of the feed: decoding, block inventory, headers, validation, datasets.

All of these start from the document index (one parse per response, copies dropped on the small
parsed projection). Per-document questions such as "which block of each id does each mode keep"
are answered with array functions inside the document's row, so they add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bronzelake.functions.urls import is_ok_status
from bronzelake.operators.durable import stored
from bronzelake.session import configure
from bronzelake.sources.datasets import (
    LAKE,
    document_index,
    extract_rows,
    one_response_per_doc,
    project_columns,
    unified_columns,
    winning_blocks,
)
from bronzelake.sources.envelope import decode_body, declared_charset
from bronzelake.sources.feed import one_per_doc, read_feed


def decode_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every response's body as text, decoded with the charset its XML declaration names."""
    configure(spark)
    feed = read_feed(spark, base).select("doc_id", "status", "body")
    charset = declared_charset(F.col("body"))
    decoded = feed.withColumn("charset", charset)
    text, ok = decode_body(F.col("body"), F.col("charset"))
    return one_per_doc(decoded.select("doc_id", "status", "charset", text.alias("text"), ok.alias("ok")))


def _index(spark: SparkSession, base: str) -> DataFrame:
    return document_index(read_feed(spark, base))


def dataset_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Every direct ``data`` child of every well-formed document: position, id, column and row counts."""
    configure(spark)
    index = _index(spark, base).where("well_formed")
    return index.select("doc_id", F.explode("blocks").alias("b")).select(
        "doc_id", "b.block_idx", "b.dataset_id", "b.n_columns", "b.n_rows"
    )


def dataset_headers(spark: SparkSession, base: str) -> DataFrame:
    """Declared column names of every block, in order: the feed's schema registry."""
    configure(spark)
    index = _index(spark, base).where("well_formed")
    blocks = index.select("doc_id", F.explode("blocks").alias("b"))
    return blocks.select(
        "doc_id", "b.block_idx", "b.dataset_id", F.posexplode("b.names").alias("ordinal", "name")
    ).withColumn("ordinal", F.col("ordinal").cast("int"))


def last_block_wins(spark: SparkSession, base: str) -> DataFrame:
    """For each document and dataset id, the block catalog mode keeps (the last) and the block
    lake mode keeps (the last with rows), computed inside each document's row."""
    configure(spark)
    index = _index(spark, base).where("well_formed")
    blocks = F.filter("blocks", lambda b: b["dataset_id"].isNotNull())
    ids = F.array_distinct(F.transform(blocks, lambda b: b["dataset_id"]))

    def per_id(i):
        same = F.filter(blocks, lambda b: b["dataset_id"] == i)
        with_rows = F.filter(same, lambda b: b["n_rows"] > 0)
        return F.struct(
            i.alias("dataset_id"),
            F.size(same).alias("n_blocks"),
            F.array_max(F.transform(same, lambda b: b["block_idx"])).alias("catalog_block_idx"),
            F.array_max(F.transform(with_rows, lambda b: b["block_idx"])).alias("lake_block_idx"),
        )

    return index.select("doc_id", F.explode(F.transform(ids, per_id)).alias("k")).select(
        "doc_id", "k.dataset_id", "k.n_blocks", "k.catalog_block_idx", "k.lake_block_idx"
    )


def quarantine(index: DataFrame) -> DataFrame:
    """Rejected documents with the first rule each breaks."""
    return index.where(F.col("reason").isNotNull())


def quarantine_documents(spark: SparkSession, base: str) -> DataFrame:
    """Responses lake mode cannot ingest, with the first rule each breaks.

    The quarantine table (original response columns plus reason) is stored in a new folder under the
    checkpoint folder; the result is read back from it.
    """
    configure(spark)
    feed = read_feed(spark, base)
    # The reasons are few, so the bodies of accepted documents need not be shuffled to meet them.
    reasons = stored(quarantine(document_index(feed)).select("doc_id", "reason"), "reasons")
    rejected = stored(one_per_doc(feed.join(reasons, "doc_id")), "quarantine")
    return rejected.select("doc_id", "url", "status", "reason")


def header_versions(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct declared header per dataset id, with when it was first and last seen."""
    configure(spark)
    index = _index(spark, base).where(F.col("well_formed") & is_ok_status(F.col("status")))
    blocks = index.select("doc_id", "fetched_at", F.explode("blocks").alias("b")).where(
        F.col("b.dataset_id").isNotNull() & ~F.exists("b.names", lambda n: n.isNull())
    )
    return blocks.groupBy(F.col("b.dataset_id").alias("dataset_id"), F.col("b.names").alias("header")).agg(
        F.count_distinct("doc_id").alias("n_docs"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def _accepted_winners(spark: SparkSession, base: str) -> DataFrame:
    return winning_blocks(_index(spark, base).where(F.col("reason").isNull()), LAKE)


def feed_dataset_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset id: documents and rows lake mode would ingest, and when it was seen."""
    configure(spark)
    winners = _accepted_winners(spark, base)
    return winners.groupBy("dataset_id").agg(
        F.count_distinct("doc_id").alias("n_docs"),
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def run_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Which crawl runs feed each dataset and load date, with how many rows and documents: the way
    from a faulty run to the partitions it touched."""
    configure(spark)
    winners = winning_blocks(_index(spark, base).where(F.col("reason").isNull()), LAKE, "run_id")
    return winners.groupBy("dataset_id", F.to_date("fetched_at").alias("load_date"), "run_id").agg(
        F.sum("n_rows").cast("long").alias("n_rows"), F.count("*").alias("n_docs")
    )


def dataset_row_drift(spark: SparkSession, base: str, drop: float = 0.5) -> DataFrame:
    """Rows of each dataset per load against the load before, flagging falls by more than ``drop``.

    A dataset missing from a load counts as 0 rows there, from the first load that held it on.
    """
    configure(spark)
    counts = stored(
        _accepted_winners(spark, base).groupBy("dataset_id", F.to_date("fetched_at").alias("load_date")).agg(
            F.sum("n_rows").cast("long").alias("n_rows")
        ),
        "rows-per-load",
    )
    # One row per date and one per dataset: tiny beside the feed.
    loads = counts.select("load_date").distinct().withColumn("prev_load_date", F.lag("load_date").over(Window.orderBy("load_date")))
    first = counts.groupBy("dataset_id").agg(F.min("load_date").alias("first"))
    grid = first.join(loads, F.col("load_date") >= F.col("first")).join(counts, ["dataset_id", "load_date"], "left")
    before = counts.select("dataset_id", F.col("load_date").alias("prev_load_date"), F.col("n_rows").alias("prev"))
    rows, prev = F.coalesce("n_rows", F.lit(0)), F.when(F.col("prev_load_date").isNotNull(), F.coalesce("prev", F.lit(0)))
    return grid.join(before, ["dataset_id", "prev_load_date"], "left").select(
        "dataset_id", "load_date", rows.cast("long").alias("n_rows"), "prev_load_date", prev.cast("long").alias("prev_n_rows"),
        F.coalesce(rows < (1 - drop) * prev, F.lit(False)).alias("is_drop"),
    )


def unified_schema(spark: SparkSession, base: str) -> DataFrame:
    """Column list of each dataset when all ingestible documents are unioned by name."""
    configure(spark)
    return unified_columns(_accepted_winners(spark, base))


def extract_dataset(spark: SparkSession, base: str, dataset_id: str = "indices") -> DataFrame:
    """One dataset from all ingestible documents as an all-string table, with lineage columns
    ``_doc_id`` and ``_row_idx`` that restore document order."""
    configure(spark)
    feed = read_feed(spark, base)
    return extract_one_dataset(feed, dataset_id)


def extract_one_dataset(feed: DataFrame, dataset_id: str) -> DataFrame:
    winners = winning_blocks(document_index(feed).where(F.col("reason").isNull()), LAKE).where(
        F.col("dataset_id") == dataset_id
    )
    order = unified_columns(winners).orderBy("ordinal").select("column_name").collect()
    columns = [r["column_name"] for r in order]
    rows = extract_rows(one_response_per_doc(feed), columns, LAKE, True, [dataset_id])
    return rows.select(
        F.col("doc_id").alias("_doc_id"), F.col("row_idx").alias("_row_idx"), *project_columns(rows, columns)
    )
