"""Reconcile what the feed publishes with what the lake already holds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzelake.operators import snapshots
from bronzelake.operators.durable import stored
from bronzelake.operators.sequences import latest_before
from bronzelake.plans.lake import fetched_between
from bronzelake.session import configure
from bronzelake.sources.envelope import ATTRIBUTE, last_block_with_id, parse_documents, rows_of_block, unique_header
from bronzelake.sources.feed import read_feed, with_url_parts
from bronzelake.tables import BOARD_COLUMNS, read_table


# What instrument pages say about a board, and the column of the board dictionary that says the same.
BOARD_FIELDS = {
    "title": "board_title", "board_group_id": "board_group_id", "market_id": "market_id",
    "engine_id": "engine_id", "is_traded": "is_traded",
}


def board_blocks(pages: DataFrame, names: Iterable[str]) -> DataFrame:
    """Valid pages with their last boards block that has rows: (doc_id, fetched_at, rows, columns)."""
    docs = parse_documents(pages, names).where(F.col("reason").isNull())
    docs = docs.withColumn("_blk", last_block_with_id(F.col("blocks"), "boards", True)).where(F.col("_blk").isNotNull())
    return docs.select(
        "doc_id", "fetched_at", rows_of_block(F.col("envelope"), F.col("_blk.block_idx")).alias("rows"),
        unique_header(F.col("_blk.names")).alias("columns"),
    )


def _pages(feed: DataFrame, endpoint: str) -> DataFrame:
    pages = with_url_parts(feed.select("doc_id", "run_id", "url", "status", "fetched_at", "landed_at", "body"))
    return pages.where(F.col("endpoint") == endpoint)


def _declared(name: str) -> Column:
    """A value of row ``r``; an attribute that its block did not declare reads as null."""
    return F.when(F.array_contains("columns", name), F.col("r").getField(ATTRIBUTE + name))


def first_index_boards(feed: DataFrame, day: dt.date) -> DataFrame:
    """Board rows of the first valid index document fetched on ``day`` (its last boards block
    with rows), with declared columns only: an undeclared attribute reads as null."""
    docs = board_blocks(_pages(fetched_between(feed, day, day), "index"), BOARD_COLUMNS)
    first = docs.agg(F.min_by(F.struct("rows", "columns"), F.struct("fetched_at", "doc_id")).alias("p"))
    rows = first.select(F.col("p.columns").alias("columns"), F.explode("p.rows").alias("r"))
    return rows.select(*[_declared(c).alias(c) for c in BOARD_COLUMNS])


def feed_dictionary_diff(spark: SparkSession, base: str, day: str = "2026-10-01") -> DataFrame:
    """Board ids added, removed or changed by the first valid index document of ``day``
    relative to the newest bronze board snapshot before that day."""
    configure(spark)
    d = dt.date.fromisoformat(day)
    feed_rows = first_index_boards(read_feed(spark, base), d).withColumn("side", F.lit("feed"))
    lake_rows = snapshots.before(read_table(spark, base, "board_snapshots"), d).select(*BOARD_COLUMNS).withColumn(
        "side", F.lit("lake")
    )
    tagged = feed_rows.unionByName(lake_rows).distinct()
    per_row = tagged.groupBy(*BOARD_COLUMNS).agg(F.count("*").alias("_sides"))
    per_id = per_row.groupBy("id").agg(F.min("_sides").alias("_min_sides"))
    presence = tagged.groupBy("id").agg(
        F.max(F.col("side") == "feed").alias("_in_feed"), F.max(F.col("side") == "lake").alias("_in_lake")
    )
    change = (
        F.when(F.col("_in_feed") & ~F.col("_in_lake"), "added")
        .when(F.col("_in_lake") & ~F.col("_in_feed"), "removed")
        .when(F.col("_min_sides") < 2, "changed")
    )
    judged = per_id.join(presence.withColumnRenamed("id", "_id"), F.col("id").eqNullSafe(F.col("_id")))
    return judged.select("id", change.alias("change")).where(F.col("change").isNotNull())


def outdated_pages(spark: SparkSession, base: str) -> DataFrame:
    """Instrument pages that contradict the board dictionary in force when they were fetched, such as pages
    served from an old cache: one row per page, board and field that differs."""
    configure(spark)
    feed = read_feed(spark, base)
    pages = board_blocks(_pages(feed, "security").where("query is null"), ["boardid", *BOARD_FIELDS])
    dictionary = board_blocks(_pages(feed, "index").where("query is null"), ["boardid", *BOARD_FIELDS.values()])
    return page_contradictions(pages, dictionary)


def page_contradictions(pages: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compare the boards of each page with those of the newest ``dictionary`` document at or before it.

    Both inputs are as from ``board_blocks``. A board that the dictionary lacks gives the field boardid;
    otherwise a field is listed if no dictionary row of that board has the page's value. Fields that
    either side does not declare are not compared. The dictionary changes seldom, so each distinct
    version of it is kept once and pages are joined with versions, not with documents.
    """
    version = F.sha2(F.to_json(F.struct("columns", "rows")), 256)
    dictionary = stored(dictionary.withColumn("version", version), "dictionaries")
    in_force = dictionary.select("fetched_at", "doc_id", F.struct("doc_id", "version", "columns").alias("index"))
    minute = F.date_trunc("minute", F.col("fetched_at").cast("timestamp"))
    dated = latest_before(pages, in_force, [], ["fetched_at"], "doc_id", "index", minute).where("index is not null")

    published = dictionary.dropDuplicates(["version"]).select("version", "columns", F.explode("rows").alias("r"))
    known = published.select(
        "version", _declared("boardid").alias("boardid"), F.struct(*[_declared(c).alias(f) for f, c in BOARD_FIELDS.items()]).alias("board")
    ).groupBy("version", "boardid").agg(F.collect_set("board").alias("boards"))

    shown = dated.select("doc_id", "index", "columns", F.explode("rows").alias("r")).select(
        "doc_id", "index", "columns", F.col("index.version").alias("version"), _declared("boardid").alias("boardid"),
        *[_declared(f).alias(f) for f in BOARD_FIELDS],
    ).where(F.col("boardid").isNotNull() & F.array_contains("index.columns", "boardid"))

    def difference(field: str, column: str) -> Column:
        both = F.array_contains("columns", field) & F.array_contains("index.columns", column)
        differs = F.col("boards").isNotNull() & both & ~F.exists("boards", lambda b: b[field].eqNullSafe(F.col(field)))
        return F.when(differs, F.struct(F.lit(field).alias("field"), F.col(field).alias("page_value")))

    unknown = F.when(F.col("boards").isNull(), F.struct(F.lit("boardid").alias("field"), F.col("boardid").alias("page_value")))
    found = F.array_compact(F.array(unknown, *[difference(f, c) for f, c in BOARD_FIELDS.items()]))
    return shown.join(known, ["version", "boardid"], "left").select(
        "doc_id", "boardid", F.inline(found), F.col("index.doc_id").alias("index_doc_id")
    ).distinct()
