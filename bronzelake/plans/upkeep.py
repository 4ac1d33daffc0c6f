"""Upkeep of a loaded lake: take in late responses, take a faulty run back out, recover rejected pages.

Each job finds the partitions it concerns from the documents that the lake lists (narrow rows, no
bodies) and leaves all others alone. A job that was stopped can be run again: the list of documents is
brought up to date last, and partitions that were finished before are kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzelake.functions.urls import endpoint
from bronzelake.operators import lake
from bronzelake.operators.durable import stored
from bronzelake.operators.lake import LakeLayout
from bronzelake.operators.sequences import latest_before
from bronzelake.plans.lake import (
    DOCUMENTS,
    documents,
    list_documents,
    load_documents,
    manifest,
    plan_partitions,
    write_rows,
)
from bronzelake.session import configure
from bronzelake.sources.datasets import LAKE, body_bytes, document_index, extract_rows, one_response_per_doc, winning_blocks

_NO_HEADER = "no_header"


def _days(df: DataFrame, column: str = "load_date") -> list[dt.date]:
    """The distinct dates of a table, of which there are as many as days."""
    return [r[0] for r in df.select(column).distinct().collect()]


def add_new_documents(spark: SparkSession, responses: DataFrame, layout: LakeLayout) -> DataFrame:
    """Add the responses that the lake has not judged yet to the partitions of their fetch dates."""
    ids = responses.select("doc_id", F.to_date("fetched_at").alias("load_date")).distinct()
    known = documents(spark, layout, _days(ids)).select("doc_id")
    # Found by ids alone; where they are few, the bodies of all others are not shuffled.
    new = stored(ids.join(known, "doc_id", "left_anti").select("doc_id"), "new-documents")
    # Where the ids are too many to broadcast, they are hashed, so that the bodies need not be sorted.
    return load_documents(spark, responses.join(new.hint("shuffle_hash"), "doc_id", "left_semi"), layout, adds=True, resume=True)


def repair_late_partitions(spark: SparkSession, responses: DataFrame, layout: LakeLayout) -> DataFrame:
    """Complete partitions that were loaded before all their responses had landed.

    ``responses`` is the feed as it has landed by now. Returns one row per partition that gained rows:
    dataset_id, load_date, n_rows_before (0 if there was no partition), n_rows and n_late_docs. Running
    it again adds nothing.
    """
    configure(spark)
    before = stored(manifest(spark, layout).select("dataset_id", "load_date", F.col("n_rows").alias("held")), "before")
    added = add_new_documents(spark, responses, layout)
    held = F.coalesce("held", F.lit(0).cast("long"))
    return added.join(before, ["dataset_id", "load_date"], "left").select(
        "dataset_id", "load_date", held.alias("n_rows_before"), (held + F.col("n_rows")).alias("n_rows"), F.col("n_docs").alias("n_late_docs")
    )


def retract_run(spark: SparkSession, responses: DataFrame, layout: LakeLayout, run_id: int | None = None) -> DataFrame:
    """Take a crawl run (by default the smallest one that fed any partition) back out of the lake.

    Partitions that the run fed are built again from the other responses in ``responses``; one that is
    left without rows goes. Returns one row for each: dataset_id, load_date, n_rows_removed, n_rows and
    n_docs (both as left). Running it again changes nothing in the lake.
    """
    configure(spark)
    listed = documents(spark, layout)
    if run_id is None:
        run_id = listed.where(F.size("datasets") > 0).agg(F.min("run_id")).first()[0]
    own = stored(listed.where(F.col("run_id") == F.lit(run_id)), "retracted-documents")
    fed = own.select("load_date", F.inline("datasets")).groupBy("dataset_id", "load_date").agg(F.sum("n_rows").alias("n_rows_removed"))
    fed = stored(fed, "fed-partitions")
    wanted = {(r.dataset_id, r.load_date) for r in fed.collect()}
    dates = _days(own)
    others = responses.where(F.to_date("fetched_at").isin(dates) & (F.col("run_id") != F.lit(run_id)))
    left = load_documents(spark, others, layout, only=wanted, resume=True)
    emptied = fed.join(left, ["dataset_id", "load_date"], "left_anti")
    held = lake.current_loads(spark, layout).where(F.col("domain") == layout.domain)
    lake.expire(spark, layout, held.join(emptied, ["dataset_id", "load_date"], "left_semi"))
    _forget_documents(spark, layout, own, dates)
    zero = F.lit(0).cast("long")
    return fed.join(left.select("dataset_id", "load_date", "n_rows", "n_docs"), ["dataset_id", "load_date"], "left").select(
        "dataset_id", "load_date", "n_rows_removed", F.coalesce("n_rows", zero).alias("n_rows"), F.coalesce("n_docs", zero).alias("n_docs")
    )


def _forget_documents(spark: SparkSession, layout: LakeLayout, gone: DataFrame, dates: list[dt.date]) -> None:
    """Write the lists of documents of some dates again, without those in ``gone``."""
    if not dates:
        return
    held = lake.current_loads(spark, layout).where(
        (F.col("domain") == layout.domain) & (F.col("dataset_id") == DOCUMENTS) & F.col("load_date").isin(dates)
    ).collect()
    load_id = lake.new_load_id()
    rest = stored(documents(spark, layout, dates).join(gone.select("doc_id"), "doc_id", "left_anti"), "other-documents")
    lake.write_partitions(rest, layout.dataset(DOCUMENTS), load_id)
    counts = {r.load_date: r.n for r in rest.groupBy("load_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    lake.report(spark, layout, [(layout.domain, DOCUMENTS, d, n, n, None, load_id, False) for d, n in counts.items()])
    emptied = [(r.domain, r.dataset_id, r.load_date, r.load_id) for r in held if r.load_date not in counts]
    lake.expire(spark, layout, spark.createDataFrame(emptied, lake.EXPIRED_SCHEMA))


def recover_headerless(spark: SparkSession, responses: DataFrame, layout: LakeLayout) -> DataFrame:
    """Load pages that were requested without metadata, with headers borrowed from earlier pages.

    Each block without a header takes that of the same dataset in the latest accepted page of the same
    endpoint fetched no later than its own page. A page with a block that finds none stays in
    quarantine. Recovered rows are added to the partitions of their fetch dates. Returns doc_id,
    dataset_id, header_doc_id (the lender; null if the block has a header of its own), columns and
    n_rows. Pages that the lake has recovered before are returned again but not added twice.
    """
    configure(spark)
    index = stored(document_index(responses).withColumn("endpoint", endpoint(F.col("url"))), "index")
    lenders = winning_blocks(index.where(F.col("reason").isNull()), LAKE, "endpoint")
    blocks = winning_blocks(index.where(F.col("reason") == _NO_HEADER), LAKE, "endpoint", "run_id", "body_hash")
    blocks = stored(blocks, "headerless-blocks")
    borrowed = latest_before(
        blocks.where(F.size("columns") == 0), lenders.withColumn("header", F.struct("doc_id", "columns")),
        ["endpoint", "dataset_id"], ["fetched_at"], "doc_id", "header", F.date_trunc("hour", F.col("fetched_at").cast("timestamp")),
    ).select("doc_id", "dataset_id", "header")
    found = blocks.join(borrowed, ["doc_id", "dataset_id"], "left").withColumn(
        "columns", F.when(F.size("columns") > 0, F.col("columns")).otherwise(F.col("header.columns"))
    )
    lost = found.where("columns is null").select("doc_id")
    found = found.join(lost, "doc_id", "left_anti").withColumns(
        {"domain": F.lit(layout.domain), "load_date": F.to_date("fetched_at")}
    )
    found = stored(found, "recovered-blocks")
    _add_recovered(spark, responses, index, found, layout)
    return found.select(
        "doc_id", "dataset_id", F.col("header.doc_id").alias("header_doc_id"), "columns", F.col("n_rows").cast("long").alias("n_rows")
    )


def _add_recovered(spark: SparkSession, responses: DataFrame, index: DataFrame, found: DataFrame, layout: LakeLayout) -> None:
    """Add the rows of recovered blocks to the lake and list their documents as accepted."""
    dates = _days(found)
    accepted = documents(spark, layout, dates).where("reason is null").select("doc_id")
    new = stored(found.join(accepted, "doc_id", "left_anti"), "new-blocks")
    plan = plan_partitions(new)
    if not plan:
        return
    held = lake.current_loads(spark, layout).where(F.col("load_date").isin(dates)).collect()
    done = {(r.domain, r.dataset_id, r.load_date, r.content) for r in held}
    todo = [p for p in plan if (p.domain, p.dataset_id, p.load_date, p.content) not in done]
    load_id = lake.new_load_id()
    # Hashed where they are too many to broadcast, so that neither bodies nor extracted rows are sorted to meet them.
    ids = new.select("doc_id").distinct()
    docs = one_response_per_doc(responses.join(ids.hint("shuffle_hash"), "doc_id", "left_semi"))
    names, n_bytes = [c for p in plan for c in p.columns], body_bytes(index.join(ids, "doc_id"))
    rows = extract_rows(docs, names, LAKE, require_valid=False, n_bytes=n_bytes).drop("columns")
    headers = new.select("doc_id", "dataset_id", "columns", "domain", "load_date")
    if todo:
        write_rows(spark, rows.join(headers.hint("shuffle_hash"), ["doc_id", "dataset_id"]), todo, layout, load_id, adds=True)
    judged = index.join(new.select("doc_id", "domain", "load_date").distinct(), "doc_id")
    list_documents(spark, judged.withColumn("reason", F.lit(None).cast("string")), layout, load_id, adds=True)
