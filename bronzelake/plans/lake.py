"""Lake mode and catalog mode end to end.

Lake mode turns landed responses into date-partitioned, all-string bronze datasets:

1. Index every response of the load (one parse, small output) and store the index. Every document is
   validated before the first write, so a bad block never leaves a half-written load behind it.
2. From the accepted documents' kept blocks (last block with rows per id), plan each partition: its
   columns in first-appearance order, rows and documents. Only this plan, one row per dataset and
   date, reaches the driver.
3. Parse the accepted documents again with one field per planned column, store their rows once, and
   write the datasets side by side. Each is reported in the manifest as soon as it is written, so a
   stopped load can be resumed where it ended.
4. List the judged documents in a dataset of their own, rejected ones with their reason.

Catalog mode exposes every dataset of a set of responses as a temp view without writing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bronzelake.functions.urls import INDEX_URL, endpoint
from bronzelake.operators import lake
from bronzelake.operators.durable import stored
from bronzelake.operators.lake import LakeLayout
from bronzelake.session import configure, work_root
from bronzelake.sources.datasets import (
    CATALOG,
    LAKE,
    body_bytes,
    document_index,
    extract_rows,
    one_response_per_doc,
    project_columns,
    unified_columns,
    winning_blocks,
)
from bronzelake.sources.envelope import lake_winners
from bronzelake.sources.feed import read_feed
from bronzelake.sources.fetch import Transport, fetch_missing, outcomes

# Judged documents are a dataset of their own; no id in the feed may start with an underscore.
DOCUMENTS = "_documents"
DOCUMENTS_SCHEMA = (
    "doc_id string, run_id bigint, url string, status int, fetched_at timestamp_ntz, landed_at timestamp_ntz, "
    "reason string, datasets array<struct<dataset_id: string, n_rows: int>>, load_date date"
)
DATASETS_AT_ONCE = 4


@dataclass(frozen=True)
class Partition:
    """What a load writes for one dataset and date."""

    domain: str
    dataset_id: str
    load_date: dt.date
    columns: tuple[str, ...]
    n_rows: int
    n_docs: int
    last_doc_id: str | None
    content: int

    def manifest_row(self, load_id: str, adds: bool) -> tuple:
        return self.domain, self.dataset_id, self.load_date, self.n_rows, self.n_docs, self.content, load_id, adds


def fetched_between(responses: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Responses fetched on days start..end, as a range filter Parquet can push down."""
    lo = F.lit(start.isoformat()).cast("timestamp_ntz")
    hi = F.lit((end + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    return responses.where((F.col("fetched_at") >= lo) & (F.col("fetched_at") < hi))


def _as_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def plan_partitions(winners: DataFrame) -> list[Partition]:
    """One entry per (domain, dataset, load date): columns in first-appearance order, rows, documents
    and a digest of the blocks they come from."""
    keys = ["domain", "load_date", "dataset_id"]
    ordered = F.array_sort(F.collect_list(F.struct("ordinal", "column_name")))
    columns = unified_columns(winners, "domain", "load_date").groupBy(*keys).agg(
        F.transform(ordered, lambda s: s["column_name"]).alias("columns")
    )
    counts = winners.groupBy(*keys).agg(
        F.sum("n_rows").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_docs"),
        F.max("doc_id").alias("last_doc_id"), F.bit_xor(F.xxhash64("doc_id", "body_hash", "block_idx")).alias("content"),
    )
    rows = counts.join(columns, keys, "left").collect()
    plan = [
        Partition(
            r["domain"], r["dataset_id"], r["load_date"], tuple(r["columns"] or ()),
            r["n_rows"], r["n_docs"], r["last_doc_id"], r["content"],
        )
        for r in rows
    ]
    return sorted(plan, key=lambda p: (p.domain, p.dataset_id, p.load_date))


def load_documents(
    spark: SparkSession,
    responses: DataFrame,
    layout: LakeLayout,
    *,
    domain: Column | None = None,
    load_date: Column | None = None,
    select: Callable[[DataFrame], DataFrame] | None = None,
    only: Collection[tuple[str, dt.date]] | None = None,
    resume: bool = False,
    adds: bool = False,
) -> DataFrame:
    """Ingest responses into the lake; return one row per partition that holds them.

    A document belongs to the domain of the layout and the day it was fetched, unless ``domain`` and
    ``load_date`` derive others from its url and fetched_at. Documents are united within one domain
    and date. ``select`` narrows the accepted documents (for instance to one document per day). A load
    replaces the partitions it writes; with ``adds`` it adds to them. With ``resume``, partitions that
    the lake holds with the same content are kept. With ``only``, nothing is written but the named
    (dataset, date) pairs, and the documents are not listed.
    """
    configure(spark)
    route = {"domain": F.lit(layout.domain) if domain is None else domain}
    route["load_date"] = F.to_date("fetched_at") if load_date is None else load_date
    load_id = lake.new_load_id()
    index = stored(document_index(responses).withColumns(route), "index")
    accepted = index.where(F.col("reason").isNull())
    if select is not None:
        accepted = select(accepted)
    plan = plan_partitions(winning_blocks(accepted, LAKE, "domain", "load_date", "body_hash"))
    if only is not None:
        plan = [p for p in plan if (p.dataset_id, p.load_date) in only]
    todo = plan
    if resume and plan:
        held = lake.current_loads(spark, layout).where(F.col("load_date").isin(sorted({p.load_date for p in plan})))
        done = {(r.domain, r.dataset_id, r.load_date, r.content) for r in held.collect()}
        todo = [p for p in plan if (p.domain, p.dataset_id, p.load_date, p.content) not in done]
    if todo:
        docs = responses
        if select is not None:
            docs = docs.join(accepted.select("doc_id").distinct(), "doc_id", "left_semi")
        names = list(dict.fromkeys(c for p in todo for c in p.columns))
        ids = sorted({p.dataset_id for p in todo})
        rows = extract_rows(one_response_per_doc(docs), names, LAKE, True, ids, body_bytes(accepted))
        write_rows(spark, rows.withColumns(route), todo, layout, load_id, adds)
    if only is None:
        judged = index if select is None else index.where(F.col("reason").isNotNull()).unionByName(accepted)
        list_documents(spark, judged, layout, load_id, adds)
    return spark.createDataFrame(
        [(p.domain, p.dataset_id, p.load_date, p.n_rows, p.n_docs, p.last_doc_id) for p in plan],
        "domain string, dataset_id string, load_date date, n_rows bigint, n_docs bigint, last_doc_id string",
    )


def write_rows(
    spark: SparkSession, rows: DataFrame, plan: list[Partition], layout: LakeLayout, load_id: str, adds: bool
) -> None:
    """Write the planned partitions from extracted ``rows``, which also hold a domain and load_date."""
    tables: dict[tuple[str, str], list[Partition]] = {}
    for p in plan:
        tables.setdefault((p.domain, p.dataset_id), []).append(p)
    # In this order each dataset's rows lie together, and reading one skips the others.
    rows = stored(rows.sortWithinPartitions("domain", "dataset_id"), "rows")

    def write(key: tuple[str, str]) -> None:
        domain, dataset_id = key
        columns = list(dict.fromkeys(c for p in tables[key] for c in p.columns))
        dates = [p.load_date for p in tables[key]]
        part = rows.where((F.col("domain") == domain) & (F.col("dataset_id") == dataset_id) & F.col("load_date").isin(dates))
        values = [c.cast(T.StringType()) for c in project_columns(part, columns)]
        lake.write_partitions(part.select(*values, "load_date"), layout.dataset(dataset_id, domain), load_id)
        lake.report(spark, layout, [p.manifest_row(load_id, adds) for p in tables[key]])

    with ThreadPoolExecutor(DATASETS_AT_ONCE) as pool:
        list(pool.map(write, sorted(tables)))


def list_documents(spark: SparkSession, index: DataFrame, layout: LakeLayout, load_id: str, adds: bool) -> None:
    """List judged documents beside the datasets: why each was rejected, or which datasets it fed."""
    blocks = F.transform(F.col("winners"), lambda b: F.struct(b["dataset_id"], b["n_rows"]))
    listed = index.withColumn("winners", lake_winners(F.col("blocks"))).select(
        "domain", "doc_id", "run_id", "url", "status", "fetched_at", "landed_at", "reason",
        F.when(F.col("reason").isNull(), blocks).alias("datasets"), "load_date",
    )
    counts = index.groupBy("domain", "load_date").agg(F.count(F.lit(1)).alias("n")).collect()
    for domain in sorted({r.domain for r in counts}):
        own = listed.where(F.col("domain") == domain).drop("domain")
        lake.write_partitions(own, layout.dataset(DOCUMENTS, domain), load_id)
    lake.report(spark, layout, [(r.domain, DOCUMENTS, r.load_date, r.n, r.n, None, load_id, adds) for r in counts])


def documents(spark: SparkSession, layout: LakeLayout, dates: Collection[dt.date] | None = None) -> DataFrame:
    """All documents that the lake has judged, with the reason where one was rejected."""
    return lake.read_dataset(spark, layout, DOCUMENTS, dates, DOCUMENTS_SCHEMA)


def quarantined(spark: SparkSession, layout: LakeLayout) -> DataFrame:
    """Rejected documents. One that was recovered since is listed again, without a reason."""
    listed = documents(spark, layout)
    return listed.where("reason is not null").join(listed.where("reason is null").select("doc_id"), "doc_id", "left_anti")


def default_layout(spark: SparkSession, base: str, domain: str = LakeLayout.domain) -> LakeLayout:
    """The lake that all jobs over one input folder share unless they are given another."""
    return LakeLayout(work_root(spark, "feed_lake", base), domain=domain)


def manifest(spark: SparkSession, layout: LakeLayout) -> DataFrame:
    """Rows and documents of every dataset and date in the layout's domain."""
    own = lake.partitions(spark, layout).where((F.col("domain") == layout.domain) & (F.col("dataset_id") != DOCUMENTS))
    return own.drop("domain")


def ingest_bronze(
    spark: SparkSession, base: str, load_date: str = "2026-11-16", layout: LakeLayout | None = None
) -> DataFrame:
    """Lake mode for one day: the responses fetched that day become bronze partitions."""
    return backfill_bronze(spark, base, load_date, load_date, layout)


def backfill_bronze(
    spark: SparkSession, base: str, start: str = "2026-10-01", end: str = "2026-10-07", layout: LakeLayout | None = None
) -> DataFrame:
    """Lake mode over a range of days in one pass; each day replaces only its own partitions."""
    configure(spark)
    lo, hi = _as_date(start), _as_date(end)
    if lo > hi:
        raise ValueError("start must not be after end")
    feed = fetched_between(read_feed(spark, base), lo, hi)
    loaded = load_documents(spark, feed, layout or default_layout(spark, base))
    return loaded.select("dataset_id", "load_date", "n_rows", "n_docs")


def resume_load(spark: SparkSession, responses: DataFrame, layout: LakeLayout, load_date: str | dt.date) -> DataFrame:
    """Finish a stopped load of one day: finished datasets are kept, the rest is written again."""
    d = _as_date(load_date)
    loaded = load_documents(spark, fetched_between(responses, d, d), layout, resume=True)
    return loaded.select("dataset_id", "load_date", "n_rows", "n_docs")


def newest_index_per_day(accepted: DataFrame) -> DataFrame:
    """The accepted global-index document with the greatest (fetched_at, doc_id) of each day."""
    index_docs = accepted.where(F.col("url") == INDEX_URL)
    chosen = index_docs.groupBy("load_date").agg(
        F.max_by("doc_id", F.struct("fetched_at", "doc_id")).alias("doc_id")
    )
    return index_docs.join(chosen, ["load_date", "doc_id"], "left_semi")


def daily_index_snapshot(spark: SparkSession, base: str, layout: LakeLayout | None = None) -> DataFrame:
    """One clean snapshot per dictionary and fetch day, from that day's newest valid index
    document (not the union of all of the day's documents, so it has a domain of its own)."""
    configure(spark)
    feed = read_feed(spark, base).where(F.col("url") == INDEX_URL)
    loaded = load_documents(spark, feed, layout or default_layout(spark, base, "daily_index"), select=newest_index_per_day)
    # One document per day, so the last document is the chosen one.
    return loaded.select("load_date", "dataset_id", F.col("last_doc_id").alias("doc_id"), "n_rows")


def daily_index_rows(feed: DataFrame, names: Collection[str] | None = None) -> DataFrame:
    """Dictionary rows of each day's newest valid index document, read without writing them to a lake.

    Columns: load_date, dataset_id, row_idx, columns (as declared) and row, which holds a field for each
    of ``names``, by default for all declared columns.
    """
    pages = feed.where(F.col("url") == INDEX_URL)
    index = document_index(pages).withColumn("load_date", F.to_date("fetched_at"))
    chosen = stored(newest_index_per_day(index.where("reason is null")), "daily-index")
    if names is None:
        names = [r[0] for r in winning_blocks(chosen).select(F.explode("columns")).distinct().collect()]
    docs = one_response_per_doc(pages.join(chosen.select("doc_id"), "doc_id", "left_semi"))
    return extract_rows(docs, names, n_bytes=body_bytes(chosen)).select(F.to_date("fetched_at").alias("load_date"), "dataset_id", "row_idx", "columns", "row")


def page_domain(url: Column) -> Column:
    """The domain of each kind of page: metadata for the index, otherwise the endpoint's own name."""
    kind = endpoint(url)
    return F.when(kind == "index", "metadata").otherwise(kind)


def ingest_domains(spark: SparkSession, base: str, layout: LakeLayout | None = None) -> DataFrame:
    """Load the whole feed with each kind of page in a domain of its own, so that equally named datasets
    of different pages stay apart. Returns the path of every partition below the root of the lake."""
    configure(spark)
    layout = layout or LakeLayout(work_root(spark, "domain_lake", base))
    return with_paths(load_documents(spark, read_feed(spark, base), layout, domain=page_domain(F.col("url"))), layout)


def refresh_lake(
    urls: DataFrame, transport: Transport, landing: str, layout: LakeLayout, load_date: str | dt.date, run_id: int
) -> DataFrame:
    """The daily run: request every URL once, land all answers and load them under the day's date.

    Answers are landed in the folder ``landing``, one for each run, before any status is checked. A run
    that was stopped goes on with what is missing there. How each request ended is written below the root
    of the lake (see ``requests``). Failed requests and rejected documents do not stop the run. Each kind
    of page has a domain of its own. Returns the path of every partition written.
    """
    spark = configure(urls.sparkSession)
    landed = fetch_missing(urls, transport, landing, run_id)
    day = F.lit(str(load_date)).cast("date")
    ended = outcomes(landed).select(F.lit(run_id).cast("long").alias("run_id"), day.alias("load_date"), "*")
    ended.write.mode("append").parquet(_requests_path(layout))
    answered = landed.where("status is not null")
    return with_paths(load_documents(spark, answered, layout, domain=page_domain(F.col("url")), load_date=day), layout)


def _requests_path(layout: LakeLayout) -> str:
    return f"{layout.root.rstrip('/')}/_requests/{layout.source}"


def requests(spark: SparkSession, layout: LakeLayout) -> DataFrame:
    """How the requests of all daily runs ended: run_id, load_date, url, outcome, status, n_bytes. A run that
    was repeated is listed again."""
    return spark.read.parquet(_requests_path(layout)).distinct()


def with_paths(loaded: DataFrame, layout: LakeLayout) -> DataFrame:
    path = F.concat_ws(
        "/", F.lit("bronze"), F.lit(layout.source), "domain", "dataset_id", F.concat(F.lit("load_date="), F.col("load_date").cast("string"))
    )
    return loaded.select(path.alias("path"), "domain", "dataset_id", "load_date", "n_rows", "n_docs")


# ---------------------------------------------------------------------------------------------
# Catalog mode
# ---------------------------------------------------------------------------------------------

class CatalogError(ValueError):
    """The responses cannot be exposed as a catalog (malformed body, missing id or name)."""


@dataclass
class Catalog:
    tables: dict[str, DataFrame]
    summary: DataFrame


def build_catalog(spark: SparkSession, responses: DataFrame, register: bool = True) -> Catalog:
    """Expose every dataset of ``responses`` as an all-string table (and a temp view).

    Status is not checked. The run fails when a body is null, empty or malformed, or a direct
    data child lacks an id or a column lacks a name. A repeated id keeps its last block, even an
    empty one, and a zero-row dataset is an empty table with its declared columns.
    """
    configure(spark)
    index = stored(document_index(responses), "index")
    bad = index.where(
        ~F.col("well_formed")
        | F.exists("blocks", lambda b: b["dataset_id"].isNull() | F.exists(b["names"], lambda n: n.isNull()))
    ).select("doc_id").limit(5).collect()
    if bad:
        raise CatalogError("cannot build a catalog; first bad documents: " + ", ".join(r["doc_id"] for r in bad))
    winners = winning_blocks(index, CATALOG)
    columns = unified_columns(winners).groupBy("dataset_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ordinal", "column_name"))), lambda s: s["column_name"]).alias(
            "columns"
        )
    )
    counts = winners.groupBy("dataset_id").agg(F.sum("n_rows").cast("long").alias("n_rows"))
    summary_rows = counts.join(columns, "dataset_id", "left").collect()
    plan = {r["dataset_id"]: list(r["columns"] or []) for r in summary_rows}
    names = list(dict.fromkeys(c for cols in plan.values() for c in cols))
    # Parsed once for all tables; in this order, reading one skips the rows of the others.
    rows = extract_rows(one_response_per_doc(responses), names, CATALOG, require_valid=False, n_bytes=body_bytes(index))
    rows = stored(rows.sortWithinPartitions("dataset_id", "doc_id", "row_idx"), "rows")
    tables = {}
    for dataset_id, cols in sorted(plan.items()):
        part = rows.where(F.col("dataset_id") == dataset_id)
        tables[dataset_id] = part.select(*project_columns(part, cols))
        if register:
            tables[dataset_id].createOrReplaceTempView("`" + dataset_id.replace("`", "``") + "`")
    summary = spark.createDataFrame(
        [(r["dataset_id"], list(r["columns"] or []), r["n_rows"]) for r in summary_rows],
        "dataset_id string, columns array<string>, n_rows bigint",
    )
    return Catalog(tables, summary)


def load_catalog(spark: SparkSession, base: str, run_id: int | None = None) -> DataFrame:
    """Catalog mode for one crawl run (the first run when none is given): registers one temp
    view per dataset and returns the catalog's summary (dataset, columns, rows)."""
    configure(spark)
    feed = read_feed(spark, base)
    if run_id is None:
        run_id = feed.agg(F.min("run_id")).first()[0]
    return build_catalog(spark, feed.where(F.col("run_id") == run_id)).summary


# ---------------------------------------------------------------------------------------------
# Retention
# ---------------------------------------------------------------------------------------------

def store_snapshots(spark: SparkSession, rows: DataFrame, layout: LakeLayout, dataset_id: str) -> None:
    """Take ``rows``, which hold a load_date, into the lake as they are."""
    load_id = lake.new_load_id()
    lake.write_partitions(rows, layout.dataset(dataset_id), load_id)
    counts = rows.groupBy("load_date").agg(F.count(F.lit(1)).alias("n")).collect()
    lake.report(spark, layout, [(layout.domain, dataset_id, r.load_date, r.n, 0, None, load_id, False) for r in counts])


def expire_partitions(spark: SparkSession, layout: LakeLayout, keep: int) -> DataFrame:
    """Keep the newest ``keep`` load dates of every dataset and take the rest out of the lake.

    Readers no longer see an expired date. Its files are left for the owner of the storage to delete
    (see ``retired_folders``). Running it again expires nothing.
    """
    if keep < 1:
        raise ValueError("keep must be at least 1")
    current = lake.current_loads(spark, layout).where((F.col("domain") == layout.domain) & (F.col("dataset_id") != DOCUMENTS))
    dates = current.groupBy("dataset_id").agg(F.array_sort(F.collect_set("load_date")).alias("dates"))
    counted = dates.withColumn("oldest", F.get("dates", F.greatest(F.size("dates") - keep, F.lit(0)))).select(
        F.col("dataset_id").alias("dictionary"),
        F.least(F.size("dates"), F.lit(keep)).cast("long").alias("n_kept"),
        F.greatest(F.size("dates") - keep, F.lit(0)).cast("long").alias("n_removed"),
        F.col("oldest").alias("oldest_kept"), F.array_max("dates").alias("newest_kept"),
    )
    out = stored(counted, "retention")
    old = current.join(out.withColumnRenamed("dictionary", "dataset_id"), "dataset_id").where("load_date < oldest_kept")
    lake.expire(spark, layout, old)
    return out
