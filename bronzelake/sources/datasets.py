"""Datasets of the feed: which blocks each mode keeps, their unified columns, and their rows.

Two passes, because a DataFrame needs its schema before it runs and here the schema is in the
data:

1. ``document_index`` parses every response with a placeholder row struct, which is enough to
   count rows, validate the document and list its blocks and headers. Its rows are small (no
   body, no row values), so deduplicating landed copies here is a cheap shuffle.
2. ``extract_rows`` parses again with one ``_<name>`` field per column declared anywhere in the
   kept blocks. The distinct headers are the only thing collected to the driver. The second pass
   recomputes the kept blocks from its own parse, so it needs no join with the index.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bronzelake.operators.durable import stored
from bronzelake.sources.envelope import (
    ATTRIBUTE,
    catalog_winners,
    lake_winners,
    parse_documents,
    rows_of_block,
    unique_header,
)
from bronzelake.sources.feed import one_per_doc, succeeded

LAKE = "lake"
CATALOG = "catalog"
_INDEX_COLUMNS = ("doc_id", "run_id", "url", "status", "fetched_at", "landed_at", "body")


def document_index(responses: DataFrame) -> DataFrame:
    """One row per doc_id: the response's metadata, a hash and the size of its body, charset, well_formed,
    blocks and reason."""
    cols = [c for c in _INDEX_COLUMNS if c in responses.columns]
    parsed = parse_documents(responses.select(*cols))
    small = parsed.withColumns({"body_hash": F.xxhash64("body"), "n_bytes": F.octet_length("body")}).drop("envelope", "body")
    return one_per_doc(small)


def body_bytes(index: DataFrame) -> int:
    """The size of all bodies in a document index."""
    return index.agg(F.sum("n_bytes")).first()[0] or 0


def _winners(blocks, mode: str):
    return lake_winners(blocks) if mode == LAKE else catalog_winners(blocks)


def winning_blocks(index: DataFrame, mode: str = LAKE, *keep: str) -> DataFrame:
    """The kept block of each (document, dataset id): lake mode keeps the last block with rows,
    catalog mode the last block. Columns: doc_id, fetched_at, block_idx, dataset_id, columns
    (declared names, a repeated name at its first position only), n_rows and those named in ``keep``."""
    return index.select("doc_id", "fetched_at", *keep, F.explode(_winners(F.col("blocks"), mode)).alias("b")).select(
        "doc_id", "fetched_at", *keep, "b.block_idx", "b.dataset_id",
        unique_header(F.col("b.names")).alias("columns"), "b.n_rows",
    )


def unified_columns(winners: DataFrame, *keys: str) -> DataFrame:
    """Column order of each dataset (per ``keys`` group) when its kept blocks are unioned by name.

    A name's first appearance is the smallest (doc_id, position) among the blocks declaring it.
    Output: *keys, dataset_id, ordinal, column_name, n_docs.
    """
    exploded = winners.select(*keys, "dataset_id", "doc_id", F.posexplode("columns").alias("pos", "column_name"))
    first = exploded.groupBy(*keys, "dataset_id", "column_name").agg(
        F.min(F.struct("doc_id", "pos")).alias("_first"), F.count("*").alias("n_docs")
    )
    w = Window.partitionBy(*keys, "dataset_id").orderBy("_first")
    return first.select(
        *keys, "dataset_id", (F.row_number().over(w) - 1).cast("int").alias("ordinal"), "column_name", "n_docs"
    )


def extract_rows(
    responses: DataFrame,
    names: Iterable[str],
    mode: str = LAKE,
    require_valid: bool = True,
    dataset_ids: Iterable[str] | None = None,
    n_bytes: int = 0,
) -> DataFrame:
    """Rows of the kept blocks: doc_id, url, fetched_at, dataset_id, block_idx, row_idx, columns, row.

    ``row`` holds one ``_<name>`` field per name; the caller masks it with ``columns`` so that
    an attribute a block did not declare reads as null. ``responses`` must hold one row per
    doc_id. With ``require_valid`` only documents that pass every lake-mode rule contribute. The rows
    come from more tasks where ``n_bytes``, the size of all bodies, is large.
    """
    names = list(dict.fromkeys(names))
    if require_valid:  # failed requests are neither shuffled nor parsed
        responses = responses.where(succeeded(F.col("status"), F.col("body")))
    parsed = parse_documents(responses.select(*[c for c in _INDEX_COLUMNS if c in responses.columns]), names, n_bytes)
    if require_valid:
        parsed = parsed.where(F.col("reason").isNull())
    kept = _winners(F.col("blocks"), mode)
    if dataset_ids is not None:
        wanted = list(dataset_ids)
        kept = F.filter(kept, lambda b: b["dataset_id"].isin(wanted))
    blocks = parsed.select("doc_id", "url", "fetched_at", "envelope", F.explode(kept).alias("b"))
    rows = blocks.select(
        "doc_id", "url", "fetched_at", F.col("b.dataset_id").alias("dataset_id"), F.col("b.block_idx").alias("block_idx"),
        unique_header(F.col("b.names")).alias("columns"),
        F.posexplode(rows_of_block(F.col("envelope"), F.col("b.block_idx"))).alias("row_idx", "row"),
    )
    return rows.withColumn("row_idx", F.col("row_idx").cast("int"))


def project_columns(rows: DataFrame, columns: list[str]) -> list:
    """Declared columns of a dataset from extracted rows: the attribute when the row's block
    declared the name, null otherwise."""
    return [
        F.when(F.array_contains(F.col("columns"), c), F.col("row").getField(ATTRIBUTE + c)).alias(c) for c in columns
    ]


def one_response_per_doc(responses: DataFrame) -> DataFrame:
    """Responses reduced to the columns parsing needs, one row per doc_id.

    Few responses land more than once. Those are found by their ids alone, and only their bodies are
    shuffled to drop the copies; all others stay where they were read.
    """
    narrow = responses.select(*[c for c in _INDEX_COLUMNS if c in responses.columns])
    repeated = stored(
        narrow.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id"), "landed-again"
    )
    repeated = repeated.hint("shuffle_hash")  # where it is too long to broadcast, the bodies need not be sorted
    once = narrow.join(repeated, narrow["doc_id"].eqNullSafe(repeated["doc_id"]), "left_anti")
    again = narrow.join(repeated, narrow["doc_id"].eqNullSafe(repeated["doc_id"]), "left_semi")
    return once.unionByName(one_per_doc(again))
