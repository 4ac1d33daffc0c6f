"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

Each document's set of five-word shingles is reduced to two small collections of half-keys, each
made of a few minhashes. A table key combines one half-key of the first collection with one of the
second, so ``HALVES``² tables need only 2 * ``HALVES`` half-keys: the number of minhashes grows
with the square root of the number of tables. At a similarity of 0.75 a pair meets in some table
with probability 0.99, at 0.8 with 0.998, and from 0.85 on practically always.

Documents that meet are confirmed on their full sets before they are linked:

1. Documents with equal sets become one node, so a group of exact copies costs one row.
2. Half-keys that occur once are dropped before any table key is made; most documents end here.
3. Every node is compared with the most popular node it meets in any table.
4. Where a table bucket still holds nodes of different components, those outside its largest one
   are compared with everything in the bucket, in blocks of bounded size. A large group of near
   copies is mostly one component by then, and no pair that meets in a table is left out.

A node is a 64-bit digest of the whole set. Texts travel only for nodes that meet another one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzelake.llm.words import in_slices, mix, shingle_sets
from bronzelake.operators.components import smallest_reachable
from bronzelake.operators.durable import stored

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
HALVES = 10
MINHASHES_PER_HALF = 3
BLOCK = 128

_SIGNATURE = "doc_id long, row_key long, n_shingles long, node long, halves array<long>"


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle count, set digest and half-keys of each text."""
    n_hashes = 2 * HALVES * MINHASHES_PER_HALF
    seeds = np.arange(1, n_hashes + 1, dtype=np.uint64)
    factors, shifts = mix(seeds) | np.uint64(1), mix(seeds + np.uint64(7919))
    weights = mix(np.arange(1, MINHASHES_PER_HALF + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in in_slices(batches, "text"):
        sizes, nodes, halves = [], [], []
        for shingles in shingle_sets(batch.column("text"), SHINGLE_WORDS):
            sizes.append(len(shingles))
            if not len(shingles):
                nodes.append(None)
                halves.append(None)
                continue
            digest = mix(shingles ^ np.uint64(0x5BD1E9955BD1E995)).sum(dtype=np.uint64) + np.uint64(len(shingles))
            nodes.append(int(mix(np.array([digest])).view(np.int64)[0]))
            least = np.full(n_hashes, np.iinfo(np.uint64).max, np.uint64)
            for at in range(0, len(shingles), 4096):
                part = shingles[at : at + 4096]
                np.minimum(least, (part[:, None] * factors + shifts).min(axis=0), out=least)
            keys = (mix(least).reshape(-1, MINHASHES_PER_HALF) * weights).sum(axis=1, dtype=np.uint64)
            halves.append(mix(keys).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("row_key"),
                pa.array(sizes, pa.int64()),
                pa.array(nodes, pa.int64()),
                pa.array(halves, pa.list_(pa.int64())),
            ],
            names=["doc_id", "row_key", "n_shingles", "node", "halves"],
        )


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets reach the similarity."""
    for batch in in_slices(batches, "text_a", "text_b"):
        left = shingle_sets(batch.column("text_a"), SHINGLE_WORDS)
        right = shingle_sets(batch.column("text_b"), SHINGLE_WORDS)
        keep = []
        for a, b in zip(left, right, strict=True):
            common = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * common >= SIMILARITY_PERCENT * (len(a) + len(b) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``pairs(a, b)`` whose documents are similar."""
    side = {s: texts.select(F.col("node").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab"}
    return pairs.join(side["a"], "a").join(side["b"], "b").select("a", "b", "text_a", "text_b").mapInArrow(
        _similar, "a long, b long"
    )


def _meetings(nodes: DataFrame) -> DataFrame:
    """(node, key, first) for each table key that several nodes have.

    ``first`` is the node of the bucket that meets most others, as (popularity, node). In a group of
    copies that is one with few changes of its own, which most of the others resemble.
    """
    halves = nodes.select("node", F.posexplode("halves").alias("place", "half"))
    repeated = halves.groupBy("place", "half").agg(F.count(F.lit(1)).alias("met")).where("met > 1")
    halves = stored(halves.join(repeated, ["place", "half"]), "half-keys")
    popular = halves.groupBy("node").agg(F.sum("met").alias("met"))
    one = halves.where(F.col("place") < HALVES).drop("met").join(popular, "node")
    other = halves.where(F.col("place") >= HALVES).select(
        "node", F.col("place").alias("place_2"), F.col("half").alias("half_2")
    )
    keys = one.join(other, "node").select(
        "node", "met", F.xxhash64("place", "half", "place_2", "half_2").alias("key")
    )
    buckets = keys.groupBy("key").agg(
        F.max(F.struct("met", "node")).alias("first"), F.count(F.lit(1)).alias("members")
    ).where("members > 1").drop("members")
    return keys.drop("met").join(buckets, "key")


def _parts(n: Column) -> Column:
    return F.ceil(n / BLOCK).cast("int")


def _across_components(members: DataFrame, nearest: DataFrame) -> DataFrame:
    """(visitor, block, part) and (resident, block, part, component): what is left to compare.

    Nodes with the same most popular neighbour form blocks of about BLOCK nodes. Where a table bucket
    holds several components, each node outside its largest one visits all blocks found in that
    bucket. A bucket that one component fills causes no visit, and one with few outsiders few.
    """
    sizes = nearest.groupBy("b").agg(_parts(F.count(F.lit(1))).alias("n"))
    block = F.xxhash64("b", F.pmod(F.xxhash64("a"), "n")).alias("block")
    blocks = stored(nearest.join(sizes, "b").select(F.col("a").alias("node"), block), "blocks")
    parts = members.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    main = parts.groupBy("key").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("parts")
    ).where("parts > 1").drop("parts")
    mixed = stored(members.join(main, "key").join(blocks, "node"), "mixed")
    outside = mixed.where("component != main").select("key", F.col("node").alias("visitor"))
    visits = outside.join(mixed.select("key", "block").distinct(), "key").select("visitor", "block").distinct()
    visits = stored(visits, "visits")
    visited = visits.groupBy("block").agg(_parts(F.count(F.lit(1))).alias("n"))
    part = F.pmod(F.xxhash64("visitor"), "n").cast("int").alias("part")
    component = members.select("node", "component").distinct()
    residents = blocks.join(visited, "block").join(component, "node").select(
        "node", "block", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("part"), "component"
    )
    visitors = visits.join(visited, "block").select(
        F.col("visitor").alias("node"), "block", part, F.lit(None).cast("long").alias("component")
    )
    return residents.unionByName(visitors)


def _compare_block(table: pa.Table) -> pa.Table:
    """Links of visitors (without a component) to residents, one for each component they reach."""
    nodes, components = table.column("node").to_pylist(), table.column("component").to_pylist()
    sets = list(shingle_sets(table.column("text").combine_chunks(), SHINGLE_WORDS))
    residents = [k for k, c in enumerate(components) if c is not None]
    sizes = np.array([len(sets[k]) for k in residents])
    shingles = np.concatenate([sets[k] for k in residents] or [np.zeros(0, np.uint64)])
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], np.repeat(np.arange(len(residents)), sizes)[order]
    links = []
    for k, own in enumerate(sets):
        if components[k] is None and len(residents):
            low, high = np.searchsorted(shingles, own), np.searchsorted(shingles, own, side="right")
            hits = np.repeat(low - np.concatenate(([0], np.cumsum(high - low)[:-1])), high - low) + np.arange((high - low).sum())
            common = np.bincount(owner[hits], minlength=len(residents))
            similar = np.flatnonzero(100 * common >= SIMILARITY_PERCENT * (len(own) + sizes - common))
            reached = {components[residents[r]]: nodes[residents[r]] for r in similar.tolist()}
            links += [(nodes[k], other) for other in reached.values() if other != nodes[k]]
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

    ``docs`` needs doc_id and text; other columns are ignored. Returns, per input row, doc_id,
    n_shingles, component_id (the smallest doc_id reachable over links, its own included), kept
    (doc_id = component_id), row_key (a hash of doc_id and text) and group (a key of the component,
    null for documents without words).

    Null texts and texts without words have no shingles, link with nothing and are kept. Rows with
    a null doc_id take part; their component_id is the smallest id linked with them, or null.
    Repeated rows are each returned.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn(
        "row_key", F.xxhash64("doc_id", "text")
    )
    signed = stored(docs.mapInArrow(_sign, _SIGNATURE), "signatures")
    nodes = stored(
        signed.where("node is not null").groupBy("node").agg(
            F.min("doc_id").alias("smallest"), F.min("row_key").alias("row_key"), F.first("halves").alias("halves")
        ),
        "nodes",
    )
    members = stored(_meetings(nodes), "meetings")
    meeting = stored(nodes.join(members.select("node").distinct(), "node", "left_semi").select("node", "row_key"))
    texts = stored(
        docs.select("row_key", "text").join(meeting.hint("merge"), "row_key").groupBy("node").agg(F.first("text").alias("text")),
        "texts",
    )

    nearest = members.groupBy(F.col("node").alias("a")).agg(F.max("first").alias("b"))
    nearest = stored(nearest.select("a", F.col("b.node").alias("b")), "nearest")
    reached = smallest_reachable(_confirmed(nearest.where("a != b"), texts), "a", "b")
    component = F.coalesce("component", "node").alias("component")
    across = _across_components(members.join(reached, "node", "left").select("node", "key", component), nearest)
    links = across.join(texts, "node").groupBy("block", "part").applyInArrow(_compare_block, "a long, b long").unionByName(
        reached.select(F.col("node").alias("a"), F.col("component").alias("b"))
    )
    reached = smallest_reachable(links, "a", "b")

    grouped = nodes.join(reached, "node", "left").select("node", "smallest", component)
    smallest = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    ids = grouped.join(smallest, "component").select("node", "component_id", F.col("component").alias("group"))
    return signed.join(ids, "node", "left").select(
        "doc_id",
        "n_shingles",
        (own := F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))).alias("component_id"),
        F.col("doc_id").eqNullSafe(own).alias("kept"),
        "row_key",
        "group",
    )


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table in folder ``base``."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each near-duplicate group, with its columns as they are.

    The one with the smallest doc_id stays. Documents without words stay too. Fully repeated rows
    count as one document.
    """
    found = near_duplicates(docs)
    best = found.where("group is not null").groupBy("group").agg(
        F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("row_key")
    )
    keep = stored(best.select("row_key").unionByName(found.where("group is null").select("row_key")).distinct())
    keyed = docs.withColumn("_row_key", F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    return keyed.join(keep.withColumnRenamed("row_key", "_row_key"), "_row_key", "left_semi").dropDuplicates(
        ["_row_key"]
    ).drop("_row_key")
