"""Link all vectors of equal label whose cosine reaches a threshold, by a subspace pigeonhole join.

Unit vectors are rotated, which spreads their length evenly, and split into BLOCKS blocks of
dimensions. Two vectors with a squared distance within the threshold's budget must stay within a
proportional share of it in at least one block. So each block has a range join of its own: vectors
are laid out in strips along the block's leading dimension, wide enough that partners lie in the
same or the next strip. Pairs within the block's budget are then verified on the original vectors;
a pair that several blocks find is counted by the first.

Equal vectors are joined as one. A strip with many vectors is cut into tiles of bounded size, so no
task depends on the size of a label or a group of copies. Tiles return one row per linked vector,
with its number of links and the smallest vector of its group in the tile, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzelake.operators.components import smallest_reachable
from bronzelake.operators.durable import stored

COSINE = 0.93
BLOCKS = 4
TILE = 2048
_BUDGET = 2 - 2 * COSINE + 1e-9
_PAIRS = 1 << 16
_PLACE = ["label", "dims", "block", "strip", "i", "j"]


def _rotated(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors under a fixed random rotation. Each row's result depends on that row alone."""
    dims = vectors.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))[0]
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    unit = scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))
    return np.einsum("ij,jk->ik", unit, rotation, optimize=False)


def _blocks(dims: int) -> list[tuple[slice, float]]:
    """The dimensions of each block with its share of the squared distance."""
    edges = sorted({dims * i // BLOCKS for i in range(BLOCKS + 1)})
    return [(slice(a, b), _BUDGET * (b - a) / dims) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def _strips(batches):
    """The strips of each vector in each block: its own, and the next if partners may lie there."""
    for batch in batches:
        dims_of = batch.column("dims").to_numpy()
        out = {name: [] for name in ("node", "block", "strip", "home")}
        for dims in np.unique(dims_of):
            own = np.flatnonzero(dims_of == dims)
            rows = batch.take(pa.array(own))
            rotated, nodes = _rotated(_matrix(rows.column("vector"), dims)), rows.column("node").to_numpy()
            for k, (block, budget) in enumerate(_blocks(dims)):
                reach = np.sqrt(budget)
                lead = rotated[:, block.start]
                first, last = np.floor(lead / (2 * reach)), np.floor((lead + reach) / (2 * reach))
                for strip, which in ((first, slice(None)), (last, last > first)):
                    out["node"].append(nodes[which])
                    out["strip"].append(strip[which].astype(np.int32))
                    out["block"].append(np.full(len(nodes[which]), k, np.int32))
                    out["home"].append(np.full(len(nodes[which]), strip is first))
        if out["node"]:
            yield pa.RecordBatch.from_pydict({name: np.concatenate(parts) for name, parts in out.items()})


def _verified(rows: np.ndarray, rotated: np.ndarray, k: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the pairs (a, b) reach the cosine and are found by block k before any other."""
    keep = np.zeros(len(a), bool)
    for at in range(0, len(a), _PAIRS):
        i, j = a[at : at + _PAIRS], b[at : at + _PAIRS]
        squares = (rotated[i] - rotated[j]) ** 2
        within = [squares[:, block].sum(axis=1) <= budget for block, budget in _blocks(rows.shape[1])[: k + 1]]
        own = within[k] & ~np.logical_or.reduce([np.zeros(len(i), bool), *within[:k]])
        i, j = i[own], j[own]
        lengths = np.sqrt((rows[i] ** 2).sum(axis=1)) * np.sqrt((rows[j] ** 2).sum(axis=1))
        keep[at + np.flatnonzero(own)] = (rows[i] * rows[j]).sum(axis=1) / lengths >= COSINE
    return keep


def _join_tile(table: pa.Table) -> pa.Table:
    """Links between the tile's vectors: for each linked one their number and a smaller one it reaches."""
    dims, k = table.column("dims")[0].as_py(), table.column("block")[0].as_py()
    rows = _matrix(table.column("vector"), dims)
    rotated = _rotated(rows)
    nodes, copies = (table.column(c).to_numpy() for c in ("node", "copies"))
    visits, home = (np.flatnonzero(table.column(c).to_numpy()) for c in ("visits", "home"))
    block, budget = _blocks(dims)[k]
    part, lead = rotated[:, block], rotated[:, block.start]
    length = (part**2).sum(axis=1)
    links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for at in range(0, len(home), 256):
        h = home[at : at + 256]
        distance = length[visits][:, None] + length[h] - 2 * part[visits] @ part[h].T
        before = (lead[visits][:, None] < lead[h]) | ((lead[visits][:, None] == lead[h]) & (nodes[visits][:, None] < nodes[h]))
        a, b = np.nonzero((distance <= budget + 1e-9) & before)
        a, b = visits[a], h[b]
        found = _verified(rows, rotated, k, a, b)
        a, b = a[found], b[found]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        open_pairs = root[a] != root[b]
        for x, y in zip(a[open_pairs].tolist(), b[open_pairs].tolist(), strict=True):
            x, y = top(x), top(y)
            if x != y:
                low, high = (x, y) if nodes[x] < nodes[y] else (y, x)
                root[high] = low
    linked = np.flatnonzero(links)
    return pa.table({"node": nodes[linked], "links": links[linked], "reached": nodes[[top(x) for x in linked]]} if len(linked) else _NOTHING)


_NOTHING = {name: pa.array([], pa.int64()) for name in ("node", "links", "reached")}


def _tiles(strips: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each vector once for every tile that it takes part in; a tile pairs visitors i with residents j."""
    place = _PLACE[:4]
    strips = strips.join(nodes.select("node", "label", "dims"), "node")
    parts = lambda n: F.ceil(n / TILE).cast("int")
    sizes = strips.groupBy(*place).agg(
        F.greatest(parts(F.count(F.lit(1))), F.lit(1)).alias("all"),
        F.greatest(parts(F.count(F.when(F.col("home"), 1))), F.lit(1)).alias("residents"),
    )
    own_i, own_j = F.pmod(F.xxhash64("node"), "all").cast("int"), F.pmod(F.xxhash64("node"), "residents").cast("int")
    tile = lambda i, j, visits, home: F.struct(i.alias("i"), j.alias("j"), visits.alias("visits"), home.alias("home"))
    as_visitor = F.transform(
        F.sequence(F.lit(0), F.col("residents") - 1), lambda j: tile(own_i, j, F.lit(True), F.col("home") & (j == own_j))
    )
    as_resident = F.transform(
        F.filter(F.sequence(F.lit(0), F.col("all") - 1), lambda i: F.col("home") & (i != own_i)),
        lambda i: tile(i, own_j, F.lit(False), F.lit(True)),
    )
    placed = strips.join(sizes, place).select("node", *place, F.explode(F.concat(as_visitor, as_resident)).alias("tile"))
    return placed.select("node", *place, "tile.*").join(nodes.select("node", "vector", "copies"), "node")


def linked_vectors(vectors: DataFrame) -> DataFrame:
    """For each row of ``vectors(vec_id, embedding, label)`` its links and its group.

    Returns vec_id, n_links (other vectors of the same label with a cosine of COSINE or more),
    component_id (the smallest vec_id reachable over links, its own included) and kept (vec_id =
    component_id). A null label, a vector that is null, empty or zero and one with null, infinite or
    NaN components link with nothing, and so do vectors of different lengths. Repeated rows link
    with each other like any equal vectors.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & (F.size(value) > 0) & finite & F.exists(value, lambda x: x != 0)
    rows = stored(
        vectors.select(
            F.col("vec_id").cast("long"), F.col("label").cast("long"), value.alias("vector"),
            F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", value)).alias("node"),
        ),
        "vectors",
    )
    nodes = stored(
        rows.where("node is not null").groupBy("node").agg(
            F.first("label").alias("label"), F.first("vector").alias("vector"), F.size(F.first("vector")).alias("dims"),
            F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("smallest"),
        ),
        "vector-nodes",
    )
    strips = stored(nodes.select("node", "vector", "dims").mapInArrow(_strips, "node long, block int, strip int, home boolean"), "strips")
    found = stored(
        _tiles(strips, nodes).groupBy(*_PLACE).applyInArrow(_join_tile, "node long, links long, reached long"), "links"
    )
    reached = smallest_reachable(found, "node", "reached")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = nodes.join(reached, "node", "left").join(links, "node", "left").select(
        "node", "smallest", F.coalesce("component", "node").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    least = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    facts = grouped.join(least, "component").select("node", "n_links", "component_id")
    own = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.join(facts, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), own.alias("component_id"),
        F.col("vec_id").eqNullSafe(own).alias("kept"),
    )


def link_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of the ``embeddings`` table."""
    return linked_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))
