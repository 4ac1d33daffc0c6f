"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are trained in whole numbers by rounds of assigning all parts and averaging them, so results
do not depend on the order of the rows. The nearest entry is found by Orchard's search: every entry
keeps a list of the others by distance. A search walks the list of its best entry so far, jumps to the
list of any better entry, skips entries that it has visited and stops beyond twice the current
distance, since no entry from there on can be nearer.

Tasks return sums per entry only, so what reaches the driver is as large as the codebooks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzelake.operators.durable import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
_VECTORS = 4096  # searched at a time
# Beyond this size, squared distances would not fit a 64-bit integer.
_LARGEST = 1 << 28


class Codebook(NamedTuple):
    """Entries of one part position, with each entry's list of all entries by distance."""

    entries: np.ndarray
    order: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, entries: np.ndarray) -> Codebook:
        between = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        order = np.argsort(between, axis=1, kind="stable")
        return cls(entries, order, np.take_along_axis(between, order, axis=1))


def nearest(book: Codebook, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point and its squared distance; of equally near ones the first."""
    n, k = len(points), len(book.entries)
    best = np.zeros(n, np.int64)
    error = ((points - book.entries[0]) ** 2).sum(axis=1)
    visited = np.zeros((n, k), bool)
    visited[:, 0] = True
    place = np.zeros(n, np.int64)  # in the list of the best entry
    searching = np.arange(n)
    while len(searching):
        at = place[searching]
        own = best[searching]
        # Distances are squared: twice as far is four times as much.
        within = book.distances[own, at] <= 4 * error[searching]
        searching, at, own = searching[within], at[within], own[within]
        entry = book.order[own, at]
        place[searching] += 1
        fresh = ~visited[searching, entry]
        seen, entry = searching[fresh], entry[fresh]
        visited[seen, entry] = True
        distance = ((points[seen] - book.entries[entry]) ** 2).sum(axis=1)
        better = (distance < error[seen]) | ((distance == error[seen]) & (entry < best[seen]))
        jumped = seen[better]
        best[jumped], error[jumped], place[jumped] = entry[better], distance[better], 0
        searching = searching[place[searching] < k]
    return best, error


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, _VECTORS):
            part = batch.slice(at, _VECTORS)
            yield part, part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1)


def _searched(books: list[Codebook], vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry number and squared distance of each vector's parts."""
    found = [nearest(book, part) for book, part in zip(books, np.split(vectors, len(books), axis=1), strict=True)]
    return np.stack([codes for codes, _ in found], axis=1), np.stack([errors for _, errors in found], axis=1)


def whole_numbers(vectors: DataFrame, column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``vectors`` with ``vector``: each component times ``scale``, rounded down.

    Rows whose vector is null or holds null or non-finite components are dropped. Components are
    limited to 2**28 on either side.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    limited = lambda x: F.greatest(F.least(x.cast("double") * scale, F.lit(float(_LARGEST))), F.lit(-float(_LARGEST)))
    whole = F.transform(column, lambda x: F.floor(limited(x)).cast("long"))
    return vectors.where(F.coalesce(finite, F.lit(False)) & (F.size(column) > 0)).withColumn("vector", whole)


def trained(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[Codebook]:
    """A codebook for each of ``parts`` equal parts of ``vectors(vec_id, vector)``.

    They start as the parts of the vectors with the smallest vec_ids. In each round an entry becomes the
    mean of the parts assigned to it, rounded down; an entry without any stays. With fewer vectors than
    entries, codebooks are smaller; without vectors there are none.
    """
    first = vectors.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()
    if not first:
        return []
    width = len(first[0].vector)
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    books = [Codebook.of(e) for e in np.split(np.array([r.vector for r in first], np.int64), parts, axis=1)]
    for _ in range(rounds):
        books = _averaged(vectors, books)
    return books


def _averaged(vectors: DataFrame, books: list[Codebook]) -> list[Codebook]:
    """The codebooks after one round of assigning and averaging."""
    k, width = books[0].entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(books), k, width + 1), np.int64)  # the last column counts parts
        for _, matrix in _matrices(batches):
            codes, _ = _searched(books, matrix)
            for part, points in enumerate(np.split(matrix, len(books), axis=1)):
                np.add.at(total[part], codes[:, part], np.insert(points, width, 1, axis=1))
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": cell, "total": total.reshape(-1)[cell]})

    cells = vectors.select("vector").mapInArrow(sums, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))
    total = np.zeros((len(books), k, width + 1), np.int64)
    for row in cells.collect():
        total.reshape(-1)[row.cell] = row.total
    used = total[:, :, width:] > 0
    means = total[:, :, :width] // np.maximum(total[:, :, width:], 1)
    return [Codebook.of(np.where(u, mean, book.entries)) for u, mean, book in zip(used, means, books, strict=True)]


def coded(vectors: DataFrame, books: list[Codebook]) -> DataFrame:
    """(vec_id, label, code, error) of ``vectors(vec_id, label, vector)``: a byte for each part, and the
    squared distance to the vector that the code stands for."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _matrices(batches):
            codes, errors = _searched(books, matrix)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"), batch.column("label"),
                    pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary()), pa.array(errors.sum(axis=1)),
                ],
                names=["vec_id", "label", "code", "error"],
            )

    return vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "vector").mapInArrow(
        search, "vec_id long, label string, code binary, error long"
    )


def restored(code: bytes, books: list[Codebook], scale: int = SCALE) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book.entries[entry] for book, entry in zip(books, code, strict=True)]) / scale


def checksum(books: list[Codebook]) -> str:
    """SHA-256 of all entries' components in order, as decimals joined by commas."""
    numbers = (str(x) for book in books for x in book.entries.reshape(-1).tolist())
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def compress_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Code and error of every vector in the ``embeddings`` table, with the error of its whole label."""
    vectors = stored(whole_numbers(spark.read.parquet(f"{base}/embeddings.parquet")).select("vec_id", "label", "vector"), "vectors")
    books = trained(vectors)
    codes = stored(coded(vectors, books), "codes")
    per_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(per_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(checksum(books)).alias("codebooks_sha256")
    )
