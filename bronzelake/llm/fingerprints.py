"""SimHash fingerprints of whole texts, and all pairs of fingerprints within a Hamming radius.

The terms of a text are its pairs of neighbouring words, weighted by how often they occur. Each
term's 64-bit hash votes on every bit, and the sign of the vote is the fingerprint's bit. Votes are
counted four to a number in lanes of 16 bits, over runs of at most 32,767 terms, and added up per
text afterwards, so texts may have any length. One more could overflow the number.

Fingerprints within the radius differ in at most RADIUS bits. With the 64 bits in BLOCKS blocks, at
least BLOCKS - RADIUS of them agree, so a table keyed on every such choice of blocks brings each
pair together at least once.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RADIUS = 3
BLOCKS = 6
_BITS = 64
_LANES = 4
_RUN = (1 << 15) - 1
_SPACE = r"[\x20\x09-\x0D]+"


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def with_fingerprint(docs: DataFrame, text: str, *keys: str, out: str = "fingerprint") -> DataFrame:
    """(keys, out): the fingerprint of ``text`` for each row of ``docs``, which ``keys`` tell apart.

    A text of one word has that word as its term. Null texts and texts without words have the
    fingerprint 0. Equal texts have equal fingerprints.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), _SPACE), lambda w: w != "")
    neighbours = F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("b"))
    terms = docs.select(*keys, words.alias("words")).select(*keys, F.posexplode_outer(neighbours).alias("place", "term"))
    # The last word has no neighbour and counts only where it is the first too.
    terms = terms.where("term.b is not null or place = 0 or place is null").select(
        *keys,
        F.floor(F.col("place") / _RUN).alias("run"),
        F.when(F.col("place").isNotNull(), F.xxhash64("term.a", "term.b")).alias("hash"),
    )
    lane = sum(1 << (16 * i) for i in range(_LANES))
    sums = [
        F.sum(F.shiftrightunsigned("hash", shift).bitwiseAND(F.lit(lane))).alias(f"v{shift}")
        for shift in range(_BITS // _LANES)
    ]
    runs = terms.groupBy(*keys, "run").agg(F.count("hash").alias("n"), *sums)
    votes = {
        shift + 16 * i: F.sum(F.shiftrightunsigned(f"v{shift}", 16 * i).bitwiseAND(F.lit(0xFFFF)))
        for shift in range(_BITS // _LANES)
        for i in range(_LANES)
    }
    counted = runs.groupBy(*keys).agg(F.sum("n").alias("n"), *[v.alias(f"b{bit}") for bit, v in votes.items()])
    bits = [F.when(2 * F.col(f"b{bit}") > F.col("n"), F.lit(_signed(1 << bit))).otherwise(F.lit(0)) for bit in votes]
    return counted.select(*keys, reduce(Column.bitwiseOR, bits).cast("long").alias(out))


def likeness(a: str, b: str) -> Column:
    """Share of equal bits, from 0 to 1."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / float(_BITS)


def _masks() -> list[int]:
    """The bits each table is keyed on: every choice of BLOCKS - RADIUS blocks."""
    edges = [_BITS * i // BLOCKS for i in range(BLOCKS + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges[:-1], edges[1:], strict=True)]
    return [_signed(sum(chosen)) for chosen in combinations(blocks, BLOCKS - RADIUS)]


def near_fingerprints(fingerprints: DataFrame, column: str = "fingerprint") -> DataFrame:
    """(a, b), a < b: all pairs of different fingerprints that differ in at most RADIUS bits.

    A pair that agrees on the keys of several tables is returned by the first of them.
    """
    masks = _masks()
    values = fingerprints.select(F.col(column).alias("value")).where("value is not null").distinct()
    keys = F.array(*[F.col("value").bitwiseAND(F.lit(m)) for m in masks])
    tables = values.select("value", F.posexplode(keys).alias("table", "key"))
    left, right = tables.withColumnRenamed("value", "a"), tables.withColumnRenamed("value", "b")
    difference = F.col("a").bitwiseXOR(F.col("b"))
    first = F.coalesce(*[F.when(difference.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)])
    near = (F.col("a") < F.col("b")) & (F.bit_count(difference) <= RADIUS)
    return left.join(right, ["table", "key"]).where(near & (first == F.col("table"))).select("a", "b")
