"""Mix sources to target weights by repeating or thinning their documents.

Tokens are summed per source, the wanted total is shared out by weight, and each source's target
over its size is its repetition rate. A document is then emitted floor(rate) times, plus once more
with a probability of the remaining fraction. The draws depend only on a seed and the documents,
so reruns and retried tasks agree.

Independent draws would let a few long documents carry a small source far from its target. The
documents of a source are therefore ranked by size and, among similar sizes, by a hash; the extra
copies go to ranks at even distances from a random start. Every document keeps its probability, but
short and long ones are drawn in proportion. Only sizes and hashes are ranked, in cells of bounded
share; texts stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bronzelake.operators.durable import stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
SEED = 20_240_601
# Similar sizes: within a quarter of a doubling. Each such class is ranked in slices of the hash.
_CLASSES_PER_DOUBLING = 4
_SLICES = 32
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)).cast("long"), F.lit(0))


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS
) -> DataFrame:
    """(source, source_size, target) from rows of ``sizes(source, size)``.

    Sources in code point order, null last, take the weights in turn. The total wanted is ``share``
    of all sizes. No target exceeds ``most`` times its source's size; what is cut off there goes to
    the others by weight. With sources sorted by the level at which they reach their limit, the
    final level is the highest of those found when the first 0, 1, 2, ... sources are held at it.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    sources = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    sources = sources.withColumn("limit", most * F.col("source_size").cast("double"))
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    held = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    free_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    wanted = share * F.sum("source_size").over(everything)
    levels = sources.withColumn("level", (wanted - held) / free_weight)
    target = F.least(F.col("limit"), F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_size", target.alias("target"))


def _uniform(*columns: Column | str) -> Column:
    """A number from 0 up to 1 that a hash of the columns gives."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def _last_draws(facts: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """(source, cell, last): in each cell the greatest draw that earns an extra copy; no row if none does.

    ``facts(source, cell, draw)`` has a row per document, and cells follow each other by size.
    """
    earlier = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = facts.groupBy("source", "cell").agg(F.count(F.lit(1)).alias("n"))
    cells = cells.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    cells = cells.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    part, start = F.col("rate") - F.floor("rate"), _uniform(F.lit(seed), F.col("source"))
    taken = F.floor(part * (F.col("before") + F.col("n")) + start) - F.floor(part * F.col("before") + start)
    cells = cells.select(F.col("source").alias("_source"), F.col("cell").alias("_cell"), taken.alias("taken")).where("taken > 0")
    ranked = facts.withColumn("rank", F.row_number().over(Window.partitionBy("source", "cell").orderBy("draw")))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("cell") == F.col("_cell")) & (F.col("rank") == F.col("taken"))
    return ranked.join(cells, same).select("source", "cell", F.col("draw").alias("last"))


def with_copies(docs: DataFrame, seed: int = SEED, **shares: object) -> DataFrame:
    """``docs`` with columns size, source_size, target and copies (how often the mix takes the row).

    ``docs`` needs doc_id, text and source and none of the new columns. Null and empty texts have
    size 0. Documents without a source form a source of their own. Repeated rows share one draw.
    """
    docs = docs.withColumn("size", word_count("text")).withColumn("_draw", _uniform(F.lit(seed), "doc_id", "text"))
    size_class = F.floor(F.log2(F.col("size") + 1) * _CLASSES_PER_DOUBLING)
    docs = docs.withColumn("_cell", size_class * _SLICES + F.floor(F.col("_draw") * _SLICES))
    facts = stored(docs.select("source", "size", F.col("_cell").alias("cell"), F.col("_draw").alias("draw")), "sizes")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(source_targets(facts, **shares).withColumn("rate", rate), "targets")
    last = stored(_last_draws(facts.drop("size"), targets.select("source", "rate"), seed), "last-draws")

    of_source = F.col("source").eqNullSafe(F.col("_source"))
    joined = docs.join(targets.withColumnRenamed("source", "_source"), of_source).drop("_source")
    last = last.withColumnsRenamed({"source": "_source", "cell": "_of", "last": "_last"})
    joined = joined.join(last, of_source & (F.col("_cell") == F.col("_of")), "left")
    copies = F.floor("rate") + F.when(F.col("_draw") <= F.col("_last"), 1).otherwise(0)
    return joined.withColumn("copies", copies).drop("rate", "_draw", "_cell", "_source", "_of", "_last")


def mixed(docs: DataFrame, **options: object) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``."""
    plain = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("row"))
    taken = with_copies(plain, **options).where("copies > 0")
    return taken.select(F.explode(F.expr("array_repeat(0, int(copies))")), "row").select("row.*")


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """How much of each row of the ``documents`` table the mix takes."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "source")
    return with_copies(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
