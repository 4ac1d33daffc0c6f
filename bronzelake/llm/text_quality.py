"""Judge text quality by how well an n-gram model of trusted text predicts a document.

The model is an interpolated modified Kneser-Ney model over the bytes of UTF-8, so it tells apart
the characters of every script. N-gram counts are sharded by n-gram; discounts, context totals and
back-off weights come from joins of those shards. The finished model holds the n-grams that occur
in the texts it learned from, and every task can score its documents where they lie. It grows with the
number of different n-grams, which is much slower than the texts do.

Every trusted document teaches a model, and none is scored by a model that has learned from it: there
are two, each taught by one half, and each scores the other half.

A document is accepted if its perplexity lies between two quantiles of the trusted documents in its
own language: garbled text lies above them, endless repetition below. A few foul words hardly move
the mean of a long text, so its most surprising passage of WINDOW n-grams has a limit as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzelake.operators.durable import stored

ORDER = 6  # two characters of three bytes each, as in Chinese
WINDOW = 4  # n-grams, which span nine bytes: about one word
LOW_QUANTILE = 0.002
HIGH_QUANTILE = 0.995
MARGIN = 1.1  # widens the range on both sides: quantiles of a rare language rest on few documents
# Texts are turned into arrays so many documents, and scored so many bytes, at a time.
_DOCUMENTS = 128
_SLICE = 1 << 20
# The driver works out the probabilities of so many n-grams at a time.
_GRAMS = 1 << 17


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes in a row, a line break before and after each text, and where each text ends."""
    lines = [b"\n%b\n" % (t or b"") for t in texts.cast(pa.large_binary()).to_pylist()]
    return np.frombuffer(b"".join(lines), np.uint8), np.cumsum([len(t) for t in lines], dtype=np.int64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of a few documents, to keep the arrays made from their texts small."""
    for batch in batches:
        for at in range(0, batch.num_rows, _DOCUMENTS):
            yield batch.slice(at, _DOCUMENTS)


def _grams(data: np.ndarray) -> Iterator[np.ndarray]:
    """The number of the n-gram that begins at each byte but the last ORDER - 1, in pieces."""
    for at in range(0, len(data) - ORDER + 1, _SLICE):
        part = data[at : at + _SLICE + ORDER - 1]
        grams = np.zeros(len(part) - ORDER + 1, np.int64)
        for i in range(ORDER):
            grams = grams << 8 | part[i : i + len(grams)]
        yield grams


def _longest(texts: DataFrame) -> DataFrame:
    """(half, gram, n): how often each of the longest n-grams occurs in the ``text`` of each ``half``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            for half in batch.column("half").unique().to_pylist():
                own = batch.filter(pc.equal(batch.column("half"), half))
                for part in _grams(_bytes(own.column("text"))[0]):
                    grams, n = np.unique(part, return_counts=True)
                    yield pa.RecordBatch.from_pydict(
                        {"half": np.full(len(grams), half, np.int32), "gram": grams, "n": n.astype(np.int64)}
                    )

    found = texts.select("half", "text").mapInArrow(count, "half int, gram long, n long")
    return stored(found.groupBy("half", "gram").agg(F.sum("n").alias("n")), "grams")


def _counts(level: DataFrame) -> DataFrame:
    """(size, gram, n): counts of the longest n-grams; of shorter ones, how many bytes precede them."""
    levels = level.select(F.lit(ORDER).alias("size"), "gram", "n")
    for size in range(ORDER - 1, 0, -1):
        level = level.groupBy((F.col("gram") % 256**size).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
        levels = levels.unionByName(level.select(F.lit(size).alias("size"), "gram", "n"))
    return levels


def _estimates(counts: DataFrame) -> DataFrame:
    """(size, gram, share, rest): the discounted share of each n-gram in its context, and the weight
    that the context, all bytes but the last, leaves to shorter n-grams."""
    with_n = lambda k: F.count(F.when(F.col("n") == k, 1)).cast("double")
    ones = counts.groupBy("size").agg(*[with_n(k).alias(f"n{k}") for k in (1, 2, 3, 4)])
    base = F.try_divide(F.col("n1"), F.col("n1") + 2 * F.col("n2"))
    estimate = lambda k: k - (k + 1) * base * F.try_divide(f"n{k + 1}", f"n{k}")
    discount = lambda k: F.greatest(F.lit(0.05), F.coalesce(estimate(k), F.lit(0.5))).alias(f"d{k}")
    discounts = ones.select("size", *[discount(k) for k in (1, 2, 3)])
    # One row per size of n-grams, so that the many longest ones need not meet in one task.
    cut = counts.join(F.broadcast(discounts), "size").withColumn("context", F.shiftright("gram", 8)).withColumn(
        "cut", F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    ).withColumn("cut", F.least("cut", "n"))
    contexts = cut.groupBy("size", "context").agg(F.sum("n").alias("total"), F.sum("cut").alias("held"))
    return cut.join(contexts, ["size", "context"]).select(
        "size", "gram", ((F.col("n") - F.col("cut")) / F.col("total")).cast("float").alias("share"),
        (F.col("held") / F.col("total")).cast("float").alias("rest"),
    )


def _look_up(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each key in the sorted ``table`` and whether it is there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class Level(NamedTuple):
    """The n-grams of one size with the logarithms of their probabilities, and of what contexts leave."""

    grams: np.ndarray
    logs: np.ndarray
    contexts: np.ndarray
    rests: np.ndarray


def log_probabilities(levels: list[Level], grams: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of each n-gram's last byte given those before it.

    ``levels`` begin with single bytes. An n-gram that never occurred falls back to a shorter one.
    """
    out, left = np.zeros(len(grams)), np.arange(len(grams))
    for size in range(len(levels), 0, -1):
        level, keys = levels[size - 1], grams[left] & (256**size - 1)
        at, known = _look_up(level.grams, keys)
        out[left[known]] += level.logs[at[known]]
        left, keys = left[~known], keys[~known] >> 8
        at, known = _look_up(level.contexts, keys)
        out[left[known]] += level.rests[at[known]]
    out[left] -= np.log(256)
    return out


def trained(texts: DataFrame) -> list[Level]:
    """The model learned from the column ``text``."""
    return _model(_longest(texts.select(F.lit(0).alias("half"), "text")))


def _model(longest: DataFrame) -> list[Level]:
    """The model that follows from the counts of the longest n-grams.

    N-grams are fetched one size at a time and turned into logarithms in pieces, so that the driver needs
    little more memory than the model takes.
    """
    estimates = stored(_estimates(_counts(longest)), "estimates")
    levels: list[Level] = []
    for n in range(1, ORDER + 1):
        levels.append(_level(levels, estimates.where(F.col("size") == n).select("gram", "share", "rest").toArrow()))
    return levels


def _level(shorter: list[Level], rows: pa.Table) -> Level:
    """The n-grams in ``rows(gram, share, rest)``, which are one byte longer than the longest in ``shorter``."""
    order = np.argsort(rows.column("gram").to_numpy())
    grams, share, rest = (rows.column(c).to_numpy()[order] for c in ("gram", "share", "rest"))
    logs = np.empty(len(grams), np.float32)
    for at in range(0, len(grams), _GRAMS):
        part = slice(at, at + _GRAMS)
        logs[part] = np.log(share[part] + rest[part] * np.exp(log_probabilities(shorter, grams[part])))
    first = np.flatnonzero(np.diff(grams >> 8, prepend=-1))
    return Level(grams, logs, grams[first] >> 8, np.log(rest[first]))


def _shared(longest: DataFrame) -> tuple[Broadcast[list[Level]], bool]:
    """The model that follows from ``longest``, held by the executors alone, and whether it knows any n-gram."""
    model = _model(longest)
    return longest.sparkSession.sparkContext.broadcast(model), len(model[0].grams) > 0


def _each_once(model: list[Level], grams: np.ndarray) -> np.ndarray:
    """Like ``log_probabilities``, but looks repeated n-grams up once and all in order, which is faster."""
    different, places = np.unique(grams, return_inverse=True)
    return log_probabilities(model, different).astype(np.float32)[places]


def _peak(logs: np.ndarray) -> float:
    """The highest mean surprise of WINDOW neighbours, or of all if there are fewer."""
    window, peak = min(WINDOW, len(logs)), -np.inf
    for at in range(0, len(logs) - window + 1, _SLICE):
        sums = np.cumsum(np.insert(logs[at : at + _SLICE + window - 1], 0, 0), dtype=np.float64)
        peak = max(peak, (sums[:-window] - sums[window:]).max() / window)
    return peak


def perplexity(models: list[Broadcast[list[Level]]]) -> Callable[[Column, Column], Column]:
    """A function of two columns, a text and which of ``models`` scores it: the perplexity per byte, as
    a struct of ``mean`` for the whole text and ``peak`` for its most surprising passage.

    Null texts count as empty; a text too short for one n-gram has no perplexity (null).
    """

    def score(texts: pa.Array, chosen: pa.Array) -> pa.Array:
        means, peaks = np.full(len(texts), np.nan), np.full(len(texts), np.nan)
        for number, model in enumerate(models):
            own = np.flatnonzero(chosen.to_numpy(zero_copy_only=False) == number)
            for first in range(0, len(own), _DOCUMENTS):
                places = own[first : first + _DOCUMENTS]
                data, ends = _bytes(texts.take(pa.array(places)))
                parts = [_each_once(model.value, grams) for grams in _grams(data)]
                logs = np.concatenate(parts) if parts else np.zeros(0, np.float32)
                for k, begin, end in zip(places, np.insert(ends[:-1], 0, 0), ends - ORDER + 1, strict=True):
                    if end > begin:
                        means[k] = np.exp(-logs[begin:end].mean(dtype=np.float64))
                        peaks[k] = np.exp(_peak(logs[begin:end]))
        columns = [pa.array(values, mask=np.isnan(values)) for values in (means, peaks)]
        return pa.StructArray.from_arrays(columns, ["mean", "peak"])

    return F.arrow_udf(score, "mean double, peak double")


def _half(doc_id: str = "doc_id") -> Column:
    """The half of all documents, 0 or 1, that a document belongs to."""
    return F.pmod(F.xxhash64(doc_id), F.lit(2)).cast("int")


class QualityFilter:
    """A model of trusted text with the perplexities accepted in each language.

    ``labels(doc_id, quality, toxic)`` names the trusted documents of ``docs``: quality 1 and toxic
    0. All of them teach a model and all of them set the limits. A model finds the texts it has learned
    from too plausible, so each document is scored by the model that the other half has taught. A
    language without trusted documents, or no language, takes the limits of all languages. Texts without
    a perplexity are accepted, as is everything if nothing is trusted in one of the halves.
    """

    def __init__(self, docs: DataFrame, labels: DataFrame):
        trusted = labels.where("quality = 1 and toxic = 0 and doc_id is not null").select("doc_id").distinct()
        # Only ids are broadcast; the texts stay where they are.
        longest = _longest(docs.join(F.broadcast(trusted), "doc_id", "left_semi").select(_half().alias("half"), "text"))
        models, taught = zip(*[_shared(longest.where(F.col("half") != half)) for half in (0, 1)], strict=True)
        score = perplexity(list(models))
        self.perplexity = lambda text: score(text, _half())
        self.scores = stored(docs.select("doc_id", "lang", self.perplexity("text").alias("perplexity")), "perplexities")
        means = F.percentile_approx("perplexity.mean", [LOW_QUANTILE, HIGH_QUANTILE], 10_000)
        limits = F.array_append(means, F.percentile_approx("perplexity.peak", HIGH_QUANTILE, 10_000)).alias("limits")
        known = self.scores.join(trusted, "doc_id").where(F.col("perplexity.mean").isNotNull() & F.lit(all(taught)))
        self.shared = known.agg(limits).first()["limits"]
        self.limits = stored(known.where("lang is not null").groupBy("lang").agg(limits), "limits")

    def accepted(self, scores: DataFrame) -> DataFrame:
        """``scores`` with ``accepted``; it needs the columns lang and perplexity."""
        shared = F.lit(None).cast("array<double>") if self.shared is None else F.array(*map(F.lit, self.shared))
        own = self.limits.select(F.col("lang").alias("_lang"), F.col("limits").alias("_limits"))
        low, high, peak = (F.coalesce("_limits", shared)[i] for i in range(3))
        inside = F.col("perplexity.mean").between(low / MARGIN, high * MARGIN) & (F.col("perplexity.peak") <= peak * MARGIN)
        joined = scores.join(own, F.col("lang") == F.col("_lang"), "left")
        return joined.withColumn("accepted", F.coalesce(inside, F.lit(True))).drop("_lang", "_limits")


def without_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The accepted rows of ``docs``, with their columns as they are.

    Texts are scored a second time instead of being shuffled to meet their first score.
    """
    judge = QualityFilter(docs, labels)
    scored = docs.select("lang", F.struct(*docs.columns).alias("row"), judge.perplexity("text").alias("perplexity"))
    return judge.accepted(scored).where("accepted").select("row.*")


def judge_documents(spark: SparkSession, base: str) -> DataFrame:
    """Perplexity and verdict for every row of the ``documents`` table."""
    docs, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    judge = QualityFilter(docs, labels)
    return judge.accepted(judge.scores).select("doc_id", "lang", F.col("perplexity.mean").alias("perplexity"), "accepted")
