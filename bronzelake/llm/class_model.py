"""Score texts with a class-based bigram model: classes follow each other, words come from classes.

Exchange clustering assigns words to CLASSES classes so that the classes of neighbouring words
predict each other best. A text's probability is, word by word, that of the class given the word
before times that of the word within its class.

1. A start is made from the most frequent words, exchanged one by one, and from groups of all others
   by their last letters, which carry language and inflection.
2. Then every word of the corpus is clustered: Spark counts the classes around each word, and each
   word moves to the class that makes its own surroundings most likely. This is repeated with the
   classes that it gave.

Counts and classes of all words stay in Spark. Tasks hold those of the COMMON_WORDS most frequent
words at most; rarer words of a text are looked up by a join. What comes before a word is known to a
task without a join: a rarer word stands there for its group of last letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzelake.llm.words import Words, find_words, in_slices
from bronzelake.operators.durable import stored

CLASSES = 64
FREQUENT = 1023
ENDINGS = 256
ITEMS = FREQUENT + 1 + ENDINGS  # with one item for the end of a text
COMMON_WORDS = 200_000
EXCHANGE_ROUNDS = 8
SUMMED_WORDS = 16_000  # whose surroundings a task adds up before they are shuffled
PASSES = 2  # over the corpus, each moving every word to its best class
_END = FREQUENT  # its item; the hash 0 stands for it among words
_DOCUMENTS = 1024


def _endings(words: Words) -> np.ndarray:
    """A number below ENDINGS made of the last two bytes of each word."""
    last = words.data[words.ends - 1].astype(np.int64) | 32
    before = words.data[np.maximum(words.ends - 2, words.begins)].astype(np.int64) | 32
    return (last * 31 + before * 7) % ENDINGS


def _with_ends(values: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """``values`` of all words with ``end`` put after each text, and where each text begins."""
    return np.insert(values, bounds[1:], end), bounds + np.arange(len(bounds))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _DOCUMENTS):
            yield batch.slice(at, _DOCUMENTS)


def _word_counts(texts: DataFrame) -> DataFrame:
    """(word, ending, n) for each distinct word of ``text``, the end of a text included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = find_words(batch.column("text"))
            found, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
            columns = {"word": found.view(np.int64), "ending": _endings(words)[first], "n": n}
            yield pa.RecordBatch.from_pydict({k: v.astype(np.int64) for k, v in columns.items()})
            yield pa.RecordBatch.from_pydict({"word": np.array([0]), "ending": np.array([-1]), "n": np.array([batch.num_rows])})

    counted = texts.select("text").mapInArrow(count, "word long, ending long, n long")
    return counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")).where("n > 0")


class Vocabulary(NamedTuple):
    """What tasks need to know of the words: hashes and counts of common ones, items of frequent ones."""

    common: np.ndarray
    counts: np.ndarray
    frequent: np.ndarray
    frequent_items: np.ndarray

    def items(self, words: Words) -> np.ndarray:
        found, known = _look_up(self.frequent, words.hashes)
        own = self.frequent_items[found] if len(self.frequent) else np.zeros(len(found), np.int64)
        return np.where(known, own, _END + 1 + _endings(words))


class Contexts(NamedTuple):
    """The class that stands for each word when it comes before or after another."""

    common: np.ndarray
    classes: np.ndarray  # of common words
    endings: np.ndarray  # of all others, by their last letters
    end: int

    def of(self, words: Words) -> np.ndarray:
        found, known = _look_up(self.common, words.hashes)
        own = self.classes[found] if len(self.common) else np.zeros(len(found), np.int64)
        return np.where(known, own, self.endings[_endings(words)])


def _look_up(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each key in the sorted ``table`` and whether it is there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def _vocabulary(counts: DataFrame) -> tuple[Vocabulary, int]:
    """The common words and the count from which on a word is one of them."""
    least, room = 1 << 62, COMMON_WORDS
    # One row per distinct count: about the square root of the corpus size.
    for row in counts.where("word != 0").groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).toLocalIterator():
        room -= row["words"]
        if room < 0:
            break
        least = row["n"]
    table = counts.where((F.col("n") >= least) & (F.col("word") != 0)).select("word", "n").toArrow()
    words, n = table.column("word").to_numpy().view(np.uint64), table.column("n").to_numpy()
    order = np.argsort(words)
    words, n = words[order], n[order]
    top = np.sort(np.lexsort((words, -n))[:FREQUENT])
    return Vocabulary(words, n, words[top], np.arange(len(top))), least


def _neighbours(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each item follows each other one; a text begins after the end of another."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ITEMS * ITEMS, np.int64)
        for batch in _slices(batches):
            words = find_words(batch.column("text"))
            items, _ = _with_ends(shared.value.items(words), words.bounds, _END)
            total += np.bincount(np.insert(items, 0, _END)[:-1] * ITEMS + items, minlength=len(total))
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": pair.astype(np.int32), "n": total[pair]})

    pairs = texts.select("text").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(ITEMS * ITEMS)
    out[pairs.column("pair").to_numpy()] = pairs.column("n").to_numpy()
    return out.reshape(ITEMS, ITEMS)


def _information(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1))


def exchange(follows: np.ndarray, classes: int = CLASSES, rounds: int = EXCHANGE_ROUNDS) -> np.ndarray:
    """A class for each item such that classes of neighbours predict each other best.

    ``follows[a, b]`` counts how often b comes after a. Items move one at a time, the most frequent
    first, to the class that raises the likelihood most, until a round moves none.
    """
    weight = follows.sum(axis=0) + follows.sum(axis=1)
    order = np.argsort(-weight, kind="stable")
    own = np.empty(len(follows), np.int64)
    own[order] = np.arange(len(order)) % classes
    member = np.eye(classes)[own]
    between = member.T @ follows @ member
    for _ in range(rounds):
        moved = 0
        for item in order[weight[order] > 0]:
            old, same = own[item], follows[item, item]
            after = np.bincount(own, follows[item], classes)
            before = np.bincount(own, follows[:, item], classes)
            after[old] -= same
            before[old] -= same
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= same
            rows, columns = between.sum(axis=1) + before, between.sum(axis=0) + after
            gain = (_information(between + after) - _information(between)).sum(axis=1)
            gain += (_information(between + before[:, None]) - _information(between)).sum(axis=0)
            diagonal = np.diag(between)
            gain += _information(diagonal + after + before + same) - _information(diagonal + after)
            gain += _information(diagonal) - _information(diagonal + before)
            gain -= _information(rows + after.sum() + same) - _information(rows)
            gain -= _information(columns + before.sum() + same) - _information(columns)
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            moved += new != old
            own[item] = new
            between[new] += after
            between[:, new] += before
            between[new, new] += same
        if not moved:
            break
    return own


class ClassModel(NamedTuple):
    """Log10 probability of a class after a context, and log10 size of each class."""

    transitions: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, between: np.ndarray, sizes: np.ndarray) -> ClassModel:
        """From how often each class follows each context. The more classes follow a context, the more is
        kept for those that did not (Witten-Bell). A class's size counts its tokens, its distinct words and
        one word that was never seen."""
        share = (between.sum(axis=0) + 1) / (between.sum() + CLASSES)
        kinds = np.maximum((between > 0).sum(axis=1, keepdims=True), 1)
        transitions = (between + kinds * share) / (between.sum(axis=1, keepdims=True) + kinds)
        return cls(np.log10(transitions), np.log10(sizes + 1))


def _started(follows: np.ndarray, vocabulary: Vocabulary) -> tuple[Contexts, ClassModel]:
    """Classes of the frequent words and of the groups of all others."""
    classes = exchange(follows)
    member = np.eye(CLASSES)[classes]
    common = np.full(len(vocabulary.common), -1)
    common[np.searchsorted(vocabulary.common, vocabulary.frequent)] = classes[vocabulary.frequent_items]
    own = common >= 0
    contexts = Contexts(vocabulary.common[own], common[own], classes[_END + 1 :], int(classes[_END]))
    return contexts, ClassModel.of(member.T @ follows @ member, member.T @ follows.sum(axis=0))


def _surroundings(texts: DataFrame, contexts: Contexts, vocabulary: Vocabulary) -> DataFrame:
    """(word, sides, counts): for each word how often each class comes before it, then after it."""
    most = np.argsort(-vocabulary.counts, kind="stable")[:SUMMED_WORDS]
    summed = np.sort(np.append(vocabulary.common[most], np.uint64(0)))
    shared = texts.sparkSession.sparkContext.broadcast((contexts, summed))

    def rows(words: np.ndarray, sides: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": words.view(np.int64), "side": sides.astype(np.int32), "n": n.astype(np.int64)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts, summed = shared.value
        total = np.zeros((len(summed), 2 * CLASSES), np.int64)
        for batch in in_slices(batches, "text"):
            words = find_words(batch.column("text"))
            own, _ = _with_ends(contexts.of(words), words.bounds, contexts.end)
            hashes, _ = _with_ends(words.hashes, words.bounds, 0)
            before, after = np.insert(own, 0, contexts.end)[:-1], np.append(own, contexts.end)[1:]
            found, place = np.unique(hashes, return_inverse=True)
            cells = np.concatenate((place * 2 * CLASSES + before, (place * 2 * CLASSES + CLASSES + after)[hashes != 0]))
            cells, n = np.unique(cells, return_counts=True)
            place, side = np.divmod(cells, 2 * CLASSES)
            at, is_summed = _look_up(summed, found)
            here = is_summed[place]
            total[at[place[here]], side[here]] += n[here]
            yield rows(found[place[~here]], side[~here], n[~here])
        place, side = np.nonzero(total)
        yield rows(summed[place], side, total[place, side])

    counted = texts.select("text").mapInArrow(count, "word long, side int, n long").groupBy("word", "side").agg(F.sum("n").alias("n"))
    # At most two counts for each class.
    return counted.groupBy("word").agg(F.collect_list("side").alias("sides"), F.collect_list("n").alias("counts"))


def _moved(around: DataFrame, model: ClassModel) -> DataFrame:
    """(word, class, before): the class in which each word's surroundings are most likely, and how often
    each class came before it."""

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sides, counts = batch.column("sides"), batch.column("counts")
            row = np.repeat(np.arange(batch.num_rows), np.diff(sides.offsets.to_numpy()))
            table = np.zeros((batch.num_rows, 2 * CLASSES))
            table[row, sides.flatten().to_numpy()] = counts.flatten().to_numpy()
            before, after = table[:, :CLASSES], table[:, CLASSES:]
            likely = before @ model.transitions + after @ model.transitions.T - before.sum(axis=1, keepdims=True) * model.sizes
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), pa.array(likely.argmax(axis=1).astype(np.int32)), pa.array(list(before.astype(np.int64)), pa.list_(pa.int64()))],
                names=["word", "class", "before"],
            )

    return around.mapInArrow(move, "word long, class int, before array<long>")


def _clustered(texts: DataFrame, vocabulary: Vocabulary, least: int) -> tuple[DataFrame, Contexts, ClassModel, np.ndarray]:
    """(word, class, n) of every word, the contexts that the model's transitions are counted from, the
    model, and the classes of the common words."""
    contexts, model = _started(_neighbours(texts, vocabulary), vocabulary)
    common = None
    for _ in range(PASSES):
        if common is not None:
            contexts = contexts._replace(common=vocabulary.common, classes=common, end=end)
        words = stored(_moved(_surroundings(texts, contexts, vocabulary), model), "classes").withColumn(
            "n", F.aggregate("before", F.lit(0).cast("long"), lambda a, b: a + b)
        )
        between, sizes = np.zeros((CLASSES, CLASSES)), np.zeros(CLASSES)
        pairs = words.select("class", F.posexplode("before").alias("context", "times")).groupBy("context", "class")
        for r in pairs.agg(F.sum("times").alias("n"), F.count(F.lit(1)).alias("words")).collect():
            between[r["context"], r["class"]] = r["n"]
            sizes[r["class"]] = r["words"]  # the same for every context
        model = ClassModel.of(between, sizes + between.sum(axis=0))
        table = words.where((F.col("n") >= least) | (F.col("word") == 0)).select("word", "class").toArrow()
        hashes, classes = table.column("word").to_numpy().view(np.uint64), table.column("class").to_numpy().astype(np.int64)
        end = int(classes[hashes == 0][0]) if (hashes == 0).any() else 0
        order = np.argsort(hashes[hashes != 0])
        common = classes[hashes != 0][order]
    return words.select("word", "class", "n"), contexts, model, np.append(common, end)


def scored(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every row of ``docs(doc_id, text)`` with a model of the rows where ``learn`` holds.

    Returns doc_id, learned, n_tokens (words and the end of the text), n_known (those seen in
    training), train_tokens, base_score (log10 probability by word frequency alone, adding one) and
    score (by the class model). Null texts count as empty and consist of their end. With nothing to
    learn from, all words are unknown.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(learn, F.lit(True)).alias("learned"))
    texts = docs.where("learned")
    counts = stored(_word_counts(texts), "word-counts")
    vocabulary, least = _vocabulary(counts)
    words, contexts, model, classes = _clustered(texts, vocabulary, least)
    totals = counts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words"), F.max(F.when(F.col("word") == 0, F.col("n"))).alias("ends")).first()
    n_tokens, n_words, n_ends = totals.n or 0, totals.words, totals.ends or 0
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, contexts, model, classes))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, contexts, model, classes = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in in_slices(batches, "text"):
            words = find_words(batch.column("text"))
            found, common = _look_up(vocabulary.common, words.hashes)
            context, begins = _with_ends(contexts.of(words), words.bounds, contexts.end)
            last = np.insert(context, 0, contexts.end)[:-1]
            known, _ = _with_ends(common, words.bounds, True)
            own, _ = _with_ends(np.where(common, classes[found], 0), words.bounds, classes[-1])
            n, _ = _with_ends(np.where(common, vocabulary.counts[found] if len(vocabulary.counts) else 0, 0), words.bounds, n_ends)
            sums = lambda x: np.add.reduceat(x, begins[:-1]) if len(x) else x
            rare = np.flatnonzero(~known)
            hashes, _ = _with_ends(words.hashes, words.bounds, 0)
            guess, _ = _with_ends(contexts.endings[_endings(words)] if len(words.hashes) else np.zeros(0, np.int64), words.bounds, 0)
            missing = pa.StructArray.from_arrays(
                [pa.array(hashes[rare].view(np.int64)), pa.array(last[rare].astype(np.int32)), pa.array(guess[rare].astype(np.int32))],
                ["word", "context", "guess"],
            )
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row + np.arange(batch.num_rows)), batch.column("doc_id"), batch.column("learned"),
                    pa.array(np.diff(begins)), pa.array(sums((n > 0).astype(np.int64))), pa.array(sums(np.log10(n + 1))),
                    pa.array(sums(np.where(known, model.transitions[last, own] - model.sizes[own], 0.0))),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, begins).astype(np.int32)), missing),
                ],
                names=["row", "doc_id", "learned", "n_tokens", "known", "emitted", "classes", "rare"],
            )
            row += batch.num_rows

    rows = stored(
        docs.mapInArrow(
            score,
            "row long, doc_id long, learned boolean, n_tokens long, known long, emitted double, classes double, "
            "rare array<struct<word: long, context: int, guess: int>>",
        ),
        "scores",
    )
    cells = [(i, j, float(model.transitions[i, j] - model.sizes[j])) for i in range(CLASSES) for j in range(CLASSES)]
    costs = rows.sparkSession.createDataFrame(cells, "context int, class int, moved double")
    rare = rows.select("row", F.inline("rare")).join(words.where(F.col("n") < least), "word", "left")
    rare = rare.withColumn("class", F.coalesce("class", "guess")).join(F.broadcast(costs), ["context", "class"])
    rare = rare.groupBy("row").agg(
        F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_emitted"), F.sum("moved").alias("moved")
    )
    none = F.lit(0.0)
    emitted = F.col("emitted") + F.coalesce("rare_emitted", none)
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", "learned", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (emitted - F.col("n_tokens") * float(np.log10(n_tokens + n_words + 1))).alias("base_score"),
        (emitted + F.col("classes") + F.coalesce("moved", none)).alias("score"),
    )


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Score the ``documents`` table, holding out every seventh document by the checksum of its id."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    rows = scored(docs, ~held_out)
    return rows.select("doc_id", (~F.col("learned")).alias("held_out"), *rows.columns[2:])
