"""The prefix trie of a set of conversations, with totals over every subtree.

A node stands for a sequence of first turns that some conversation starts with. Its key is made of
hashes of its turns, each salted with its place, so the keys of all prefixes of a conversation are
running combinations that need no task to hold a whole conversation.

Subtree totals come from time-forward processing. Nodes are sorted by reverse level order, deepest
first; each sends its totals to its parent through a priority queue ordered the same way, so that the
parent finds them when its turn comes. This happens within shards first: a shard is the subtree below
a node that few conversations share. What the roots of the shards send is added up by Spark, and the
nodes above them, of which there are few, are processed last. Queues spill to a file of the task.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bronzelake.operators.durable import stored

# A node that more conversations share lies above the shards.
SHARD_CONVERSATIONS = 10_000
WORD = r"[^\x20\x09-\x0D]+"
_KEY = ("depth", "key_a", "key_b")
_RUN = 4096  # turns whose hashes are combined by one task at a time
_QUEUED = 200_000  # messages held in memory
_ROWS = 10_000


class MessageQueue:
    """A priority queue of tuples that moves what exceeds its room to a file, in sorted runs."""

    def __init__(self, room: int = _QUEUED):
        self.room = room
        self.heap: list[tuple] = []
        self.heads: list[tuple] = []  # the next message of each run, and the run's number
        self.runs: list[Iterator[tuple]] = []

    def push(self, message: tuple) -> None:
        heapq.heappush(self.heap, message)
        if len(self.heap) > self.room:
            self._spill()

    def _spill(self) -> None:
        file = tempfile.TemporaryFile()  # has no name and ends with the task
        for message in sorted(self.heap):
            pickle.dump(message, file)
        size, self.heap = len(self.heap), []
        file.seek(0)
        self.runs.append(pickle.load(file) for _ in range(size))
        self._advance(len(self.runs) - 1)

    def _advance(self, run: int) -> None:
        if (message := next(self.runs[run], None)) is not None:
            heapq.heappush(self.heads, (message, run))

    def first(self) -> tuple | None:
        """The smallest message, which stays in the queue."""
        tops = [self.heap[0]] if self.heap else []
        tops += [self.heads[0][0]] if self.heads else []
        return min(tops, default=None)

    def pop(self) -> tuple:
        if self.heads and (not self.heap or self.heads[0][0] < self.heap[0]):
            message, run = heapq.heappop(self.heads)
            self._advance(run)
            return message
        return heapq.heappop(self.heap)


_TOTALS = "conv_id long, depth long, key_a long, key_b long, above_a long, above_b long, n_children long, n_leaves long, saved_tokens long, is_top boolean"


def _pass_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree totals of nodes that come shard by shard in reverse level order.

    Each row holds what the node has received already and its own saved tokens. Nodes with ``is_top``
    send nothing within the shard.
    """
    names = [column.split()[0] for column in _TOTALS.split(", ")]
    queue = MessageQueue()
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            columns = [batch.column(name).slice(at, _ROWS).to_pylist() for name in names]
            for i, (depth, a, b) in enumerate(zip(*columns[1:4], strict=True)):
                children, leaves, saved = columns[6][i], columns[7][i], columns[8][i]
                while (message := queue.first()) is not None and message[:3] == (-depth, a, b):
                    *_, more_leaves, more_saved = queue.pop()
                    children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
                leaves = leaves if children else 1
                columns[6][i], columns[7][i], columns[8][i] = children, leaves, saved
                if not columns[9][i]:
                    queue.push((1 - depth, columns[4][i], columns[5][i], leaves, saved))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.bool_() if name == "is_top" else pa.int64()) for name, c in zip(names, columns, strict=True)], names=names
            )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each node, which come one after another in ascending order."""
    node, digest = None, None
    out: list[tuple] = []
    for batch in batches:
        for *key, conv_id in zip(*[batch.column(c).to_pylist() for c in (*_KEY, "conv_id")], strict=True):
            if key == node:
                digest.update(b",%d" % conv_id)
            else:
                if node:
                    out.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(b"%d" % conv_id)
        if out:
            yield _digest_rows(out)
            out = []
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=[*_KEY, "ends_sha256"])


def _prefixes(turns: DataFrame) -> DataFrame:
    """The node that each turn of each conversation leads to, and the node above it."""
    hashed = turns.select(
        "conv_id", F.col("position").alias("depth"), F.floor(F.col("position") / _RUN).alias("run"),
        F.size(F.regexp_extract_all("text", F.lit(WORD), 0)).cast("long").alias("words"),
        *[F.xxhash64(F.lit(salt), "position", "role", "text").alias(f"hash_{c}") for c, salt in (("a", 1), ("b", 2))],
    )
    inside = Window.partitionBy("conv_id", "run").orderBy("depth")
    earlier = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = hashed.groupBy("conv_id", "run").agg(*[F.bit_xor(f"hash_{c}").alias(f"run_{c}") for c in "ab"])
    runs = runs.select("conv_id", "run", *[F.coalesce(F.bit_xor(f"run_{c}").over(earlier), F.lit(0)).alias(f"before_{c}") for c in "ab"])
    keyed = hashed.withColumns({f"key_{c}": F.bit_xor(f"hash_{c}").over(inside) for c in "ab"}).join(runs, ["conv_id", "run"])
    keys = {f"key_{c}": F.col(f"key_{c}").bitwiseXOR(F.col(f"before_{c}")) for c in "ab"}
    return keyed.withColumns(keys).select(
        "conv_id", *_KEY, *[F.col(f"key_{c}").bitwiseXOR(F.col(f"hash_{c}")).alias(f"above_{c}") for c in "ab"], "words"
    )


def _sharded(prefixes: DataFrame, nodes: DataFrame, limit: int) -> DataFrame:
    """``nodes`` with ``shard`` and ``top``: the topmost node above each one that at most ``limit``
    conversations share, and its depth; null for nodes that more share, and for the root."""
    shared = nodes.where((F.col("n_convs") > limit) | (F.col("depth") == 0)).select(*_KEY, F.lit(True).alias("above"))
    tops = prefixes.join(shared, [*_KEY], "left").where("above is null").groupBy("conv_id").agg(
        F.min(F.struct("depth", "key_a")).alias("first")
    )
    return nodes.join(tops, "conv_id", "left").withColumn(
        "inside", F.coalesce(F.col("depth") >= F.col("first.depth"), F.lit(False))
    ).select(nodes["*"], F.when(F.col("inside"), F.col("first.key_a")).alias("shard"), F.when(F.col("inside"), F.col("first.depth")).alias("top"))


def _in_reverse_level_order(nodes: DataFrame, *shard: str) -> DataFrame:
    columns = [column.split()[0] for column in _TOTALS.split(", ")]
    return nodes.sortWithinPartitions(*shard, F.desc("depth"), "key_a", "key_b").select(*columns).mapInArrow(_pass_totals, _TOTALS)


def prefix_trie(turns: DataFrame, shard_conversations: int = SHARD_CONVERSATIONS) -> DataFrame:
    """All nodes of the trie of ``turns(conv_id, position, role, text)``, positions from 1 without gaps.

    A row without position stands for a conversation without turns. Null roles and texts count as
    empty. Returns per node conv_id (the smallest conversation that starts with it) and depth, which
    together name the node; parent_conv_id (null for the root), n_convs, n_children, n_leaves and
    saved_tokens (both over the subtree; each node saves the words of its last turn for every further
    conversation that shares it) and ends_sha256 (SHA-256 of the ids of conversations that end there).
    Without rows there are no nodes.
    """
    turns = turns.select(
        F.col("conv_id").cast("long"), F.col("position").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    prefixes = stored(_prefixes(turns.where("position is not null")), "prefixes")
    nothing = [F.lit(0).cast("long").alias(c) for c in _KEY]
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*_KEY)).alias("end")).select("conv_id", "end.*")
    ends = stored(last.unionByName(turns.where("position is null").select("conv_id", *nothing).distinct()), "ends")
    root = ends.groupBy().agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    nodes = prefixes.groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *[F.first(c).alias(c) for c in ("above_a", "above_b", "words")],
    ).unionByName(root.select("conv_id", "n_convs", *nothing), allowMissingColumns=True)
    nodes = nodes.withColumn("saved_tokens", (F.col("n_convs") - 1) * F.coalesce("words", F.lit(0)))
    nodes = stored(_sharded(prefixes, stored(nodes, "nodes"), shard_conversations), "sharded-nodes")

    started = {"n_children": F.lit(0).cast("long"), "n_leaves": F.lit(0).cast("long")}
    lower = nodes.where("shard is not null").withColumns(started | {"is_top": F.col("depth") == F.col("top")})
    lower = stored(_in_reverse_level_order(lower.repartition("shard", "top"), "top", "shard"), "lower-totals")
    sent = lower.where("is_top").groupBy((F.col("depth") - 1).alias("depth"), F.col("above_a").alias("key_a"), F.col("above_b").alias("key_b")).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("received")
    )
    upper = nodes.where("shard is null").join(sent, [*_KEY], "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "n_leaves": F.coalesce("n_leaves", F.lit(0)),
        "saved_tokens": F.col("saved_tokens") + F.coalesce("received", F.lit(0)), "is_top": F.col("depth") == 0,
    })
    totals = lower.unionByName(_in_reverse_level_order(upper.coalesce(1)))

    digests = ends.repartition(*_KEY).sortWithinPartitions(*_KEY, "conv_id").mapInArrow(
        _digests, "depth long, key_a long, key_b long, ends_sha256 string"
    )
    above = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("key_a").alias("above_a"), F.col("key_b").alias("above_b"), F.col("conv_id").alias("parent_conv_id")
    )
    rows = totals.join(nodes.select(*_KEY, "n_convs"), [*_KEY]).join(digests, [*_KEY], "left")
    return rows.join(above, ["depth", "above_a", "above_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
