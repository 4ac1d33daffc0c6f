"""Pack tokenized documents into fixed-length training sequences: concatenate and cut.

The first pass tokenizes every document where it lies and notes how many tokens precede it in its
partition. The partition totals (one row per partition) give each partition its global offset by a
prefix sum. With global offsets known, cutting the endless token stream into windows is arithmetic
on each row: no document moves, and only the last sequence of the corpus needs padding.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from bronzelake.llm.words import Words, find_words, in_slices
from bronzelake.operators.durable import stored

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
VOCABULARY = "word_bpe_49k.json"
# Words and pieces of words that a worker remembers; a word takes about 50 bytes, a piece about 200.
_REMEMBERED_WORDS = 1_500_000
_REMEMBERED_PIECES = 100_000
# How the vocabulary splits lower-case words of ASCII characters and western European letters.
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
_PLAIN_WORD = re.compile(r"[!-;=-~À-ÖØ-öø-ÿ]+")
_BYTES_PER_ID = 4


class _PieceIds(dict):
    """Token ids of each piece of a word as little-endian bytes, straight from the merge table."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.merge = tokenizer.model.tokenize
        self.spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, piece: str) -> bytes:
        spelled = piece if piece.isascii() else self.spell(piece)[0][0]
        self[piece] = ids = array("I", [token.id for token in self.merge(spelled)]).tobytes()
        return ids


class _WordIds:
    """Tokenizes texts by their distinct words, whose ids are remembered because words repeat.

    The vocabulary drops white space, never joins text across it and ignores case, so a text's ids
    are those of its lower-case words in a row. Plain words are put together from their pieces; all
    others take the tokenizer's full path with its Unicode rules.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.forget()

    def forget(self) -> None:
        self.pieces = _PieceIds(self.tokenizer)
        # Sorted hashes of the words, and where the ids of each lie.
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.ids, self.ends = array("I"), array("q", [0])

    def _learn(self, word: str) -> None:
        if _PLAIN_WORD.fullmatch(word):
            self.ids.frombytes(b"".join(map(self.pieces.__getitem__, _PIECES.findall(word.lower()))))
        else:
            self.ids.extend(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self.ends.append(len(self.ids))

    def _numbers_of(self, words: Words) -> np.ndarray:
        """The number of each word; new ones are learned."""
        hashes, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == hashes[inside]
        new, numbers = np.flatnonzero(~known), np.empty(len(hashes), np.int32)
        numbers[known] = self.numbers[at[known]]
        numbers[new] = len(self.hashes) + np.arange(len(new))
        data = words.data.tobytes()
        for begin, end in zip(words.begins[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True):
            self._learn(data[begin:end].decode())
        self.hashes = np.insert(self.hashes, at[new], hashes[new])
        self.numbers = np.insert(self.numbers, at[new], numbers[new])
        return numbers[inverse]

    def of_texts(self, texts: pa.Array) -> list[bytes]:
        if len(self.hashes) > _REMEMBERED_WORDS:
            self.forget()
        if len(self.pieces) > _REMEMBERED_PIECES:
            self.pieces.clear()
        words = find_words(texts)
        of_word = self._numbers_of(words)
        ends = np.frombuffer(self.ends, np.int64)
        begins, sizes = ends[of_word], ends[of_word + 1] - ends[of_word]
        total = np.concatenate(([0], np.cumsum(sizes)))
        places = np.repeat(begins - total[:-1], sizes) + np.arange(total[-1])
        ids = np.frombuffer(self.ids, np.uint32)[places] if len(places) else np.zeros(0, np.uint32)
        bounds = total[words.bounds]
        return [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


@lru_cache(maxsize=1)
def _word_ids(vocabulary: str) -> _WordIds:
    """One memory of words for all tasks that a Python worker runs."""
    return _WordIds(Tokenizer.from_str(vocabulary))


def tokenize(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """(doc_id, ids, part, before): ids as little-endian 32-bit numbers, the end marker included.

    ``part`` is the task that tokenized the document, ``before`` the tokens it had seen by then. The
    result must be stored before it is used, since ``part`` belongs to one run of the tasks. Null
    texts count as empty and consist of the end marker.
    """
    vocabulary = Path(tokenizer_file).read_text(encoding="utf-8")
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(vocabulary)
        part, seen = TaskContext.get().partitionId(), 0
        for piece in in_slices(batches, "text"):
            ids = [x + end for x in words.of_texts(piece.column("text"))]
            sizes = np.array([len(x) // _BYTES_PER_ID for x in ids], dtype=np.int64)
            before = seen + np.cumsum(sizes) - sizes
            seen += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    pa.array(ids, pa.binary()),
                    pa.array([part] * len(ids), pa.int32()),
                    pa.array(before),
                ],
                names=["doc_id", "ids", "part", "before"],
            )

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(run, "doc_id long, ids binary, part int, before long")


def cut(tokens: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut stored ``tokens`` into windows of ``length`` tokens; one row per document and window.

    Returns doc_id, start (the document's tokens before the piece), length, doc_tokens, sequence_id,
    offset (the piece's place in its sequence) and ids. Every token lies in exactly one piece.
    """
    tokens = tokens.withColumn("doc_tokens", F.octet_length("ids").cast("long") / _BYTES_PER_ID)
    tokens = tokens.withColumn("doc_tokens", F.col("doc_tokens").cast("long"))
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base")), "offsets")
    placed = tokens.join(bases, "part").withColumn("at", F.col("base") + F.col("before"))
    last = F.floor((F.col("at") + F.col("doc_tokens") - 1) / length)
    pieces = placed.withColumn("sequence_id", F.explode(F.sequence(F.floor(F.col("at") / length), last)))
    begin = F.greatest(F.col("sequence_id") * length - F.col("at"), F.lit(0))
    end = F.least((F.col("sequence_id") + 1) * length - F.col("at"), F.col("doc_tokens"))
    return pieces.withColumn("start", begin).withColumn("length", end - F.col("start")).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        (F.col("at") + F.col("start") - F.col("sequence_id") * length).alias("offset"),
        F.substring(
            "ids", (F.col("start") * _BYTES_PER_ID + 1).cast("int"), (F.col("length") * _BYTES_PER_ID).cast("int")
        ).alias("ids"),
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids): the pieces of each sequence joined in order, ready for training."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(F.col("parts"), F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", joined.alias("ids"))


def _vocabulary_file(tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY


def packed(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of ``docs`` packed into sequences; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    return cut(stored(tokenize(docs, _vocabulary_file(tokenizer_dir)), "tokens"))


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each document of the ``documents`` table lies in the packed sequences, with checksums."""
    pieces = packed(spark.read.parquet(f"{base}/documents.parquet"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
