"""Encode texts as byte-level BPE tokens with the tiktoken library and a local rank file, and decode them.

Long texts are split beforehand where the split pattern always ends a match: between a character and
the white space after it. White space in runs beyond what the library's pattern matcher can hold is
one match by the pattern and is encoded as such. So the ids are those of the whole text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANKS = "byte_bpe_50k.tiktoken"
# How the vocabulary splits a text before its bytes are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECE = 1 << 16  # characters encoded at a time, until the next safe boundary
_DOCUMENTS = 256  # per batch of results
# The characters that \s stands for in the pattern.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BOUNDARY = re.compile(f"(?<=[^{_BLANK}])(?=[{_BLANK}])")
_LONG_BLANK = re.compile(f"[{_BLANK}]{{{_PIECE},}}")


@lru_cache(maxsize=1)
def _encoding(rank_file: bytes) -> tiktoken.Encoding:
    """One encoding for all tasks that a Python worker runs."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _pieces(text: str) -> Iterator[str]:
    at = 0
    while at < len(text):
        boundary = _BOUNDARY.search(text, at + _PIECE)
        end = boundary.start() if boundary else len(text)
        yield text[at:end]
        at = end


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text of any length."""
    if len(text) <= _PIECE:
        return encoding.encode_ordinary(text)
    ids, at = [], 0
    for run in _LONG_BLANK.finditer(text):
        # The last blank before other characters belongs to what follows.
        end = run.end() if run.end() == len(text) else run.end() - 1
        for piece in _pieces(text[at : run.start()]):
            ids += encoding.encode_ordinary(piece)
        ids += encoding._core_bpe.encode_single_piece(text[run.start() : end].encode())
        at = end
    for piece in _pieces(text[at:]):
        ids += encoding.encode_ordinary(piece)
    return ids


def encoded(docs: DataFrame, rank_file: str | Path) -> DataFrame:
    """(doc_id, ids): the token ids of every text, special tokens' names being ordinary text.

    Null texts count as empty and have no ids. Repeated rows are each returned; other columns than
    doc_id and text are ignored.
    """
    ranks = Path(rank_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, _DOCUMENTS):
                part = batch.slice(at, _DOCUMENTS)
                ids = [encode_text(encoding, text.as_py() or "") for text in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"]
                )

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(run, "doc_id long, ids array<int>")


def decoded(tokens: DataFrame, rank_file: str | Path) -> DataFrame:
    """(doc_id, ids, bytes): the bytes that ``ids`` stand for. They need not be valid text, as when a
    character is cut in two. Null ids have no bytes."""
    ranks = Path(rank_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _encoding(ranks).decode_bytes
        for batch in batches:
            texts = [decode(ids.values.to_pylist()) if ids.is_valid else None for ids in batch.column("ids")]
            yield batch.append_column("bytes", pa.array(texts, pa.binary()))

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, bytes binary")


def encode_documents(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and checksums of the ``documents`` table, encoded and decoded again.

    ``tokenizer_dir``, the folder with the rank file, defaults to the environment variable TOKENIZER_DIR.
    """
    rank_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANKS
    rows = decoded(encoded(spark.read.parquet(f"{base}/documents.parquet"), rank_file), rank_file)
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
