"""Token ids against those of whole texts, and an exact round trip. All texts are made up for the test."""

import os

import pytest
from tokenizers import Tokenizer

from bronzelake.llm import byte_tokens


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_ids_match_another_library_and_decode_to_the_text(spark, folder):
    texts = [
        "Hello world, it's 12 o'clock", "", None, "  two  blanks \n\n and lines\r\n", "<|endoftext|> is text",
        "Привет, 世界 🙂 é", " ", "x" * 500, "don't " * 30_000, "one two　" * 20_000 + "end", "a\n \n b" * 20_000,
    ]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(None, "no id", "extra"), (0, texts[0], "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    other = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    other.encode_special_tokens = True
    found = byte_tokens.decoded(byte_tokens.encoded(docs, f"{folder}/{byte_tokens.RANKS}"), f"{folder}/{byte_tokens.RANKS}").collect()
    want = sorted((str(i), other.encode(t or "", add_special_tokens=False).ids, (t or "").encode()) for i, t, _ in rows)
    assert sorted((str(r.doc_id), r.ids, bytes(r.bytes)) for r in found) == want


def test_white_space_beyond_what_the_pattern_matcher_holds(folder):
    encoding = byte_tokens._encoding(open(f"{folder}/{byte_tokens.RANKS}", "rb").read())
    for n in (byte_tokens._PIECE, 200_000):
        for text in (" " * n + "word", "word" + "\n" * n, "a" + "\t" * n + " b", " \n" * n):
            assert byte_tokens.encode_text(encoding, text) == encoding.encode_ordinary(text)
    longest = "start" + " " * 3_000_000 + "end"
    ids = byte_tokens.encode_text(encoding, longest)
    assert encoding.decode(ids) == longest and ids[-1] == encoding.encode_ordinary(" end")[0]


def test_tables_without_rows(spark, folder):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_tokens.encoded(docs, f"{folder}/{byte_tokens.RANKS}").count() == 0
