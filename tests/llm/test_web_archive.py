"""Archives must be an exact round trip; damaged records are made up for the tests."""

import base64
import gzip
import hashlib
import random
import time

from bronzelake.llm import web_archive as wa


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_pages_survive_the_round_trip(spark, scratch):
    rng = random.Random(6)
    payloads = {i: rng.randbytes(rng.choice([1, 100, 4096, 16_384, 70_000])) for i in range(40)}
    payloads |= {100: b"", 101: None, 102: payloads[3], 103: payloads[3], 104: b"WARC/1.1\r\n\r\n0\r\n\r\n" * 900, 105: b"q" * 3_000_000}
    rows = [(i, None if i % 7 == 0 else f"http://a.invalid/{i}\r\nx: y", p) for i, p in payloads.items()]
    rows += [(None, "u", payloads[5]), (None, "u", b"alone"), (None, "u", b"alone"), (103, "again", payloads[3])]
    wa.write_archives(spark.createDataFrame(rows, "page_id long, url string, payload binary"), f"{scratch}/w")
    got = wa.read_archives(spark, f"{scratch}/w").collect()
    assert len(got) == len(rows) and {r.status for r in got} == {"complete"}
    for r in got:
        if r.page_id is not None:
            assert r.declared_digest == digest(payloads[r.page_id] or b"")
            want = "revisit" if r.page_id in (3, 100, 102) else "response"
            assert r.type == want, r.page_id
            assert r.payload == (None if want == "revisit" else payloads[r.page_id] or b"")
    assert sorted((r.type, r.payload) for r in got if r.page_id is None and r.type == "response") == [("response", b"alone")] * 2


def test_query_over_pages(spark, scratch):
    rows = [(1, "u", "é"), (2, "u", "é"), (3, "u", None), (4, "u", ""), (5, None, "x" * 50_000)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = {r.page_id: tuple(r)[1:5] for r in wa.archive_pages(spark, scratch).collect()}
    accent, empty = digest("é".encode()), digest(b"")
    assert got == {
        1: (2, accent, "revisit", 2), 2: (2, accent, "response", None), 3: (0, empty, "revisit", 4),
        4: (0, empty, "response", None), 5: (50_000, digest(b"x" * 50_000), "response", None),
    }


def record(block, **fields):
    head = "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.0\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_damaged_and_foreign_records(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    seg = lambda k, block, **f: record(block, WARC_Type="continuation", WARC_Segment_Origin_ID="<a>", WARC_Segment_Number=k, **f)
    first = gzip.compress(seg(3, b"ly\r\n0\r\n\r\n", WARC_Segment_Total_Length=len(http) + 27)) + gzip.compress(
        record(http + b"a\r\nin o", WARC_Type="response", WARC_Record_ID="<a>", WARC_Segment_Number=1)
    )
    second = seg(2, b"rder\r\nx\r\n"[:4] + b" a\r\n2\r\n") + b"".join([
        record(http + b"5\r\nabc", WARC_Type="response", WARC_Record_ID="<b>"),
        record(b"x", WARC_Type="response", WARC_Record_ID="<c>", WARC_Segment_Number=1),
        seg(2, b"y").replace(b"<a>", b"<c>"),
        record(b"HTTP/1.1 200 OK\r\n\r\nplain", WARC_Type="response", WARC_Record_ID="<d>", WARC_Payload_Digest="sha1:WRONG"),
        record(b"note", WARC_Type="warcinfo", WARC_Record_ID="<e>"),
    ])
    (tmp_path / "1.warc.gz").write_bytes(first)
    (tmp_path / "2.warc").write_bytes(second)
    (tmp_path / "3.warc").write_bytes(b"")
    got = {r.record_id: r for r in wa.read_archives(spark, str(tmp_path)).collect()}
    assert {k: r.status for k, r in got.items()} == {
        "<a>": "complete", "<b>": "broken framing", "<c>": "missing segment", "<d>": "wrong digest", "<e>": "complete",
    }
    assert got["<a>"].payload == b"in order a" + b"ly"


def test_unreadable_numbers_and_broken_files(spark, tmp_path):
    (tmp_path / "1.warc").write_bytes(b"".join([
        record(b"x", WARC_Type="response", WARC_Record_ID="<a>", WARC_Segment_Number="one"),
        record(b"x", WARC_Type="response", WARC_Record_ID="<b>", WARC_Segment_Number=1, WARC_Segment_Total_Length="many"),
        record(b"\r\n\r\nx", WARC_Type="response", WARC_Record_ID="<c>", Page_ID="seven"),
    ]))
    whole = gzip.compress(record(b"x" * 99, WARC_Type="resource", WARC_Record_ID="<d>"))
    (tmp_path / "2.warc.gz").write_bytes(whole + whole[:-20])
    got = wa.read_archives(spark, str(tmp_path)).collect()
    assert {r.record_id: r.status for r in got if r.record_id[0] == "<"} == {
        "<a>": "missing segment", "<b>": "wrong length", "<c>": "complete", "<d>": "complete",
    }
    assert [r.status for r in got if r.record_id[0] != "<"] == ["missing segment"]


def test_many_members_are_read_in_proportion_to_their_number():
    def seconds(n):
        block = random.Random(n).randbytes(2_000)
        data = gzip.compress(record(block, WARC_Type="resource")) * n
        begin = time.perf_counter()
        assert sum(1 for _ in wa.parse_segments(wa._opened(data))) == n
        return time.perf_counter() - begin

    assert seconds(16_000) < 12 * seconds(4_000)
