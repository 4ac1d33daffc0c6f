"""Dictionary jobs on three days of small snapshots that are made up for these tests."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bronzelake.functions.urls import API_PREFIX
from bronzelake.plans import instruments as I
from bronzelake.plans import quality as Q
from bronzelake.plans import reconcile, silver
from bronzelake.plans import venues as V
from bronzelake.session import work_root

D1, D2, D3 = (dt.date(2026, 1, d) for d in (1, 2, 3))
MIXED = "Tорги"  # a Latin T before Cyrillic letters

MARKET = dict(id="10", trade_engine_id="1", trade_engine_name="stock", trade_engine_title="Stock", market_name="main")
BOARD = dict(id="7", engine_id="1", market_id="10", boardid="A", is_traded="1")
TYPE = dict(trade_engine_id="1", trade_engine_name="stock", trade_engine_title="Stock ")
ROWS = {
    "engine_snapshots": [
        (D1, dict(id="1", name="stock", title="Stock")),
        (D3, dict(id="1", name="stock", title="Stock ")),
        (D3, dict(id="2", name="bond", title="Bond")),
    ],
    "market_snapshots": [
        (D1, MARKET), (D2, MARKET), (D3, MARKET), (D3, dict(id="11", trade_engine_id="9", market_name="side")),
    ],
    "board_snapshots": [
        (D1, BOARD), (D2, BOARD), (D2, BOARD), (D2, BOARD | dict(boardid="B")),
        (D3, BOARD | dict(is_primary="1")), (D3, BOARD | dict(id="007", boardid="B", is_traded="0")),
        (D3, dict(id="8", engine_id="1", market_id="99")), (D3, dict(id="9", engine_id="5", market_id="10")),
    ],
    "duration_snapshots": [(D3, dict(interval="1", duration="60", title=MIXED))],
    "securitygroup_snapshots": [(D3, dict(id="1", name="shares")), (D3, dict(id="2", name="empty"))],
    "securitytype_snapshots": [
        (D3, TYPE | dict(id="100", security_type_name="common", security_group_name="shares")),
        (D3, TYPE | dict(id="101", security_type_name="preferred", security_group_name="shares")),
        (D3, TYPE | dict(id="102", security_type_name="odd", security_group_name="unknown", trade_engine_name="shop")),
    ],
    "securitycollection_snapshots": [
        (D3, dict(id="200", security_group_id="1")), (D3, dict(id="201", security_group_id="1")),
        (D3, dict(id="202", security_group_id="77")),
    ],
}


@pytest.fixture(scope="module")
def base(data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("dictionaries")
    for name, rows in ROWS.items():
        schema = pq.read_schema(f"{data_dir}/odd/{name}.parquet")
        pq.write_table(pa.Table.from_pylist([r | {"load_date": d} for d, r in rows], schema=schema), folder / f"{name}.parquet")
    listed = [("S1", "common", "1"), ("S2", "common", "0"), ("S2", "common", "0"), ("S3", "missing", "1")]
    columns = ("secid", "security_type", "is_traded")
    pq.write_table(pa.Table.from_pylist([dict(zip(columns, r, strict=True)) for r in listed]), folder / "securities.parquet")
    return str(folder)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def same(df, *want):
    assert rows(df) == sorted(want, key=repr)


def test_boards_whose_ids_differ_as_text_stay_apart(spark, base):
    same(
        V.venue_hierarchy(spark, base),
        (7, "A", None, 10, "main", 1, "stock", True),
        (7, "B", None, 10, "main", 1, "stock", False),
    )


def test_orphans_of_every_link(spark, base):
    same(
        Q.find_orphans(spark, base),
        ("market_engine", "11", "9"), ("board_market", "8", "99"), ("board_engine", "9", "5"),
        ("type_group", "102", "unknown"), ("collection_group", "202", "77"),
    )


def test_taxonomy_counts_children_apart(spark, base):
    same(I.security_taxonomy(spark, base), (1, "shares", 2, 2), (2, "empty", 0, 0))


def test_type_coverage_includes_unused_types(spark, base):
    same(
        I.security_type_coverage(spark, base),
        ("common", "shares", 2, 1), ("preferred", "shares", 0, 0), ("odd", "unknown", 0, 0),
    )


def test_gaps_name_the_snapshot_before(spark, base):
    without_first_days = ("durations", "securitygroups", "securitytypes", "securitycollections")
    same(
        Q.snapshot_gaps(spark, base), ("engines", D2, D1), *[(name, d, None) for name in without_first_days for d in (D1, D2)]
    )


def test_row_counts_and_repeated_rows(spark, base):
    counts = {r[:2]: r[2:] for r in rows(Q.bronze_row_counts(spark, base))}
    assert counts["boards", D2] == (3, 2, 1) and counts["boards", D3] == (4, 4, 4) and len(counts) == 12
    (copy,) = Q.duplicate_snapshot_rows(spark, base).collect()
    assert (copy.id, copy.boardid, copy.load_date, copy.n_copies) == ("7", "A", D2, 2)
    same(Q.key_conflicts(spark, base), ("boards", D2, "7", 2))


def test_jumps_in_row_counts(spark, base):
    same(
        Q.snapshot_row_count_anomalies(spark, base),
        ("engines", D3, D1, 2, 1, 1.0), ("markets", D3, D2, 2, 1, 1.0), ("boards", D2, D1, 3, 1, 2.0),
        ("boards", D3, D2, 4, 3, 1 / 3),
    )


def test_copied_engine_names_are_compared_with_the_engine_of_the_day(spark, base):
    same(
        Q.denormalized_mismatches(spark, base),
        ("markets", D3, "10", "title", "Stock", "Stock "), ("securitytypes", D3, "102", "name", "shop", "stock"),
    )


def test_text_audits(spark, base):
    same(Q.homoglyph_titles(spark, base), ("durations", "1", "title", MIXED, [MIXED]))
    same(
        Q.whitespace_audit(spark, base),
        ("engines", "title", 2, 1, "Stock "), ("securitytypes", "trade_engine_title", 3, 3, "Stock "),
    )


def test_types_and_publication_of_columns(spark, base):
    types = {r[:2]: r[2:] for r in rows(Q.infer_column_types(spark, base))}
    assert types["boards", "is_traded"] == ("boolean", 2, 2)
    assert types["boards", "id"] == ("int", 4, 0)
    assert types["boards", "boardid"] == ("string", 2, 2)
    assert types["boards", "board_title"] == ("string", 0, 4)
    drift = {r[:2]: r[2:] for r in rows(Q.schema_drift_report(spark, base))}
    assert drift["boards", "is_primary"] == (D3, D3, 3, 2)
    assert drift["engines", "title"] == (D1, D3, 2, 0)
    assert drift["boards", "board_title"] == (None, None, 3, 3)


def test_typed_copies_of_the_newest_snapshots(spark, base):
    report = {(r.dictionary, r.column): tuple(r)[2:] for r in silver.publish_silver_dictionaries(spark, base).collect()}
    assert report["boards", "id"] == ("int", 4, 0, 0)
    assert report["boards", "boardid"] == ("string", 4, 2, 0)
    assert report["boards", "is_primary"] == ("boolean", 4, 3, 0)
    assert report["durations", "duration"] == ("int", 1, 0, 0)
    typed = spark.read.parquet(f"{work_root(spark, 'publish_silver_dictionaries', base)}/*/boards")
    same(
        typed.select("load_date", "id", "boardid", "is_traded", "is_primary"),
        (D3, 7, "A", True, True), (D3, 7, "B", False, None), (D3, 8, None, None, None), (D3, 9, None, None, None),
    )


def test_values_that_do_not_fit_their_type_are_counted(spark, tmp_path):
    for name in ROWS:
        rows = [dict(id="x7", trade_engine_id="1.0", is_otc="yes"), dict(id="", trade_engine_id=" 1", is_otc="1")]
        rows = [r | {"load_date": D1} for r in rows if name == "market_snapshots"]
        schema = pa.schema([(c, pa.string()) for c in ("id", "trade_engine_id", "is_otc")] + [("load_date", pa.date32())])
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), tmp_path / f"{name}.parquet")
    same(
        silver.publish_silver_dictionaries(spark, str(tmp_path)), ("markets", "id", "int", 2, 1, 1),
        ("markets", "trade_engine_id", "int", 2, 0, 2), ("markets", "is_otc", "boolean", 2, 0, 1),
    )


def test_the_first_valid_index_page_is_compared_with_the_snapshot_before(spark, base, tmp_path):
    """The pages are made up for this test."""
    row = lambda **values: "<row " + " ".join(f'{k}="{v}"' for k, v in values.items()) + "/>"
    names = ("id", "engine_id", "market_id", "boardid", "is_traded", "is_primary")
    header = "<metadata><columns>" + "".join(f'<column name="{n}"/>' for n in names) + "</columns></metadata>"
    page = lambda *rows: f'<document><data id="boards">{header}<rows>{"".join(rows)}</rows></data></document>'.encode()
    kept = row(id="7", engine_id="1", market_id="10", boardid="A", is_traded="1")
    own = page(kept, row(id="7", engine_id="1", market_id="10", boardid="B", is_traded="0"), row(id="12", boardid="N"))
    at = lambda hour: dt.datetime(2026, 1, 3, hour)
    feed = [("a", 500, at(1), page()), ("b", 200, at(2), b"<document>"), ("d", 200, at(3), page(kept)), ("c", 200, at(3), own)]
    feed = [(i, 1, f"{API_PREFIX}index.xml", status, None, when, when, body) for i, status, when, body in feed]
    schema = (
        "doc_id string, run_id bigint, url string, status int, content_type string, "
        "fetched_at timestamp_ntz, landed_at timestamp_ntz, body binary"
    )
    spark.createDataFrame(feed, schema).write.parquet(f"{tmp_path}/feed_responses.parquet")
    boards = [BOARD, BOARD | dict(boardid="B"), dict(id="5")]
    boards = [r | {"load_date": day} for day, rows in ((D1, [dict(id="12")]), (D2, boards), (D3, [dict(id="12")])) for r in rows]
    pq.write_table(pa.Table.from_pylist(boards, schema=pq.read_schema(f"{base}/board_snapshots.parquet")), tmp_path / "board_snapshots.parquet")
    same(reconcile.feed_dictionary_diff(spark, str(tmp_path), "2026-01-03"), ("7", "changed"), ("12", "added"), ("5", "removed"))
