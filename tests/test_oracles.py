"""Queries with reference SQL, compared with DuckDB over the same Parquet tables."""

import decimal
import os

import duckdb
import pytest

from bronzelake.plans import crawl, history, instruments, venues

CASES = [
    (venues.read_bronze, venues.READ_BRONZE_SQL),
    (venues.snapshot_as_of, venues.SNAPSHOT_AS_OF_SQL),
    (venues.cast_columns, venues.CAST_COLUMNS_SQL),
    (venues.venue_summary_daily, venues.VENUE_SUMMARY_DAILY_SQL),
    (venues.venue_summary_history, venues.VENUE_SUMMARY_HISTORY_SQL),
    (venues.primary_board_conflicts, venues.PRIMARY_BOARD_CONFLICTS_SQL),
    (venues.board_group_span, venues.BOARD_GROUP_SPAN_SQL),
    (venues.market_name_collisions, venues.MARKET_NAME_COLLISIONS_SQL),
    (venues.candle_intervals, venues.CANDLE_INTERVALS_SQL),
    (crawl.classify_urls, crawl.CLASSIFY_URLS_SQL),
    (crawl.run_summary, crawl.RUN_SUMMARY_SQL),
    (crawl.top_fetched_urls, crawl.TOP_FETCHED_URLS_SQL),
    (crawl.late_landings, crawl.LATE_LANDINGS_SQL),
    (crawl.duplicate_landings, crawl.DUPLICATE_LANDINGS_SQL),
    (crawl.failing_urls, crawl.FAILING_URLS_SQL),
    (crawl.changed_documents, crawl.CHANGED_DOCUMENTS_SQL),
    (instruments.listing_orphans, instruments.LISTING_ORPHANS_SQL),
    (instruments.type_counts_rollup, instruments.TYPE_COUNTS_ROLLUP_SQL),
    (history.board_lifecycle, history.BOARD_LIFECYCLE_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    base = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base}/{f}')")
    return base, con


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, tables, query, sql):
    base, con = tables
    assert _rows(query(spark, base).collect()) == _rows(con.execute(sql).fetchall())
