"""Venue dictionaries (engines, markets, boards): point-in-time reads, typing and hierarchy joins.

Dictionary tables are small next to the feed but grow with history (one full copy per day), so
every join is an equi-join on (snapshot date, id) and dimension sides are marked for broadcast
only when they are a single snapshot of a dictionary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzelake.functions.casting import flag_is_true, strict_flag, strict_int
from bronzelake.operators import snapshots
from bronzelake.session import configure
from bronzelake.sources.bronze import read_bronze_range
from bronzelake.tables import BOARD_COLUMNS, read_table, table_path


def read_bronze(spark: SparkSession, base: str, start: str = "2026-09-01", end: str = "2026-09-20") -> DataFrame:
    """Market snapshots between two load dates, with columns added later present everywhere."""
    configure(spark)
    return read_bronze_range(spark, table_path(base, "market_snapshots"), start, end)


READ_BRONZE_SQL = """
SELECT * FROM market_snapshots WHERE load_date BETWEEN DATE '2026-09-01' AND DATE '2026-09-20'
"""


def snapshot_as_of(spark: SparkSession, base: str, date: str = "2026-09-21") -> DataFrame:
    """The whole board snapshot in force on ``date``."""
    configure(spark)
    return snapshots.as_of(read_table(spark, base, "board_snapshots"), date)


SNAPSHOT_AS_OF_SQL = """
SELECT * FROM board_snapshots
WHERE load_date = (SELECT max(load_date) FROM board_snapshots WHERE load_date <= DATE '2026-09-21')
"""


def typed_boards(boards: DataFrame) -> DataFrame:
    """Board rows with ids as int and 0/1 flags as boolean; bad text becomes null."""
    return boards.select(
        strict_int(F.col("id")).alias("id"),
        strict_int(F.col("board_group_id")).alias("board_group_id"),
        strict_int(F.col("engine_id")).alias("engine_id"),
        strict_int(F.col("market_id")).alias("market_id"),
        "boardid", "board_title",
        strict_flag(F.col("is_traded")).alias("is_traded"),
        strict_flag(F.col("has_candles")).alias("has_candles"),
        strict_flag(F.col("is_primary")).alias("is_primary"),
        "load_date",
    )


def cast_columns(spark: SparkSession, base: str) -> DataFrame:
    """Every board snapshot row, typed."""
    configure(spark)
    return typed_boards(read_table(spark, base, "board_snapshots"))


_INT_SQL = "CASE WHEN regexp_matches({c}, '^[+-]?[0-9]+$') THEN TRY_CAST({c} AS INTEGER) END AS {c}"
_FLAG_SQL = "CASE {c} WHEN '1' THEN true WHEN '0' THEN false END AS {c}"
CAST_COLUMNS_SQL = "SELECT " + ", ".join(
    [_INT_SQL.format(c=c) for c in ("id", "board_group_id", "engine_id", "market_id")]
    + ["boardid", "board_title"]
    + [_FLAG_SQL.format(c=c) for c in ("is_traded", "has_candles", "is_primary")]
    + ["load_date"]
) + " FROM board_snapshots"


def _hierarchy(boards: DataFrame, markets: DataFrame, engines: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Boards joined to their market and engine on exact text ids, inner joins."""
    m = markets.select(*keys, F.col("id").alias("market_id"), "market_name")
    e = engines.select(*keys, F.col("id").alias("engine_id"), F.col("name").alias("engine_name"))
    return boards.join(m, [*keys, "market_id"]).join(e, [*keys, "engine_id"])


def venue_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """One row per board of the newest snapshots, with its market and engine."""
    configure(spark)
    boards = snapshots.latest(read_table(spark, base, "board_snapshots")).drop("load_date").distinct()
    markets = snapshots.latest(read_table(spark, base, "market_snapshots")).drop("load_date").distinct()
    engines = snapshots.latest(read_table(spark, base, "engine_snapshots")).drop("load_date").distinct()
    # Several rows for one id in a snapshot leave that id's values open; keep one.
    joined = _hierarchy(boards, markets, engines).dropDuplicates(["id"])
    return joined.select(
        strict_int(F.col("id")).alias("board_id"), "boardid", "board_title",
        strict_int(F.col("market_id")).alias("market_id"), "market_name",
        strict_int(F.col("engine_id")).alias("engine_id"), "engine_name",
        strict_flag(F.col("is_traded")).alias("is_traded"),
    )


def _summary(joined: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return joined.groupBy(*keys, "engine_id").agg(
        F.min("engine_name").alias("engine_name"),
        F.count_distinct("market_id").alias("n_markets"),
        F.count_distinct("id").alias("n_boards"),
        F.count_distinct(F.when(flag_is_true(F.col("is_traded")), F.col("id"))).alias("n_traded"),
    ).select(*keys, strict_int(F.col("engine_id")).alias("engine_id"), "engine_name", "n_markets", "n_boards", "n_traded")


def venue_summary_daily(spark: SparkSession, base: str, date: str = "2026-09-30") -> DataFrame:
    """Per engine: markets, boards and traded boards, from each dictionary as of ``date``."""
    configure(spark)
    boards = snapshots.as_of(read_table(spark, base, "board_snapshots"), date)
    markets = snapshots.as_of(read_table(spark, base, "market_snapshots"), date)
    engines = snapshots.as_of(read_table(spark, base, "engine_snapshots"), date)
    return _summary(_hierarchy(boards, markets, engines), ())


VENUE_SUMMARY_DAILY_SQL = """
WITH b AS (SELECT * FROM board_snapshots WHERE load_date = (SELECT max(load_date) FROM board_snapshots WHERE load_date <= DATE '2026-09-30')),
m AS (SELECT * FROM market_snapshots WHERE load_date = (SELECT max(load_date) FROM market_snapshots WHERE load_date <= DATE '2026-09-30')),
e AS (SELECT * FROM engine_snapshots WHERE load_date = (SELECT max(load_date) FROM engine_snapshots WHERE load_date <= DATE '2026-09-30'))
SELECT CASE WHEN regexp_matches(e.id, '^[+-]?[0-9]+$') THEN TRY_CAST(e.id AS INTEGER) END AS engine_id,
       min(e.name) AS engine_name, count(DISTINCT m.id) AS n_markets, count(DISTINCT b.id) AS n_boards,
       count(DISTINCT CASE WHEN b.is_traded = '1' THEN b.id END) AS n_traded
FROM b JOIN m ON b.market_id = m.id JOIN e ON b.engine_id = e.id
GROUP BY e.id
"""


def venue_summary_history(spark: SparkSession, base: str) -> DataFrame:
    """The venue summary for every board snapshot date, with markets and engines as of that date."""
    configure(spark)
    boards = read_table(spark, base, "board_snapshots")
    markets = read_table(spark, base, "market_snapshots")
    engines = read_table(spark, base, "engine_snapshots")
    board_dates = snapshots.load_dates(boards)
    mapping = snapshots.as_of_map(board_dates, snapshots.load_dates(markets), "market_date").join(
        snapshots.as_of_map(board_dates, snapshots.load_dates(engines), "engine_date"), "load_date"
    )
    b = boards.join(F.broadcast(mapping), "load_date")
    m = markets.select(F.col("load_date").alias("market_date"), F.col("id").alias("market_id"), "market_name")
    e = engines.select(F.col("load_date").alias("engine_date"), F.col("id").alias("engine_id"), F.col("name").alias("engine_name"))
    joined = b.join(m, ["market_date", "market_id"]).join(e, ["engine_date", "engine_id"])
    return _summary(joined, ("load_date",))


VENUE_SUMMARY_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT load_date FROM board_snapshots),
map AS (SELECT d.load_date,
          (SELECT max(load_date) FROM market_snapshots m WHERE m.load_date <= d.load_date) AS md,
          (SELECT max(load_date) FROM engine_snapshots e WHERE e.load_date <= d.load_date) AS ed FROM d)
SELECT b.load_date, CASE WHEN regexp_matches(e.id, '^[+-]?[0-9]+$') THEN TRY_CAST(e.id AS INTEGER) END AS engine_id,
       min(e.name) AS engine_name, count(DISTINCT m.id) AS n_markets, count(DISTINCT b.id) AS n_boards,
       count(DISTINCT CASE WHEN b.is_traded = '1' THEN b.id END) AS n_traded
FROM board_snapshots b JOIN map ON b.load_date = map.load_date
JOIN market_snapshots m ON m.load_date = map.md AND b.market_id = m.id
JOIN engine_snapshots e ON e.load_date = map.ed AND b.engine_id = e.id
GROUP BY b.load_date, e.id
"""


def primary_board_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Markets of the newest board snapshot whose primary flag does not pick one traded board."""
    configure(spark)
    boards = snapshots.latest(read_table(spark, base, "board_snapshots")).where(F.col("market_id").isNotNull())
    primary = flag_is_true(F.col("is_primary"))
    per_market = boards.groupBy("market_id").agg(
        F.count_distinct("id").alias("n_boards"),
        F.count_distinct(F.when(primary, F.col("id"))).alias("n_primary"),
        F.count_distinct(F.when(primary & ~flag_is_true(F.col("is_traded")), F.col("id"))).alias("n_primary_untraded"),
    )
    return per_market.where((F.col("n_primary") > 1) | (F.col("n_primary_untraded") > 0))


PRIMARY_BOARD_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT market_id, count(DISTINCT id) AS n_boards,
         count(DISTINCT CASE WHEN is_primary = '1' THEN id END) AS n_primary,
         count(DISTINCT CASE WHEN is_primary = '1' AND coalesce(is_traded = '1', false) = false THEN id END) AS n_primary_untraded
  FROM board_snapshots WHERE load_date = (SELECT max(load_date) FROM board_snapshots) AND market_id IS NOT NULL
  GROUP BY market_id) WHERE n_primary > 1 OR n_primary_untraded > 0
"""


def board_group_span(spark: SparkSession, base: str) -> DataFrame:
    """Board groups of the newest snapshot that span several markets."""
    configure(spark)
    boards = snapshots.latest(read_table(spark, base, "board_snapshots")).where(
        F.col("board_group_id").isNotNull() & F.col("market_id").isNotNull()
    )
    per_group = boards.groupBy("board_group_id").agg(
        F.count_distinct("market_id").alias("n_markets"),
        F.array_sort(F.collect_set("market_id")).alias("market_ids"),
        F.count_distinct("id").alias("n_boards"),
    )
    return per_group.where(F.col("n_markets") >= 2)


BOARD_GROUP_SPAN_SQL = """
SELECT board_group_id, count(DISTINCT market_id) AS n_markets, list_sort(list(DISTINCT market_id)) AS market_ids,
       count(DISTINCT id) AS n_boards
FROM board_snapshots WHERE load_date = (SELECT max(load_date) FROM board_snapshots)
  AND board_group_id IS NOT NULL AND market_id IS NOT NULL
GROUP BY board_group_id HAVING count(DISTINCT market_id) >= 2
"""


def market_name_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Market names held by several market ids in the newest market snapshot."""
    configure(spark)
    markets = snapshots.latest(read_table(spark, base, "market_snapshots")).where(F.col("market_name").isNotNull())
    per_name = markets.groupBy("market_name").agg(
        F.count_distinct("id").alias("n_markets"),
        F.array_sort(F.collect_set("trade_engine_name")).alias("engine_names"),
    )
    return per_name.where(F.col("n_markets") >= 2)


MARKET_NAME_COLLISIONS_SQL = """
SELECT market_name, count(DISTINCT id) AS n_markets,
       list_sort(list(DISTINCT trade_engine_name) FILTER (WHERE trade_engine_name IS NOT NULL)) AS engine_names
FROM market_snapshots WHERE load_date = (SELECT max(load_date) FROM market_snapshots) AND market_name IS NOT NULL
GROUP BY market_name HAVING count(DISTINCT id) >= 2
"""


def candle_intervals(spark: SparkSession, base: str) -> DataFrame:
    """The candle interval catalogue of the newest duration snapshot, ranked by nominal length."""
    configure(spark)
    durations = snapshots.latest(read_table(spark, base, "duration_snapshots")).drop("load_date").distinct()
    typed = durations.select(
        strict_int(F.col("interval")).alias("interval"), strict_int(F.col("duration")).alias("duration"),
        "title", "hint", "days",
    )
    # The catalogue is a handful of codes, so one ordered window is bounded.
    from pyspark.sql import Window

    order = Window.orderBy(F.col("duration").asc_nulls_last(), F.col("interval").asc_nulls_last())
    return typed.withColumn("rank", F.row_number().over(order)).select(
        "interval", "duration", "title", "hint", "days", "rank"
    )


CANDLE_INTERVALS_SQL = """
WITH d AS (SELECT DISTINCT interval, duration, days, title, hint FROM duration_snapshots
           WHERE load_date = (SELECT max(load_date) FROM duration_snapshots)),
t AS (SELECT CASE WHEN regexp_matches(interval, '^[+-]?[0-9]+$') THEN TRY_CAST(interval AS INTEGER) END AS interval,
             CASE WHEN regexp_matches(duration, '^[+-]?[0-9]+$') THEN TRY_CAST(duration AS INTEGER) END AS duration,
             title, hint, days FROM d)
SELECT interval, duration, title, hint, days,
       CAST(row_number() OVER (ORDER BY duration ASC NULLS LAST, interval ASC NULLS LAST) AS INTEGER) AS rank FROM t
"""
