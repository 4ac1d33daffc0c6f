"""Names and loaders of the input tables: the landed feed, the listing and the bronze dictionaries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


@dataclass(frozen=True)
class Dictionary:
    """One venue dictionary: its name in the feed, its bronze snapshot table and its key column."""

    name: str
    table: str
    key: str


# The seven dictionaries of the global index, in the order the feed publishes them.
DICTIONARIES = (
    Dictionary("engines", "engine_snapshots", "id"),
    Dictionary("markets", "market_snapshots", "id"),
    Dictionary("boards", "board_snapshots", "id"),
    Dictionary("durations", "duration_snapshots", "interval"),
    Dictionary("securitygroups", "securitygroup_snapshots", "id"),
    Dictionary("securitytypes", "securitytype_snapshots", "id"),
    Dictionary("securitycollections", "securitycollection_snapshots", "id"),
)
DICTIONARY_BY_NAME = {d.name: d for d in DICTIONARIES}

# Value columns of the board dictionary, in published order.
BOARD_COLUMNS = (
    "id", "board_group_id", "engine_id", "market_id", "boardid",
    "board_title", "is_traded", "has_candles", "is_primary",
)


def read_dictionary_snapshots(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, DICTIONARY_BY_NAME[name].table)


def value_columns(df: DataFrame) -> list[str]:
    """Dictionary columns of a snapshot table, without the load date."""
    return [c for c in df.columns if c != "load_date"]
