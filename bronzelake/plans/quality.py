"""Data-quality reports over the seven bronze dictionaries.

Per-column reports turn each snapshot into a long (dictionary, column, value) table with
``unpivot`` and aggregate all seven dictionaries in one ``groupBy``: one shuffle for the whole
report, whatever the number of columns, instead of one aggregate per column.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bronzelake.functions.casting import is_int_text
from bronzelake.functions.text import has_edge_white_space, mixed_script_words
from bronzelake.operators import snapshots
from bronzelake.session import configure
from bronzelake.tables import DICTIONARIES, DICTIONARY_BY_NAME, read_table, value_columns

# The title column checked in each dictionary for words that mix Latin and Cyrillic letters.
TITLE_COLUMNS = {
    "engines": "title",
    "markets": "market_title",
    "boards": "board_title",
    "durations": "title",
    "securitygroups": "title",
    "securitytypes": "security_type_title",
    "securitycollections": "title",
}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _each(spark: SparkSession, base: str, build: Callable[[str, str, DataFrame], DataFrame]) -> DataFrame:
    return _union([build(d.name, d.key, read_table(spark, base, d.table)) for d in DICTIONARIES])


def _long(name: str, df: DataFrame) -> DataFrame:
    """(dictionary, load_date, column, value): one row per cell, repeats and nulls kept."""
    cols = value_columns(df)
    long = df.unpivot(["load_date"], cols, "column", "value")
    return long.select(F.lit(name).alias("dictionary"), "load_date", "column", "value")


def _latest_long(spark: SparkSession, base: str) -> DataFrame:
    return _each(spark, base, lambda name, key, df: _long(name, snapshots.latest(df)))


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Nulls, empty strings, distinct values and maximum length of every column, newest snapshots."""
    configure(spark)
    long = _latest_long(spark, base)
    # Two plain aggregations instead of a distinct aggregate: the first combines repeats of a
    # value map-side (so a value filling most of a column costs one row per task), the second
    # counts the surviving values per column.
    per_value = long.groupBy("dictionary", "column", "value").agg(F.count("*").alias("n"))
    v = F.col("value")
    return per_value.groupBy("dictionary", "column").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.coalesce(F.sum(F.when(v == "", F.col("n"))), F.lit(0)).alias("n_empty"),
        F.count("value").alias("n_distinct"),
        F.max(F.char_length("value")).alias("max_length"),
    )


def whitespace_audit(spark: SparkSession, base: str) -> DataFrame:
    """Columns of the newest snapshots holding values with leading or trailing white space."""
    configure(spark)
    long = _latest_long(spark, base)
    edge = has_edge_white_space(F.col("value"))
    audit = long.groupBy("dictionary", "column").agg(
        F.count("value").alias("n_values"),
        F.count_if(edge).alias("n_edge"),
        F.min(F.when(edge, F.col("value"))).alias("example"),
    )
    return audit.where(F.col("n_edge") > 0)


# An optional minus sign followed by base-10 digits.
_INFER_INT = r"^-?[0-9]+\z"


def infer_column_types(spark: SparkSession, base: str) -> DataFrame:
    """Narrowest type (boolean, int, string) that fits every non-blank value of each column."""
    configure(spark)
    long = _latest_long(spark, base)
    v = F.col("value")
    considered = v.isNotNull() & (v != "")
    is_flag = v.isin("0", "1")
    is_int = v.rlike(_INFER_INT) & v.try_cast("int").isNotNull()
    stats = long.groupBy("dictionary", "column").agg(
        F.count_if(considered).alias("n_values"),
        F.count_if(~considered).alias("n_blank"),
        F.count_if(considered & ~is_flag).alias("_not_flag"),
        F.count_if(considered & ~is_int).alias("_not_int"),
    )
    inferred = (
        F.when((F.col("n_values") > 0) & (F.col("_not_flag") == 0), "boolean")
        .when((F.col("n_values") > 0) & (F.col("_not_int") == 0), "int")
        .otherwise("string")
    )
    return stats.select("dictionary", "column", inferred.alias("inferred_type"), "n_values", "n_blank")


def schema_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """For every column, the load dates between which it was actually published."""
    configure(spark)
    long = _each(spark, base, lambda name, key, df: _long(name, df))
    per_date = long.groupBy("dictionary", "column", "load_date").agg(
        F.max(F.col("value").isNotNull()).alias("published")
    )
    return per_date.groupBy("dictionary", "column").agg(
        F.min(F.when(F.col("published"), F.col("load_date"))).alias("first_published"),
        F.max(F.when(F.col("published"), F.col("load_date"))).alias("last_published"),
        F.count("*").alias("n_dates"),
        F.count_if(~F.col("published")).alias("n_unpublished"),
    )


def homoglyph_titles(spark: SparkSession, base: str) -> DataFrame:
    """Titles of the newest snapshots with a word mixing Latin and Cyrillic letters."""
    configure(spark)

    def build(name: str, key: str, df: DataFrame) -> DataFrame:
        column = TITLE_COLUMNS[name]
        first = df.columns[0]
        return snapshots.latest(df).select(
            F.lit(name).alias("dictionary"), F.col(first).alias("id"),
            F.lit(column).alias("column"), F.col(column).alias("value"),
        )

    titles = _each(spark, base, build).distinct()
    return titles.withColumn("mixed_words", mixed_script_words(F.col("value"))).where(F.size("mixed_words") > 0)


def key_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Keys that carry two or more different rows within one snapshot of a dictionary."""
    configure(spark)

    def build(name: str, key: str, df: DataFrame) -> DataFrame:
        variants = df.where(F.col(key).isNotNull()).distinct().groupBy("load_date", key).agg(
            F.count("*").alias("n_variants")
        )
        return variants.where(F.col("n_variants") >= 2).select(
            F.lit(name).alias("dictionary"), "load_date", F.col(key).alias("key_value"), "n_variants"
        )

    return _each(spark, base, build)


def bronze_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows, distinct rows and distinct keys of every snapshot."""
    configure(spark)

    def build(name: str, key: str, df: DataFrame) -> DataFrame:
        row = F.struct(*[F.col(c) for c in value_columns(df)])
        return df.groupBy("load_date").agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(row).alias("n_distinct_rows"),
            F.count_distinct(key).alias("n_ids"),
        ).select(F.lit(name).alias("dictionary"), "load_date", "n_rows", "n_distinct_rows", "n_ids")

    return _each(spark, base, build)


def snapshot_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Dates on which some dictionary was loaded but this one has no snapshot, with the
    snapshot a point-in-time read falls back to."""
    configure(spark)
    own = _each(
        spark, base, lambda name, key, df: snapshots.load_dates(df).select(F.lit(name).alias("dictionary"), "load_date")
    )
    all_dates = own.select("load_date").distinct()
    # One row per dictionary and lake date: seven copies of the calendar, no cross join.
    grid = _union([all_dates.select(F.lit(d.name).alias("dictionary"), "load_date") for d in DICTIONARIES])
    missing = grid.join(own, ["dictionary", "load_date"], "left_anti")
    tagged = missing.select("dictionary", "load_date", F.lit(True).alias("_missing"), F.lit(None).cast("date").alias("_own")).unionByName(
        own.select("dictionary", "load_date", F.lit(False).alias("_missing"), F.col("load_date").alias("_own"))
    )
    from pyspark.sql import Window

    w = Window.partitionBy("dictionary").orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    return tagged.withColumn("fallback_date", F.max("_own").over(w)).where("_missing").select(
        "dictionary", F.col("load_date").alias("missing_date"), "fallback_date"
    )


def snapshot_row_count_anomalies(spark: SparkSession, base: str, threshold: float = 0.01) -> DataFrame:
    """Snapshots whose row count moved more than ``threshold`` from the previous snapshot."""
    configure(spark)
    from pyspark.sql import Window

    counts = _each(
        spark, base,
        lambda name, key, df: df.groupBy("load_date").agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("dictionary"), "load_date", "n_rows"
        ),
    )
    w = Window.partitionBy("dictionary").orderBy("load_date")
    prev = counts.withColumn("prev_load_date", F.lag("load_date").over(w)).withColumn(
        "prev_n_rows", F.lag("n_rows").over(w)
    ).where(F.col("prev_load_date").isNotNull())
    rel = (F.col("n_rows") - F.col("prev_n_rows")) / F.col("prev_n_rows")
    return prev.withColumn("rel_change", rel.cast("double")).where(F.abs("rel_change") > threshold).select(
        "dictionary", "load_date", "prev_load_date", "n_rows", "prev_n_rows", "rel_change"
    )


def duplicate_snapshot_rows(spark: SparkSession, base: str) -> DataFrame:
    """Board rows that occur more than once within the same snapshot."""
    configure(spark)
    boards = read_table(spark, base, "board_snapshots")
    return boards.groupBy(*boards.columns).agg(F.count("*").alias("n_copies")).where(F.col("n_copies") > 1)


def find_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the newest dictionaries whose non-null reference has no parent, over six links."""
    configure(spark)

    def newest(name: str) -> DataFrame:
        return snapshots.latest(read_table(spark, base, DICTIONARY_BY_NAME[name].table))

    engines, markets, boards = newest("engines"), newest("markets"), newest("boards")
    groups, types, collections = newest("securitygroups"), newest("securitytypes"), newest("securitycollections")

    def link(name: str, child: DataFrame, ref: str, parent: DataFrame, parent_col: str) -> DataFrame:
        keys = parent.select(F.col(parent_col).alias(ref)).where(F.col(ref).isNotNull()).distinct()
        orphans = child.where(F.col(ref).isNotNull()).join(keys, ref, "left_anti")
        return orphans.select(F.lit(name).alias("link"), F.col("id").alias("child_id"), F.col(ref).alias("missing_value"))

    return _union([
        link("market_engine", markets, "trade_engine_id", engines, "id"),
        link("board_engine", boards, "engine_id", engines, "id"),
        link("board_market", boards, "market_id", markets, "id"),
        link("type_engine", types, "trade_engine_id", engines, "id"),
        link("type_group", types, "security_group_name", groups, "name"),
        link("collection_group", collections, "security_group_id", groups, "id"),
    ]).distinct()


def denormalized_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Engine name and title copied into markets and security types that differ from the engine
    dictionary in force on the child's load date."""
    configure(spark)
    engines = read_table(spark, base, "engine_snapshots")
    engine_dates = snapshots.load_dates(engines)
    e = engines.select(
        F.col("load_date").alias("engine_date"), F.col("id").alias("trade_engine_id"),
        F.col("name").alias("engine_name"), F.col("title").alias("engine_title"),
    )

    def check(name: str, table: str) -> DataFrame:
        child = read_table(spark, base, table).select(
            "load_date", "id", "trade_engine_id", "trade_engine_name", "trade_engine_title"
        )
        mapping = snapshots.as_of_map(snapshots.load_dates(child), engine_dates, "engine_date")
        joined = child.join(F.broadcast(mapping), "load_date").join(e, ["engine_date", "trade_engine_id"])
        fields = F.array(
            F.struct(F.lit("name").alias("field"), F.col("trade_engine_name").alias("child_value"), F.col("engine_name").alias("engine_value")),
            F.struct(F.lit("title").alias("field"), F.col("trade_engine_title").alias("child_value"), F.col("engine_title").alias("engine_value")),
        )
        exploded = joined.select(F.lit(name).alias("dictionary"), "load_date", "id", F.explode(fields).alias("f"))
        return exploded.where(~F.col("f.child_value").eqNullSafe(F.col("f.engine_value"))).select(
            "dictionary", "load_date", "id", "f.field", "f.child_value", "f.engine_value"
        )

    return check("markets", "market_snapshots").unionByName(check("securitytypes", "securitytype_snapshots")).distinct()


def stale_dictionaries(spark: SparkSession, base: str) -> DataFrame:
    """Per dictionary, the days since the distinct rows of its snapshots last changed.

    Successive snapshots are compared on the columns that both dates publish (a column that is null in
    every row was not published). Today is the newest load date of any dictionary.
    """
    configure(spark)
    per_table = [_last_change(read_table(spark, base, d.table), d.name) for d in DICTIONARIES]
    found = reduce(DataFrame.unionByName, per_table)
    today = found.agg(F.max("newest_load_date").alias("today"))
    return found.join(F.broadcast(today)).select(
        "dictionary", "newest_load_date", "last_changed_on", F.date_diff("today", "last_changed_on").alias("days_unchanged")
    )


def _last_change(table: DataFrame, name: str) -> DataFrame:
    """(dictionary, newest_load_date, last_changed_on) of one snapshot table; no row if it is empty."""
    columns = value_columns(table)
    # One row per date: the columns it publishes, and those of the dates before and after it.
    dates = table.groupBy("load_date").agg(F.array(*[F.max(F.col(c).isNotNull()) for c in columns]).alias("own"))
    order = Window.orderBy("load_date")
    dates = dates.withColumns({
        "next": F.lead("load_date").over(order), "before": F.lag("own").over(order), "after": F.lead("own").over(order),
    })
    both = lambda other: F.zip_with("own", other, lambda a, b: a & b)
    sides = F.array(
        F.struct(F.col("load_date").alias("pair"), F.lit(1).alias("side"), both("before").alias("compared")),
        F.struct(F.col("next").alias("pair"), F.lit(2).alias("side"), both("after").alias("compared")),
    )
    dates = dates.select("load_date", F.inline(F.filter(sides, lambda s: s["compared"].isNotNull())))
    values = F.zip_with(F.array(*columns), "compared", lambda value, compared: F.when(compared, value))
    rows = table.join(F.broadcast(dates), "load_date").groupBy("pair", values.alias("row")).agg(F.sum_distinct("side").alias("sides"))
    changed = rows.where("sides != 3").agg(F.max("pair").alias("changed"))
    return table.agg(F.min("load_date").alias("first"), F.max("load_date").alias("newest_load_date")).join(F.broadcast(changed)).where(
        "first is not null"
    ).select(F.lit(name).alias("dictionary"), "newest_load_date", F.coalesce("changed", "first").alias("last_changed_on"))
