"""Board history: change data capture, slowly changing versions and a merged current state.

Windows here are partitioned by board id (at most one row per id and load date, so a partition
is bounded by the number of days) or run over the distinct load dates (bounded by the
calendar). Per-date tables (published columns, previous date) are one row per date and are
broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bronzelake.operators import lake, snapshots
from bronzelake.session import configure, work_root
from bronzelake.tables import BOARD_COLUMNS, read_table


def _dates_with_neighbours(boards: DataFrame) -> DataFrame:
    w = Window.orderBy("load_date")
    return snapshots.load_dates(boards).select(
        "load_date", F.lag("load_date").over(w).alias("prev"), F.lead("load_date").over(w).alias("next")
    )


def snapshot_changes(spark: SparkSession, base: str) -> DataFrame:
    """Ids added, removed or changed between each board snapshot and the previous one.

    Row sets per id are compared on the columns published (non-null somewhere) on both dates.
    Every row takes part in two comparisons: as the new side of (previous, its date) and as the
    old side of (its date, next).
    """
    configure(spark)
    boards = read_table(spark, base, "board_snapshots")
    cols = [c for c in BOARD_COLUMNS if c != "id"]
    dates = _dates_with_neighbours(boards)
    published = boards.groupBy("load_date").agg(*[F.max(F.col(c).isNotNull()).alias(c) for c in cols])
    pairs = dates.where(F.col("prev").isNotNull()).select(F.col("load_date").alias("pair"), F.col("prev").alias("prev_load_date"))
    both = pairs.join(published.select("load_date", *[F.col(c).alias("L_" + c) for c in cols]), pairs.pair == F.col("load_date")).drop("load_date")
    both = both.join(published.select("load_date", *[F.col(c).alias("P_" + c) for c in cols]), both.prev_load_date == F.col("load_date")).drop("load_date")
    compare = both.select("pair", "prev_load_date", *[(F.col("L_" + c) & F.col("P_" + c)).alias("k_" + c) for c in cols])
    compare = F.broadcast(compare)
    new_side = boards.join(compare, boards.load_date == compare.pair).withColumn("side", F.lit("L"))
    old_side = boards.join(compare, boards.load_date == compare.prev_load_date).withColumn("side", F.lit("P"))
    tagged = new_side.unionByName(old_side).select(
        "pair", "prev_load_date", "id", "side", *[F.when(F.col("k_" + c), F.col(c)).alias(c) for c in cols]
    ).distinct()
    per_row = tagged.groupBy("pair", "prev_load_date", "id", *cols).agg(F.count("*").alias("_sides"))
    per_id = per_row.groupBy("pair", "prev_load_date", "id").agg(
        F.min("_sides").alias("_min_sides"),
    )
    presence = tagged.groupBy("pair", "id").agg(
        F.max(F.col("side") == "P").alias("_in_p"), F.max(F.col("side") == "L").alias("_in_l")
    )
    # Null ids are a group of their own; join them null-safely.
    judged = per_id.join(
        presence.withColumnRenamed("pair", "_pair").withColumnRenamed("id", "_id"),
        (F.col("pair") == F.col("_pair")) & F.col("id").eqNullSafe(F.col("_id")),
    )
    change = (
        F.when(F.col("_in_l") & ~F.col("_in_p"), "added")
        .when(F.col("_in_p") & ~F.col("_in_l"), "removed")
        .when(F.col("_min_sides") < 2, "changed")
    )
    return judged.select(F.col("pair").alias("load_date"), "prev_load_date", "id", change.alias("change")).where(
        F.col("change").isNotNull()
    )


_SCD_VALUES = [c for c in BOARD_COLUMNS if c != "id"]


def board_history_scd2(spark: SparkSession, base: str) -> DataFrame:
    """One row per board version: maximal runs of consecutive snapshot dates with equal values."""
    configure(spark)
    boards = read_table(spark, base, "board_snapshots")
    date_idx = snapshots.load_dates(boards).withColumn("date_idx", F.row_number().over(Window.orderBy("load_date")))
    newest = boards.agg(F.max("load_date")).first()[0]
    boards = boards.where(F.col("id").isNotNull())  # a date on which every id is null still counts as a date
    per_day = boards.dropDuplicates(["id", "load_date"]).join(F.broadcast(date_idx), "load_date")
    per_day = per_day.withColumn("_vals", F.struct(*_SCD_VALUES))
    w = Window.partitionBy("id").orderBy("date_idx")
    starts = (
        F.lag("date_idx").over(w).isNull()
        | (F.lag("date_idx").over(w) != F.col("date_idx") - 1)
        | ~F.lag("_vals").over(w).eqNullSafe(F.col("_vals"))
    )
    marked = per_day.withColumn("_start", starts.cast("int"))
    versioned = marked.withColumn("_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = versioned.groupBy("id", "_version").agg(
        F.min("load_date").alias("valid_from"), F.max("load_date").alias("valid_to"),
        F.min_by("_vals", "date_idx").alias("_vals"),
    )
    return versions.select(
        "id", "valid_from", "valid_to", (F.col("valid_to") == F.lit(newest)).alias("is_current"),
        *[F.col("_vals." + c).alias(c) for c in _SCD_VALUES],
    )


# Values whose change marks a board as changed in the current-state table.
TRACKED = ("boardid", "board_title", "market_id", "is_traded")
STATE_SCHEMA = (
    "id string, boardid string, board_title string, market_id string, is_traded string, "
    "is_deleted boolean, first_seen date, last_seen date, changed_on date"
)


def merge_board_snapshots(state: DataFrame | None, applied_through: dt.date | None, boards: DataFrame) -> DataFrame | None:
    """Apply every board snapshot newer than ``applied_through`` to a current-state table.

    Returns the new state, or None when there is nothing newer to apply (reapplying a date
    changes nothing). An id present on a date is inserted or updated; an id absent from a later
    snapshot is marked deleted and revived when it reappears. ``changed_on`` is the latest date
    on which the id was inserted, revived, or changed in a tracked value.
    """
    fresh = boards
    if applied_through is not None:
        fresh = fresh.where(F.col("load_date") > F.lit(applied_through))
    new_dates = snapshots.load_dates(fresh)
    prior = [applied_through] if applied_through is not None else []
    global_dates = new_dates
    if prior:
        global_dates = global_dates.unionByName(
            fresh.sparkSession.createDataFrame([(applied_through,)], "load_date date")
        )
    global_prev = global_dates.withColumn("_global_prev", F.lag("load_date").over(Window.orderBy("load_date")))
    newest = new_dates.agg(F.max("load_date").alias("_newest")).first()["_newest"]
    if newest is None:
        return None
    rows = fresh.where(F.col("id").isNotNull()).dropDuplicates(["id", "load_date"]).select("id", *TRACKED, "load_date")
    events = rows.withColumn("_from_state", F.lit(False)).withColumn("_first_seen", F.col("load_date")).withColumn(
        "_changed_on", F.lit(None).cast("date")
    )
    if state is not None:
        carried = state.select(
            "id", *TRACKED, F.col("last_seen").alias("load_date"), F.lit(True).alias("_from_state"),
            F.col("first_seen").alias("_first_seen"), F.col("changed_on").alias("_changed_on"),
        )
        events = events.unionByName(carried)
    events = events.join(F.broadcast(global_prev), "load_date", "left")
    w = Window.partitionBy("id").orderBy("load_date")
    prev_seen = F.lag("load_date").over(w)
    prev_vals = F.lag(F.struct(*TRACKED)).over(w)
    inserted_or_revived = prev_seen.isNull() | (prev_seen != F.col("_global_prev"))
    changed = prev_seen.isNotNull() & ~prev_vals.eqNullSafe(F.struct(*TRACKED))
    marked = events.withColumn(
        "_event", F.when(~F.col("_from_state") & (inserted_or_revived | changed), F.col("load_date"))
    )
    merged = marked.groupBy("id").agg(
        F.max_by(F.struct(*TRACKED), "load_date").alias("_vals"),
        F.min("_first_seen").alias("first_seen"),
        F.max("load_date").alias("last_seen"),
        F.greatest(F.max("_event"), F.max("_changed_on")).alias("changed_on"),
    )
    return merged.select(
        "id", *[F.col("_vals." + c).alias(c) for c in TRACKED],
        (F.col("last_seen") != F.lit(newest)).alias("is_deleted"), "first_seen", "last_seen", "changed_on",
    ).withColumn("applied_through", F.lit(newest))


def upsert_current_boards(spark: SparkSession, base: str) -> DataFrame:
    """Current-state board table kept under the job folder, merged from the board snapshots.

    Each run applies only snapshots newer than the table's ``applied_through`` and writes the
    merged table as a new version; a rerun with nothing newer rewrites nothing.
    """
    configure(spark)
    root = work_root(spark, "upsert_current_boards", base) + "/current_boards"
    return upsert_boards(spark, read_table(spark, base, "board_snapshots"), root)


def upsert_boards(spark: SparkSession, boards: DataFrame, root: str) -> DataFrame:
    versions = lake.list_partitions_named(spark, root, "applied_through")
    state, applied = None, None
    if versions:
        applied = versions[-1]
        state = spark.read.parquet(f"{root}/applied_through={applied}")
    merged = merge_board_snapshots(state, applied, boards)
    if merged is not None:
        newest = merged.select("applied_through").first()
        if newest is not None:
            merged.write.mode("append").partitionBy("applied_through").parquet(root)
            applied = newest["applied_through"]
    if applied is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.parquet(f"{root}/applied_through={applied}").select(*[f.split()[0] for f in STATE_SCHEMA.split(", ")])


def board_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    """Life of every board id across the board snapshots.

    Per id: its code in the newest snapshot holding it, the first and last load dates it was
    seen, how many snapshots held it, how many snapshots between those two dates missed it (a
    board that vanished and came back), and whether the newest snapshot still lists it. Snapshot
    dates are numbered once (one row per date, broadcast), so the missed count needs no range
    join.
    """
    configure(spark)
    boards = read_table(spark, base, "board_snapshots")
    numbered = snapshots.load_dates(boards).select(
        "load_date", F.row_number().over(Window.orderBy("load_date")).alias("date_no")
    )
    newest = boards.agg(F.max("load_date").alias("newest"))
    # One row per (id, date) first: repeated rows of an id within a snapshot combine map-side.
    per_day = boards.groupBy("id", "load_date").agg(F.max("boardid").alias("boardid"))
    per_id = per_day.join(F.broadcast(numbered), "load_date").groupBy("id").agg(
        F.max_by("boardid", "load_date").alias("boardid"),
        F.min("load_date").alias("first_load_date"),
        F.max("load_date").alias("last_load_date"),
        F.count("*").alias("n_snapshots"),
        (F.max("date_no") - F.min("date_no") + 1 - F.count("*")).cast("long").alias("n_missed"),
    )
    listed = per_id.join(F.broadcast(newest), per_id["last_load_date"] == newest["newest"], "left")
    return listed.select(
        "id", "boardid", "first_load_date", "last_load_date", "n_snapshots", "n_missed",
        F.col("newest").isNotNull().alias("still_listed"),
    )


BOARD_LIFECYCLE_SQL = """
WITH d AS (SELECT load_date, row_number() OVER (ORDER BY load_date) AS date_no
           FROM (SELECT DISTINCT load_date FROM board_snapshots)),
p AS (SELECT id, load_date, max(boardid) AS boardid FROM board_snapshots GROUP BY id, load_date)
SELECT id, arg_max_null(boardid, load_date) AS boardid,
       min(load_date) AS first_load_date, max(load_date) AS last_load_date,
       count(*) AS n_snapshots, max(date_no) - min(date_no) + 1 - count(*) AS n_missed,
       max(load_date) = (SELECT max(load_date) FROM board_snapshots) AS still_listed
FROM p JOIN d USING (load_date)
GROUP BY id
"""
