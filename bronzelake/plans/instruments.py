"""Instruments: the listing, their specification and index-membership pages, and the taxonomy.

"Newest page per instrument" is an aggregation, ``max_by(page, (fetched_at, doc_id))`` per secid:
partial aggregation keeps one candidate per secid per task, so hot instruments that were fetched
far more often than others never gather in one task, and no window over secid is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzelake.functions.casting import flag_is_true, strict_date, strict_double, strict_int
from bronzelake.functions.text import strip_white_space
from bronzelake.operators import snapshots
from bronzelake.operators.components import connected_components
from bronzelake.operators.durable import stored
from bronzelake.session import checkpoint_root, configure
from bronzelake.sources.envelope import ATTRIBUTE, last_block_with_id, parse_documents, rows_of_block
from bronzelake.sources.feed import read_feed, with_url_parts
from bronzelake.tables import read_table

# Attributes read from the rows of each page dataset.
BOARD_ATTRIBUTES = ("boardid", "market_id", "engine_id", "is_traded", "is_primary")
INDEX_ATTRIBUTES = ("SECID", "SHORTNAME", "FROM", "TILL")
DESCRIPTION_ATTRIBUTES = ("name", "value")


def valid_pages(
    feed: DataFrame,
    endpoint: str,
    dataset_id: str,
    row_names: tuple[str, ...],
    no_query: bool,
    require_rows: bool,
) -> DataFrame:
    """Valid pages of an endpoint with the rows of their last ``dataset_id`` block: (secid, doc_id,
    fetched_at, rows). With ``require_rows`` only pages whose block has rows; otherwise rows may be null."""
    pages = with_url_parts(feed.select("doc_id", "run_id", "url", "status", "fetched_at", "landed_at", "body"))
    pages = pages.where(F.col("endpoint") == endpoint)
    if no_query:
        pages = pages.where(F.col("query").isNull())
    docs = parse_documents(pages, row_names).where(F.col("reason").isNull())
    docs = docs.withColumn("_blk", last_block_with_id(F.col("blocks"), dataset_id, require_rows))
    if require_rows:
        docs = docs.where(F.col("_blk").isNotNull())
    rows = F.when(F.col("_blk").isNotNull(), rows_of_block(F.col("envelope"), F.col("_blk.block_idx")))
    return docs.select("secid", "doc_id", "fetched_at", rows.alias("rows"))


def newest_pages(
    feed: DataFrame,
    endpoint: str,
    dataset_id: str,
    row_names: tuple[str, ...],
    no_query: bool,
    require_rows: bool,
) -> DataFrame:
    """Per secid, the newest of the ``valid_pages``: (secid, doc_id, as_of, rows)."""
    docs = valid_pages(feed, endpoint, dataset_id, row_names, no_query, require_rows)
    page = F.struct("doc_id", "fetched_at", "rows")
    newest = docs.groupBy("secid").agg(F.max_by(page, F.struct("fetched_at", "doc_id")).alias("p"))
    return newest.select("secid", F.col("p.doc_id").alias("doc_id"), F.col("p.fetched_at").alias("as_of"), F.col("p.rows").alias("rows"))


def _attr(name: str):
    return F.col("r").getField(ATTRIBUTE + name)


def security_boards_latest(spark: SparkSession, base: str) -> DataFrame:
    """Where each instrument trades: the board rows of its newest valid specification page."""
    configure(spark)
    return _security_boards(read_feed(spark, base))


def _security_boards(feed: DataFrame) -> DataFrame:
    pages = newest_pages(feed, "security", "boards", BOARD_ATTRIBUTES, no_query=False, require_rows=True)
    rows = pages.select("secid", "as_of", F.explode("rows").alias("r")).select(
        "secid", *[_attr(a).alias(a) for a in BOARD_ATTRIBUTES], "as_of"
    ).where(F.col("boardid").isNotNull())
    return rows.dropDuplicates(["secid", "boardid"]).select(
        "secid", "boardid", "market_id", "engine_id", "is_traded", "is_primary", "as_of"
    )


def _index_membership(feed: DataFrame) -> DataFrame:
    pages = newest_pages(feed, "security_indices", "indices", INDEX_ATTRIBUTES, no_query=True, require_rows=False)
    rows = pages.select("secid", "as_of", F.explode("rows").alias("r")).select(
        "secid",
        _attr("SECID").alias("index_secid"),
        _attr("SHORTNAME").alias("shortname"),
        strict_date(_attr("FROM")).alias("from_date"),
        strict_date(_attr("TILL")).alias("till_date"),
        "as_of",
    ).where(F.col("index_secid").isNotNull())
    return rows.dropDuplicates(["secid", "index_secid", "from_date"]).select(
        "secid", "index_secid", "from_date", "shortname", "till_date", "as_of"
    )


def index_membership(spark: SparkSession, base: str) -> DataFrame:
    """Current index memberships of every instrument, from its newest valid membership page."""
    configure(spark)
    return _index_membership(read_feed(spark, base))


def index_constituent_counts(spark: SparkSession, base: str, date: str = "2026-12-15") -> DataFrame:
    """Members of each index on ``date`` according to the current membership pages."""
    configure(spark)
    d = F.lit(date).cast("date")
    members = _index_membership(read_feed(spark, base)).where(
        F.col("from_date").isNotNull() & (F.col("from_date") <= d)
        & (F.col("till_date").isNull() | (F.col("till_date") >= d))
    )
    return members.groupBy("index_secid").agg(F.count_distinct("secid").alias("n_members"))


# Description rows pivoted into typed attributes: output column, attribute name, conversion.
DESCRIPTION_FIELDS = (
    ("isin", "ISIN", None),
    ("shortname", "SHORTNAME", None),
    ("facevalue", "FACEVALUE", strict_double),
    ("faceunit", "FACEUNIT", lambda v: F.nullif(v, F.lit(""))),
    ("issue_date", "ISSUEDATE", strict_date),
    ("list_level", "LISTLEVEL", strict_int),
)


def security_description_latest(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per instrument, pivoted from the name/value rows of its newest valid page.

    The pivot reads the page's row array in place (last row of each name wins), so it needs
    neither an explode nor a second grouping.
    """
    configure(spark)
    pages = newest_pages(read_feed(spark, base), "security", "description", DESCRIPTION_ATTRIBUTES, True, True)

    def value_of(name: str):
        hits = F.filter("rows", lambda r: r.getField(ATTRIBUTE + "name") == name)
        return F.try_element_at(hits, F.lit(-1)).getField(ATTRIBUTE + "value")

    cols = []
    for out, name, convert in DESCRIPTION_FIELDS:
        v = value_of(name)
        cols.append((convert(v) if convert else v).alias(out))
    return pages.select("secid", *cols, "as_of")


def listing_vs_feed_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Instruments whose listed primary board is not the primary board of their newest page."""
    configure(spark)
    boards = _security_boards(read_feed(spark, base))
    per_secid = boards.groupBy("secid").agg(
        F.min(F.when(flag_is_true(F.col("is_primary")), F.col("boardid"))).alias("feed_primary"),
        F.collect_set("boardid").alias("_boardids"),
        F.max("as_of").alias("as_of"),
    )
    securities = read_table(spark, base, "securities").select("secid", "primary_boardid")
    joined = securities.join(per_secid, "secid")
    return joined.where(~F.col("primary_boardid").eqNullSafe(F.col("feed_primary"))).select(
        "secid",
        F.col("primary_boardid").alias("listed_primary"),
        "feed_primary",
        F.coalesce(F.array_contains("_boardids", F.col("primary_boardid")), F.lit(False)).alias("listed_on_feed"),
        "as_of",
    )


def listings_per_market(spark: SparkSession, base: str) -> DataFrame:
    """Instruments listed on each market's boards, with the newest market and engine names."""
    configure(spark)
    boards = _security_boards(read_feed(spark, base))
    markets = snapshots.latest(read_table(spark, base, "market_snapshots")).select(
        F.col("id").alias("market_id"), "market_name", "trade_engine_id"
    )
    engines = snapshots.latest(read_table(spark, base, "engine_snapshots")).select(
        F.col("id").alias("trade_engine_id"), F.col("name").alias("engine_name")
    )
    joined = boards.join(markets, "market_id").join(engines, "trade_engine_id")
    return joined.groupBy("market_id").agg(
        F.min("market_name").alias("market_name"),
        F.min("engine_name").alias("engine_name"),
        F.count_distinct("secid").alias("n_securities"),
        F.count_distinct(F.when(flag_is_true(F.col("is_traded")), F.col("secid"))).alias("n_traded"),
    )


def listing_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Listed instruments whose type, group or primary board the newest dictionaries lack."""
    configure(spark)
    securities = read_table(spark, base, "securities")
    types = snapshots.latest(read_table(spark, base, "securitytype_snapshots")).select(F.col("security_type_name").alias("v"))
    groups = snapshots.latest(read_table(spark, base, "securitygroup_snapshots")).select(F.col("name").alias("v"))
    boards = snapshots.latest(read_table(spark, base, "board_snapshots")).select(F.col("boardid").alias("v"))

    def problem(name: str, column: str, parents: DataFrame) -> DataFrame:
        refs = securities.select("secid", F.col(column).alias("v")).where(F.col("v").isNotNull())
        missing = refs.join(parents.where(F.col("v").isNotNull()).distinct(), "v", "left_anti")
        return missing.select("secid", F.lit(name).alias("problem"), F.col("v").alias("value"))

    return (
        problem("type", "security_type", types)
        .unionByName(problem("group", "security_group", groups))
        .unionByName(problem("board", "primary_boardid", boards))
    )


LISTING_ORPHANS_SQL = """
WITH t AS (SELECT security_type_name AS v FROM securitytype_snapshots WHERE load_date = (SELECT max(load_date) FROM securitytype_snapshots)),
g AS (SELECT name AS v FROM securitygroup_snapshots WHERE load_date = (SELECT max(load_date) FROM securitygroup_snapshots)),
b AS (SELECT boardid AS v FROM board_snapshots WHERE load_date = (SELECT max(load_date) FROM board_snapshots))
SELECT secid, 'type' AS problem, security_type AS value FROM securities
  WHERE security_type IS NOT NULL AND security_type NOT IN (SELECT v FROM t WHERE v IS NOT NULL)
UNION ALL SELECT secid, 'group', security_group FROM securities
  WHERE security_group IS NOT NULL AND security_group NOT IN (SELECT v FROM g WHERE v IS NOT NULL)
UNION ALL SELECT secid, 'board', primary_boardid FROM securities
  WHERE primary_boardid IS NOT NULL AND primary_boardid NOT IN (SELECT v FROM b WHERE v IS NOT NULL)
"""


def security_type_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Listed instruments per security type of the newest type dictionary, zero included."""
    configure(spark)
    types = snapshots.latest(read_table(spark, base, "securitytype_snapshots")).drop("load_date").distinct()
    per_type = types.groupBy("security_type_name").agg(F.min("security_group_name").alias("security_group_name"))
    securities = read_table(spark, base, "securities")
    counts = securities.groupBy(F.col("security_type").alias("security_type_name")).agg(
        F.count_distinct("secid").alias("n_securities"),
        F.count_distinct(F.when(flag_is_true(F.col("is_traded")), F.col("secid"))).alias("n_traded"),
    )
    return per_type.join(counts, "security_type_name", "left").select(
        "security_type_name", "security_group_name",
        F.coalesce("n_securities", F.lit(0)).cast("long").alias("n_securities"),
        F.coalesce("n_traded", F.lit(0)).cast("long").alias("n_traded"),
    )


def security_taxonomy(spark: SparkSession, base: str) -> DataFrame:
    """Types and collections per security group, groups without any included.

    Each child is aggregated to one row per group before the join, so a group with t types and
    c collections reports t and c (joining first would give t x c rows).
    """
    configure(spark)
    groups = snapshots.latest(read_table(spark, base, "securitygroup_snapshots")).select("id", "name").distinct()
    types = snapshots.latest(read_table(spark, base, "securitytype_snapshots")).select(
        F.col("id").alias("type_id"), F.col("security_group_name").alias("name")
    )
    collections = snapshots.latest(read_table(spark, base, "securitycollection_snapshots")).select(
        F.col("id").alias("collection_id"), F.col("security_group_id").alias("id")
    )
    n_types = groups.join(types, "name").groupBy("id").agg(F.count_distinct("type_id").alias("n_types"))
    n_collections = collections.groupBy("id").agg(F.count_distinct("collection_id").alias("n_collections"))
    per_group = groups.groupBy("id").agg(F.min("name").alias("group_name"))
    return per_group.join(n_types, "id", "left").join(n_collections, "id", "left").select(
        strict_int(F.col("id")).alias("group_id"), "group_name",
        F.coalesce("n_types", F.lit(0)).cast("long").alias("n_types"),
        F.coalesce("n_collections", F.lit(0)).cast("long").alias("n_collections"),
    )


def type_counts_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Security types per engine and group, with engine subtotals and a grand total."""
    configure(spark)
    types = snapshots.latest(read_table(spark, base, "securitytype_snapshots"))
    rolled = types.rollup("trade_engine_name", "security_group_name").agg(
        F.count_distinct("id").alias("n_types"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return rolled.select(
        F.col("trade_engine_name").alias("engine"), F.col("security_group_name").alias("group_name"),
        level.cast("int").alias("level"), "n_types",
    )


TYPE_COUNTS_ROLLUP_SQL = """
SELECT trade_engine_name AS engine, security_group_name AS group_name,
       CAST(CASE grouping(trade_engine_name, security_group_name) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       count(DISTINCT id) AS n_types
FROM securitytype_snapshots WHERE load_date = (SELECT max(load_date) FROM securitytype_snapshots)
GROUP BY ROLLUP (trade_engine_name, security_group_name)
"""


def _first_match(spark: SparkSession, base: str, table: str, key: str, *values: str) -> DataFrame:
    """(key, values) of a dictionary's newest snapshot. Of several rows with a key the first counts, in
    the order of all columns from left to right, nulls first."""
    newest = snapshots.latest(read_table(spark, base, table)).where(F.col(key).isNotNull())
    first = newest.groupBy(F.col(key).alias("_key")).agg(F.min(F.struct(*newest.columns)).alias("_row"))
    return first.select("_key", *[F.col(f"_row.{v}").alias(v) for v in values])


def publish_security_master(spark: SparkSession, base: str) -> DataFrame:
    """Write one row per listed instrument with its type, group, board, market and engine spelled out and
    what the feed says about it; values without a match are null, counts 0. Returns the table as written."""
    configure(spark)
    listing = read_table(spark, base, "securities").select(
        "secid", "shortname", "isin", "security_type", "security_group", "primary_boardid"
    )
    boards = _first_match(spark, base, "board_snapshots", "boardid", "board_title", "market_id", "engine_id")
    lookups = [
        ("security_type", _first_match(spark, base, "securitytype_snapshots", "security_type_name", "security_type_title")),
        ("security_group", _first_match(spark, base, "securitygroup_snapshots", "name", "title").withColumnRenamed("title", "group_title")),
        ("primary_boardid", boards),
        ("market_id", _first_match(spark, base, "market_snapshots", "id", "market_title")),
        ("engine_id", _first_match(spark, base, "engine_snapshots", "id", "title").withColumnRenamed("title", "engine_title")),
    ]
    for column, matches in lookups:
        listing = listing.join(matches, F.col(column) == F.col("_key"), "left").drop("_key")
    feed = read_feed(spark, base)
    facts = security_description_latest(spark, base).select("secid", "facevalue", "list_level")
    n_boards = _security_boards(feed).groupBy("secid").agg(F.count(F.lit(1)).alias("n_boards"))
    n_indices = _index_membership(feed).groupBy("secid").agg(F.count_distinct("index_secid").alias("n_indices"))
    for pages in (facts, n_boards, n_indices):
        listing = listing.join(pages, "secid", "left")
    return stored(
        listing.select(
            "secid", "shortname", "isin", F.col("security_type_title").alias("type_title"), "group_title", "board_title",
            "market_title", "engine_title", "facevalue", "list_level",
            *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_boards", "n_indices")],
        ),
        "security-master",
    )


# Size of the distinct-value sketches, as a power of two: exact up to that many values, within 1% beyond.
SKETCH_LOG_SIZE = 14


def approx_column_cardinality(spark: SparkSession, base: str) -> DataFrame:
    """Rows, nulls and distinct non-null values of every column of the instrument listing, in one pass."""
    configure(spark)
    securities = read_table(spark, base, "securities")
    # Sketches skip empty text, so each value gets a letter in front.
    value = lambda c: F.concat(F.lit("="), F.col(c).cast("string"))
    facts = [
        F.struct(
            F.lit(c).alias("column"), F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(c).isNull()).alias("n_null"),
            F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(value(c), SKETCH_LOG_SIZE)), F.lit(0)).alias("approx_distinct"),
        )
        for c in securities.columns
    ]
    return securities.agg(F.array(*facts).alias("facts")).select(F.inline("facts"))


def instrument_identity_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Listed instruments that are the same security: components linked by a shared ISIN or
    registration number (trimmed, case kept)."""
    configure(spark)
    checkpoint_root(spark)
    securities = read_table(spark, base, "securities").select("secid", "isin", "regnumber")
    isin = strip_white_space(F.col("isin"))
    reg = strip_white_space(F.col("regnumber"))
    links = securities.select("secid", F.concat(F.lit("isin:"), isin).alias("key")).where(isin != "").unionByName(
        securities.select("secid", F.concat(F.lit("reg:"), reg).alias("key")).where(reg != "")
    )
    components = connected_components(links, "secid", "key")
    sized = components.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return components.join(sized, "component").where(F.col("cluster_size") > 1).select(
        F.col("entity").alias("secid"), F.col("component").alias("cluster_id"), "cluster_size"
    )
