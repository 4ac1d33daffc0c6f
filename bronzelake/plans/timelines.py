"""What changed between successive pages of an instrument: its attributes and its index memberships.

Pages are compared with the one before them inside buckets of a day (``operators.sequences``), so an
instrument that is fetched far more often than others does not end up in one task. Only changes are
then ordered per attribute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bronzelake.functions.casting import strict_date
from bronzelake.operators.durable import stored
from bronzelake.operators.sequences import numbered, with_previous
from bronzelake.plans.instruments import DESCRIPTION_ATTRIBUTES, INDEX_ATTRIBUTES, valid_pages
from bronzelake.session import configure
from bronzelake.sources.envelope import ATTRIBUTE
from bronzelake.sources.feed import one_per_doc, read_feed

_ORDER = ("fetched_at", "doc_id")


def security_attribute_history(spark: SparkSession, base: str) -> DataFrame:
    """One row per version of each instrument attribute: a run of successive specification pages that
    give the name the same value. A page without the name ends the run."""
    configure(spark)
    pages = valid_pages(read_feed(spark, base), "security", "description", DESCRIPTION_ATTRIBUTES, no_query=True, require_rows=True)
    return attribute_versions(one_per_doc(pages))


def attribute_versions(pages: DataFrame) -> DataFrame:
    """Versions of the name/value ``rows`` of ``pages(secid, doc_id, fetched_at, rows)``."""
    name_of = lambda r: r.getField(ATTRIBUTE + "name")
    last_value = lambda n: F.element_at(F.filter("rows", lambda r: name_of(r) == n), -1).getField(ATTRIBUTE + "value")
    names = F.array_distinct(F.filter(F.transform("rows", name_of), lambda n: n.isNotNull()))
    attributes = F.transform(names, lambda n: F.struct(n.alias("name"), last_value(n).alias("value")))
    pages = stored(pages.select("secid", *_ORDER, attributes.alias("attributes")), "attributes")
    placed = numbered(pages, ["secid"], F.to_date("fetched_at"), _ORDER, "place")
    placed = with_previous(placed, "secid", F.to_date("fetched_at"), _ORDER, "attributes", "before")

    before = F.coalesce("before", F.array().cast(pages.schema["attributes"].dataType))
    begun = F.transform(F.array_except("attributes", before), lambda a: F.struct(a["name"], a["value"], F.lit(True).alias("is_there")))
    gone = F.array_except(F.transform(before, lambda a: a["name"]), F.transform("attributes", lambda a: a["name"]))
    gone = F.transform(gone, lambda n: F.struct(n.alias("name"), F.lit(None).cast("string").alias("value"), F.lit(False).alias("is_there")))
    changes = placed.select("secid", *_ORDER, "place", F.inline(F.concat(begun, gone)))

    following = Window.partitionBy("secid", "name").orderBy("place")
    pages_of = placed.groupBy("secid").agg(F.max("place").alias("n"))
    versions = changes.withColumns({"valid_to": F.lead("fetched_at").over(following), "end": F.lead("place").over(following)})
    return versions.where("is_there").join(pages_of, "secid").select(
        "secid", "name", F.col("doc_id").alias("from_doc_id"), "value", F.col("fetched_at").alias("valid_from"), "valid_to",
        (F.coalesce("end", F.col("n") + 1) - F.col("place")).alias("n_pages"),
    )


def index_membership_changes(spark: SparkSession, base: str) -> DataFrame:
    """When instruments joined or left an index, as seen between successive index-membership pages."""
    configure(spark)
    pages = valid_pages(read_feed(spark, base), "security_indices", "indices", INDEX_ATTRIBUTES, no_query=True, require_rows=False)
    return membership_changes(one_per_doc(pages))


def membership_changes(pages: DataFrame) -> DataFrame:
    """Indices joined and left between successive ``pages(secid, doc_id, fetched_at, rows)``. Rows count on
    the day the page was fetched; a page without rows means no membership."""
    day = F.to_date("fetched_at")
    field = lambda r, name: r.getField(ATTRIBUTE + name)

    def holds(r):
        since, till = strict_date(field(r, "FROM")), strict_date(field(r, "TILL"))
        return field(r, "SECID").isNotNull() & F.coalesce(since <= day, F.lit(False)) & F.coalesce(till >= day, F.lit(True))

    members = F.array_distinct(F.transform(F.filter("rows", holds), lambda r: field(r, "SECID")))
    members = F.coalesce(members, F.array().cast("array<string>"))
    seen = pages.select("secid", *_ORDER, F.struct(members.alias("members"), "fetched_at").alias("page"))
    pairs = with_previous(stored(seen, "memberships"), "secid", day, _ORDER, "page", "before").where("before is not null")
    changed = lambda name, a, b: F.transform(F.array_except(a, b), lambda i: F.struct(i.alias("index_secid"), F.lit(name).alias("change")))
    now, then = F.col("page.members"), F.col("before.members")
    return pairs.select(
        "secid", "doc_id", "fetched_at", "before", F.inline(F.concat(changed("joined", now, then), changed("left", then, now)))
    ).select(
        "secid", "index_secid", "doc_id", "change", F.col("fetched_at").alias("observed_at"), F.col("before.fetched_at").alias("prev_seen_at")
    )
