"""Find secrets in texts and tell live-looking ones from widely copied examples.

Every text is searched for assignments of credentials, access keys, long hexadecimal strings and
opaque tokens. The values found are then counted over the whole corpus: how many distinct owners
and how many distinct repositories have each value? A value that many owners share is an example from
some tutorial; one that few have looks live, in however many of their repositories it occurs. An opaque token counts as a
secret only on that evidence; the other kinds always do.

Only hashes of values leave the text scan, with one narrow row per match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bronzelake.operators.durable import stored

# Kind, pattern, group that holds the value, shortest value. Order matters where spans start together.
_ASSIGN = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_KINDS = (
    ("assign", _ASSIGN, 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
    (
        "opaque",
        r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{24,}",
        0,
        24,
    ),
)
BASE_KINDS = ("assign", "access", "hex")
WIDELY_COPIED_OWNERS = 3


def _matches(pattern: str, group: int) -> Column:
    """Of each match: characters since the last one, its length, its value's length and hash."""
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
    zipped = F.arrays_zip(F.split("text", pattern, -1).alias("gap"), found.alias("found"), values.alias("value"))
    facts = F.transform(
        F.filter(zipped, lambda m: m["found"].isNotNull()),
        lambda m: F.struct(
            F.char_length(m["gap"]).alias("gap"),
            F.char_length(m["found"]).alias("length"),
            F.char_length(m["value"]).alias("value_length"),
            F.xxhash64(m["value"]).alias("value"),
        ),
    )
    return F.when(F.col("text").rlike(pattern), facts)


def _any_match() -> Column:
    texts = [F.col("text").rlike(pattern) for _, pattern, _, _ in _KINDS]
    return F.coalesce(texts[0] | texts[1] | texts[2] | texts[3], F.lit(False))


def secret_spans(docs: DataFrame, repository: str = "source") -> DataFrame:
    """One row per row of ``docs``, with the secrets found in its whole text.

    Returns row_id, doc_id, row_key (a hash of doc_id and text) and spans: an array of (start, kind
    number, end, kind, live, repositories), sorted, in code points from 0 with the end excluded. ``live``
    is false for values that WIDELY_COPIED_OWNERS or more owners share, and ``repositories`` tells how many
    repositories hold the value. The owner of a repository is what precedes the first slash in its name.
    Null and empty texts have no spans; a null repository counts as one of its own.
    """
    found = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row_id"),
            "doc_id",
            F.xxhash64("doc_id", "text").alias("row_key"),
            F.coalesce(F.col(repository), F.lit("")).alias("repository"),
            F.array(*[_matches(pattern, group) for _, pattern, group, _ in _KINDS]).alias("kinds"),
        ),
        "matches",
    )
    matches = (
        found.select("row_id", "repository", F.posexplode("kinds").alias("kind", "matches"))
        .select("row_id", "repository", "kind", F.posexplode("matches").alias("place", "match"))
        .select("row_id", "repository", "kind", "place", "match.*")
    )
    so_far = Window.partitionBy("row_id", "kind").orderBy("place")
    shortest = F.element_at(F.array(*[F.lit(n) for *_, n in _KINDS]), F.col("kind") + 1)
    spans = stored(
        matches.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
        .where(F.col("value_length") >= shortest)
        .select("row_id", "repository", "kind", (F.col("end") - F.col("length")).alias("start"), "end", "value"),
        "spans",
    )
    by_owner = spans.select("value", "repository").distinct().groupBy("value", F.substring_index("repository", "/", 1)).count()
    spread = by_owner.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("count").alias("repositories"))
    judged = spans.join(spread, "value").withColumn("live", F.col("owners") < WIDELY_COPIED_OWNERS)
    opaque = len(BASE_KINDS)
    judged = judged.where((F.col("kind") < opaque) | F.col("live"))
    name = F.element_at(F.array(*[F.lit(kind) for kind, *_ in _KINDS]), F.col("kind") + 1)
    of_row = judged.groupBy("row_id").agg(
        F.array_sort(
            F.collect_list(F.struct("start", F.col("kind").alias("order"), "end", name.alias("kind"), "live", "repositories"))
        ).alias("spans")
    )
    joined = found.select("row_id", "doc_id", "row_key").join(of_row, "row_id", "left")
    return joined.withColumn("spans", F.coalesce("spans", F.array().cast(of_row.schema["spans"].dataType)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every text of the ``documents`` table: counts by kind, all spans, how many look live
    and how many have a value that other repositories hold too."""
    found = secret_spans(spark.read.parquet(f"{base}/documents.parquet"))
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    plain = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(plain), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("spans", lambda s: s["repositories"] > 1)).cast("long").alias("n_shared"),
    )


def redacted(docs: DataFrame, repository: str = "source") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by [SECRET], or [EXAMPLE] if widely copied.

    Overlapping spans are replaced as one. Only texts in which a pattern occurs take part in a join.
    ``n_chars``, where present, follows the new text.
    """
    spans = secret_spans(docs, repository).where(F.size("spans") > 0).groupBy("row_key").agg(
        F.first("spans").alias("_spans")
    ).withColumnRenamed("row_key", "_key_found")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    replaced = F.aggregate(
        "_spans",
        start,
        lambda done, s: F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(
                s["start"] >= done["at"],
                F.concat(
                    done["out"],
                    F.substring("text", (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")),
                    F.when(s["live"], "[SECRET]").otherwise("[EXAMPLE]"),
                ),
            ).otherwise(done["out"]).alias("out"),
        ),
        lambda done: F.concat(done["out"], F.substring("text", (done["at"] + 1).cast("int"), F.lit(2**31 - 1))),
    )
    suspects = docs.where(_any_match()).withColumn("_row_key", F.xxhash64("doc_id", "text"))
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(replaced)
    changed = suspects.join(spans, F.col("_row_key") == F.col("_key_found"), "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return docs.where(~_any_match()).unionByName(changed.select(*docs.columns))
