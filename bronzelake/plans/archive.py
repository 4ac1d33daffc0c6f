"""An archive of landed responses that holds every distinct body once.

Most fetches of a page bring the bytes of the fetch before. The archive keeps one row per response with
the digest of its body, and each body under its digest, so it takes less space and still gives back
every response byte for byte. Archives only grow: responses they hold already are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzelake.operators.durable import stored
from bronzelake.operators.lake import exists
from bronzelake.session import configure, work_root
from bronzelake.sources.datasets import one_response_per_doc
from bronzelake.sources.feed import one_per_doc, read_feed

_DIGEST = "body_sha256"


def add_to_archive(responses: DataFrame, root: str) -> None:
    """Add the responses that the archive below ``root`` does not hold yet.

    Bodies are written before the responses that refer to them, so a stopped run leaves no response
    without its body and can simply be repeated. Digests are compared first; only bodies that are new to
    the archive are read again, one for each digest.
    """
    spark = responses.sparkSession
    references, bodies = f"{root}/responses", f"{root}/bodies"
    new = one_per_doc(responses.withColumn(_DIGEST, F.sha2("body", 256)).drop("body"))
    if exists(spark, references):
        new = new.join(spark.read.parquet(references).select("doc_id"), "doc_id", "left_anti")
    new = stored(new, "new-responses")
    if exists(spark, references) and new.isEmpty():
        return
    owners = new.where(F.col(_DIGEST).isNotNull()).groupBy(_DIGEST).agg(F.min("doc_id").alias("doc_id"))
    if exists(spark, bodies):
        owners = owners.join(spark.read.parquet(bodies).select(_DIGEST), _DIGEST, "left_anti")
    owned = one_response_per_doc(responses).select("doc_id", "body").join(stored(owners, "new-bodies"), "doc_id")
    owned.select(_DIGEST, "body").write.mode("append").parquet(bodies)
    new.write.mode("append").parquet(references)


def restored(spark: SparkSession, root: str) -> DataFrame:
    """All archived responses as they were landed, one row per doc_id, with the body as last column."""
    references = spark.read.parquet(f"{root}/responses")
    return references.join(spark.read.parquet(f"{root}/bodies"), _DIGEST, "left").drop(_DIGEST)


def archive_responses(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Archive the whole feed and report each distinct body: the response that had it first, its size, how
    many responses share it and when it was last fetched. The report is taken from the restored responses."""
    configure(spark)
    root = root or work_root(spark, "response_archive", base)
    add_to_archive(read_feed(spark, base), root)
    back = restored(spark, root).where("body is not null")
    narrow = back.select("doc_id", "fetched_at", F.sha2("body", 256).alias(_DIGEST), F.octet_length("body").cast("long").alias("n_bytes"))
    return narrow.groupBy(_DIGEST, "n_bytes").agg(
        F.min_by("doc_id", F.struct("fetched_at", "doc_id")).alias("body_doc_id"),
        F.count(F.lit(1)).alias("n_responses"), F.max("fetched_at").alias("last_fetched_at"),
    ).select("body_doc_id", "n_bytes", "n_responses", "last_fetched_at")
