"""The landed feed: one row per HTTP response, as the crawler wrote it.

A response can be landed twice; the copies are identical rows with the same ``doc_id``. Queries
that count responses count distinct ``doc_id`` values, and queries that emit one row per
response drop the copies on a narrow projection, after the heavy per-body work, so that bodies
are not shuffled just to be deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzelake.functions import urls
from bronzelake.tables import read_table

FEED_TABLE = "feed_responses"
# Bytes of files whose responses one task parses. Bodies take several times as much once they are read.
TASK_BYTES = 8 << 20
# Bytes of bodies whose rows one task extracts and sorts, which take several times as much.
BODY_BYTES = 32 << 20
# A shuffle into more partitions than this holds the rows it sends in memory.
_STREAMED_PARTITIONS = 200


def read_feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, FEED_TABLE)


def with_url_parts(feed: DataFrame) -> DataFrame:
    """Add endpoint, secid and query, derived from the url."""
    return (
        feed.withColumn("endpoint", urls.endpoint(F.col("url")))
        .withColumn("secid", urls.secid(F.col("url")))
        .withColumn("query", urls.url_query(F.col("url")))
    )


def succeeded(status: Column, body: Column) -> Column:
    """A fetch succeeded when the status is 2xx and the body holds at least one byte."""
    return urls.is_ok_status(status) & body.isNotNull() & (F.octet_length(body) > 0)


def fetch_day(ts: Column) -> Column:
    return F.to_date(ts)


def one_per_doc(df: DataFrame) -> DataFrame:
    """Keep one row per doc_id; landed copies are identical, so any copy will do."""
    return df.dropDuplicates(["doc_id"])


def input_bytes(df: DataFrame) -> int:
    """The size of the files that a table is read from; 0 if it comes from none."""
    context = df.sparkSession.sparkContext
    jvm, conf = context._jvm, context._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)) for f in df.inputFiles()]
    return sum(path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths)


def tasks_for(n_bytes: int, task_bytes: int) -> int:
    """A task for every ``task_bytes``; once there are as many as a shuffle streams to, they first grow fourfold."""
    return max(min(_STREAMED_PARTITIONS, n_bytes // task_bytes), n_bytes // (4 * task_bytes))


def spread_documents(responses: DataFrame, n_bytes: int = 0) -> DataFrame:
    """Deal responses out before a heavy parse: to two tasks per core, or more where the input is large.

    Parsing costs CPU per byte, and the rows of a task are sorted once they are parsed. Scans are split by
    row groups, so a few large ones would be parsed by a few tasks that need memory in proportion. Only
    the sizes of files are looked at; nothing is computed to find out. Bodies that resemble each other make
    small files, so a caller that knows the size of all bodies gives it as ``n_bytes``.

    Responses are dealt by a hash of everything but the body. To deal them in turn, Spark would first sort
    those of each scan task, bodies included, in memory.
    """
    if responses.isStreaming:
        return responses
    want = 2 * responses.sparkSession.sparkContext.defaultParallelism
    tasks = max(want, input_bytes(responses) // TASK_BYTES, tasks_for(n_bytes, BODY_BYTES))
    return responses.repartition(tasks, *[c for c in responses.columns if c != "body"])
