"""Session settings the library relies on, and where jobs keep their durable output."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings every job applies before it builds a plan.
REQUIRED_CONF = {
    # Feed attribute and column names are case-sensitive: attribute "K" must never fill column "k".
    "spark.sql.caseSensitive": "true",
    # Bodies are decoded with any charset the JVM knows; bytes without a character are then looked for.
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library depends on to a session and return it.

    The settings are also attached as job-local properties of the calling thread: the XML
    reader looks case sensitivity up on the executors, and in some plans (a parse after a
    shuffle, feeding a cached or written result) the session value did not reach it, which
    silently let attribute ``SECID`` fill a field declared ``secid``.
    """
    sc = spark.sparkContext
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
        if sc.getLocalProperty(key) != value:
            sc.setLocalProperty(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or else the session's own checkpoint folder.

    On a cluster the setting must name shared storage (HDFS, S3A, ...). Only a local-mode session
    with neither gets a fresh private folder, which then is the session's checkpoint folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="bronzelake-"))
        root = context.getCheckpointDir()
    elif context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def work_root(spark: SparkSession, job: str, *scope: str) -> str:
    """Stable output folder for one job over one input, under the checkpoint folder.

    The scope (typically the input folder) is hashed so that runs over different inputs never
    share partitions, while reruns over the same input replace their own output.
    """
    digest = hashlib.sha1("\x00".join(scope).encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/bronzelake/{job}/{digest}"
