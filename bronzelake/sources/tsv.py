"""Tab-separated dictionary files: one header line, LF endings, no quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """All-string table from a tab-separated file with a header line.

    Empty fields become null; every other field is kept exactly (edge spaces and Cyrillic
    included), because quoting is off and white space is not trimmed.
    """
    return (
        spark.read.option("header", "true")
        .option("sep", "\t")
        .option("quote", "")
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )
