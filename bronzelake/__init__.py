"""Turn self-describing, multi-table XML reference-data feeds into a queryable data lake on Spark.

The feed is a stream of landed HTTP responses. Each body is an XML envelope whose ``data``
children are datasets: ``metadata/columns/column/@name`` declares the ordered columns and each
``rows/row`` element is a record whose values are its attributes. This package decodes and
validates the responses, discovers each dataset's columns from the payload, and either exposes
the datasets as Spark tables (catalog mode) or writes them as date-partitioned all-string Parquet
snapshots (lake mode). On top of the snapshots it offers point-in-time reads, typed views,
hierarchy joins, summaries, change data capture and integrity checks.
"""

from bronzelake.session import configure, work_root

__all__ = ["configure", "work_root"]
