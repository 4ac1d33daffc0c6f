"""Structured Streaming jobs over responses as they land: status monitor, quarantine, ingest."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def event_time(ts_ntz: Column) -> Column:
    """A wall-clock timestamp (without time zone) as an instant read in UTC.

    Watermarks need instants; reading the wall clock as UTC keeps hour windows aligned with the
    wall-clock hours whatever the session time zone.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), ts_ntz))


def wall_clock(instant: Column) -> Column:
    """Inverse of ``event_time``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())
