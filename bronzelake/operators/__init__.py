"""Operators the DataFrame API lacks, composed from built-ins: as-of snapshot selection,
skew-safe sequence comparison, connected components and the partitioned lake writer."""
