"""Column profile of the newest dictionary snapshots, checked cell by cell in plain Python."""

import os

import pytest

from bronzelake.plans import quality
from bronzelake.tables import DICTIONARIES, read_table, value_columns


def _brute_force_profile(spark, base):
    out = {}
    for d in DICTIONARIES:
        rows = read_table(spark, base, d.table).collect()
        if not rows:
            continue
        newest = max(r["load_date"] for r in rows)
        snap = [r for r in rows if r["load_date"] == newest]
        for c in value_columns(read_table(spark, base, d.table)):
            values = [r[c] for r in snap]
            present = [v for v in values if v is not None]
            out[(d.name, c)] = (
                len(values),
                len(values) - len(present),
                sum(1 for v in present if v == ""),
                len(set(present)),
                max((len(v) for v in present), default=None),
            )
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_column_profile_matches_brute_force(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    got = {
        (r["dictionary"], r["column"]): (r["n_rows"], r["n_null"], r["n_empty"], r["n_distinct"], r["max_length"])
        for r in quality.column_profile(spark, base).collect()
    }
    assert got == _brute_force_profile(spark, base)
