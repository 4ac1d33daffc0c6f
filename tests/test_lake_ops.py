"""Lake operations on hand-made loads: partition replacement, point-in-time reads, resume and
retention. All XML bodies here are made up for the test."""

import datetime as dt

from bronzelake.operators import lake, snapshots
from bronzelake.operators.lake import LakeLayout, read_dataset, retired_folders
from bronzelake.plans.lake import expire_partitions, load_documents, quarantined, resume_load, store_snapshots
from bronzelake.sources.bronze import read_bronze_range
from test_envelope import responses


def _doc(keys, extra=False):
    cols = '<column name="k"/><column name="v"/>' + ('<column name="w"/>' if extra else "")
    rows = "".join(f'<row k="{k}" v="v{k}"' + (f' w="w{k}"' if extra else "") + "/>" for k in keys)
    return f'<r><data id="items"><metadata><columns>{cols}</columns></metadata><rows>{rows}</rows></data></r>'


def _load(spark, layout, day, keys, extra=False):
    when = dt.datetime.combine(day, dt.time(12))
    body = _doc(keys, extra) if keys else '<r><data id="items"><metadata><columns><column name="k"/></columns></metadata><rows/></data></r>'
    return load_documents(spark, responses(spark, [(f"d-{day}-{len(keys)}-{extra}", 200, body)], when), layout).collect()


def test_snapshot_sequence(spark, scratch):
    layout = LakeLayout(scratch)
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    _load(spark, layout, d1, ["1", "2", "3"])
    _load(spark, layout, d2, ["1", "2"])
    _load(spark, layout, d2, ["2", "4"], extra=True)
    assert _load(spark, layout, d2, []) == []
    bronze = read_dataset(spark, layout, "items")
    got = sorted((r.load_date, r.k, r.w) for r in bronze.collect())
    assert got == [(d1, "1", None), (d1, "2", None), (d1, "3", None), (d2, "2", "w2"), (d2, "4", "w4")]
    as_of = snapshots.as_of(bronze, "2024-01-05")
    assert sorted(r.k for r in as_of.collect()) == ["2", "4"]
    retired = {r.folder.removeprefix(layout.dataset("items") + "/").split("/")[0] for r in retired_folders(spark, layout).where("folder like '%items%'").collect()}
    assert retired == {"load_date=2024-01-02"}


def test_reading_a_range_of_dates(spark, scratch):
    rows = [(str(i), dt.date(2024, 1, i)) for i in (1, 2, 3)]
    spark.createDataFrame(rows, "k string, load_date date").write.partitionBy("load_date").parquet(scratch + "/items")
    only = read_bronze_range(spark, scratch + "/items", "2024-01-02", "2024-01-02")
    assert [r.k for r in only.collect()] == ["2"]
    assert len(only.inputFiles()) == 3 and "PartitionFilters: [isnotnull(load_date" in only._jdf.queryExecution().toString()


def test_resume_finishes_a_stopped_load(spark, scratch):
    day = dt.date(2024, 3, 1)
    when = dt.datetime.combine(day, dt.time(8))
    a = '<r><data id="a"><metadata><columns><column name="x"/></columns></metadata><rows><row x="1"/><row x="2"/></rows></data></r>'
    b = '<r><data id="b"><metadata><columns><column name="y"/></columns></metadata><rows><row y="1"/><row y="2"/></rows></data></r>'
    feed = responses(spark, [("d1", 200, a), ("d2", 200, b)], when)
    layout = LakeLayout(scratch)
    load_documents(spark, feed, layout, only={("a", day)})
    first = {r.load_id for r in lake.current_loads(spark, layout).where("dataset_id = 'a'").collect()}
    # Rows of b without a manifest row, as a stopped write leaves them.
    half = spark.createDataFrame([("1", day)], "y string, load_date date")
    lake.write_partitions(half, layout.dataset("b"), lake.new_load_id())
    manifest = sorted((r.dataset_id, r.n_rows) for r in resume_load(spark, feed, layout, day).collect())
    assert manifest == [("a", 2), ("b", 2)]
    assert sorted(r.y for r in read_dataset(spark, layout, "b").collect()) == ["1", "2"]
    assert {r.load_id for r in lake.current_loads(spark, layout).where("dataset_id = 'a'").collect()} == first
    # The same number of rows with another value is not the same content.
    changed = responses(spark, [("d1", 200, a.replace('x="1"', 'x="9"')), ("d2", 200, b)], when)
    resume_load(spark, changed, layout, day)
    assert sorted(r.x for r in read_dataset(spark, layout, "a").collect()) == ["2", "9"]


def test_a_clean_reload_empties_the_quarantine(spark, scratch):
    day, layout = dt.date(2024, 5, 1), LakeLayout(scratch)
    when = dt.datetime.combine(day, dt.time(8))
    other = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(8))
    load_documents(spark, responses(spark, [("d0", 200, _doc(["1"]))], other), layout)
    assert quarantined(spark, layout).count() == 0
    load_documents(spark, responses(spark, [("d1", 500, _doc(["1"]))], when), layout)
    assert [r.doc_id for r in quarantined(spark, layout).collect()] == ["d1"]
    load_documents(spark, responses(spark, [("d1", 200, _doc(["1"]))], when), layout)
    assert quarantined(spark, layout).count() == 0


def test_expire_keeps_newest_partitions(spark, scratch):
    layout = LakeLayout(scratch)
    rows = [(str(i), dt.date(2024, 1, 1) + dt.timedelta(days=i)) for i in range(5)]
    store_snapshots(spark, spark.createDataFrame(rows, "k string, load_date date"), layout, "items")
    first = expire_partitions(spark, layout, 3).collect()[0]
    assert (first.n_kept, first.n_removed, first.oldest_kept) == (3, 2, dt.date(2024, 1, 3))
    assert expire_partitions(spark, layout, 3).collect()[0].n_removed == 0
    assert sorted(r.k for r in read_dataset(spark, layout, "items").collect()) == ["2", "3", "4"]
    assert retired_folders(spark, layout).count() == 2
