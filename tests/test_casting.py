from pyspark.sql import functions as F

from bronzelake.functions import casting


def test_text_with_white_space_is_not_a_value(spark):
    df = spark.createDataFrame([("12",), ("12\n",), (" 12",), ("2026-01-02",), ("2026-01-02\n",)], "t string")
    t = F.col("t")
    got = df.select(casting.strict_int(t), casting.strict_double(t), casting.strict_date(t).cast("string")).collect()
    assert [tuple(r) for r in got] == [(12, 12.0, None), (None,) * 3, (None,) * 3, (None, None, "2026-01-02"), (None,) * 3]
