"""The stages run one after another over the sample tables and keep what they should."""

import corpus_pipeline
from bronzelake.operators.durable import stored


def test_stages_keep_columns_and_pass_rows_on(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, base))
        if name != "packing":
            assert docs.columns == columns
        if name in ("quality", "near_duplicates"):
            assert left * 0.5 < docs.count() < left
            left = docs.count()
        if name == "secrets":
            assert docs.count() == left
    assert docs.agg({"doc_tokens": "min"}).first()[0] > 0
