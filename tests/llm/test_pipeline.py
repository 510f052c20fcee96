from __future__ import annotations

import corpus_pipeline


def test_pipeline_on_dirty_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, total = docs.columns, docs.count()
    left = total
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd).cache()
        assert docs.columns == columns, name
        now = docs.count()
        assert now == left if name == "personal_data" else 0.5 * left < now < left, name
        left = now
    out = corpus_pipeline.run(spark, odd)
    assert out.count() == left < total and out.where("not decodes").count() == 0
    assert out.select("doc_id").distinct().count() == left
    spark.catalog.clearCache()
