"""The whole way from documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    count = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, medium_dir).cache()
        assert kept.columns == docs.columns, name
        assert 0.5 * docs.count() < kept.count() <= docs.count(), name
        docs = kept
    assert docs.count() < count
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, medium_dir)
    assert pieces.select("doc_id").distinct().count() == docs.count()


def test_stages_on_odd_rows(spark, small_dir):
    # Made-up rows: nulls everywhere, repeated rows and repeated ids.
    rows = [(1, "a text. with words.", "en", "s", 5)] * 3 + [(None, None, None, None, None)] * 2 + [(1, "", "en", "s", 0)]
    schema = spark.read.parquet(f"{small_dir}/documents.parquet").schema
    for table in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, table, small_dir).count() <= len(rows)
