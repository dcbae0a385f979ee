"""The corpus pipeline: every stage keeps the documents' columns and takes effect."""

from __future__ import annotations

import corpus_pipeline


def test_stages_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    sizes = [docs.count()]
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), "stage")
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] > 0 and sizes[4] > 0
    last = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert last.filter("size(token_ids) = 0").isEmpty() and last.count() == sizes[4]
