"""Hilbert-curve shards: the curve itself, equal counts, and files that filters can skip."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skewkit.llm.sharding import curve_shards, document_shards, hilbert_index, write_shards


@pytest.mark.parametrize("dims, bits", [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_neighbouring_cells(spark, dims, bits):
    cells = spark.range(1 << (dims * bits))
    for i in range(dims):
        cells = cells.withColumn(f"x{i}", (F.shiftright("id", i * bits).bitwiseAND(F.lit((1 << bits) - 1))).cast("int"))
    names = [f"x{i}" for i in range(dims)]
    rows = cells.select(hilbert_index([F.col(n) for n in names], bits).alias("at"), *names).orderBy("at").collect()
    assert [r["at"] for r in rows] == list(range(1 << (dims * bits)))
    assert all(sum(abs(a[n] - b[n]) for n in names) == 1 for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stored_documents(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = document_shards(spark, folder).collect()
    texts = {r[0]: r[1] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
    counts = Counter(r["shard"] for r in rows)
    assert set(counts) == set(range(24)) and max(counts.values()) - min(counts.values()) <= 1
    slots = sorted((r["shard"], r["slot"]) for r in rows)
    assert slots == [(s, i) for s in range(24) for i in range(counts[s])]


def test_files_can_be_skipped_by_every_column(spark, tmp_path):
    rows = spark.range(20_000).select(
        F.col("id").alias("shard_id"), F.rand(1).alias("a"), F.concat(F.lit("src"), (F.rand(2) * 90 + 10).cast("int")).alias("b")
    )
    rows.write.parquet(str(tmp_path / "rows"))
    sharded = curve_shards(spark.read.parquet(str(tmp_path / "rows")), ["a", "b"], "shard_id", 16)
    write_shards(sharded, str(tmp_path / "shards"), 16)
    number = F.col("b").substr(4, 2).cast("int")
    spans = spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").agg(
        (F.max("a") - F.min("a")).alias("a"), (F.max(number) - F.min(number)).alias("b")
    )
    mean = spans.agg(F.avg("a"), F.avg("b")).first()
    assert mean[0] < 0.45 and mean[1] < 40


def test_odd_rows(spark):
    rows = [(1, None, 2.0, "x"), (1, None, 2.0, "x"), (None, "é", None, None), (3, "éa", 1.0, "c0")]
    docs = spark.createDataFrame(rows, "id long, name string, cell double, c9 string")
    found = curve_shards(docs, ["name", "cell"], "id", 3).collect()
    assert sorted(r["shard"] for r in found) == [0, 0, 1, 2] and len({(r["shard"], r["slot"]) for r in found}) == 4
    assert curve_shards(docs.limit(0), ["name", "cell"], "id", 3).collect() == []
