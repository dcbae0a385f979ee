"""Exact duplicates: groups against SQL, chained collisions, and the bucket directory."""

from __future__ import annotations

import os

import duckdb
import pytest

from skewkit.llm.exact_dedup import DOCUMENT_COPIES_SQL, copy_groups, document_copies, drop_copies, split_buckets

SCHEMA = "doc_id long, text string, __slot string, kept int"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stored_documents_match_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    found = document_copies(spark, folder)
    con = duckdb.connect()
    path = os.path.join(folder, "documents.parquet")
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    expected = con.sql(DOCUMENT_COPIES_SQL)
    assert found.columns == expected.columns
    assert sorted(map(tuple, found.collect())) == sorted(expected.fetchall())


@pytest.mark.parametrize("hash_bits", [0, 2, 64])
def test_colliding_texts_are_told_apart(spark, hash_bits):
    texts = [None, "", "A", "a", "É", "é", "b " * 70000, "B " * 70000, "c"] * 3
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r["id"]: (r["keep_id"], r["group_size"]) for r in copy_groups(docs, hash_bits=hash_bits).collect()}
    group = {0: 0, 1: 0, 2: 1, 3: 1, 4: 2, 5: 3, 6: 4, 7: 4, 8: 5}
    members = {g: [i for i in range(27) if group[i % 9] == g] for g in range(6)}
    assert found == {i: (max(members[group[i % 9]]), len(members[group[i % 9]])) for i in range(27)}
    left = drop_copies(docs, capacity=100, hash_bits=hash_bits)
    assert left.schema == docs.schema
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(max(m) for m in members.values())


def test_repeated_and_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "t", "a", 1), (1, "t", "a", 1), (None, "T", "b", 2), (None, "u", "c", 3)], SCHEMA)
    assert sorted(r["__slot"] for r in drop_copies(docs).collect()) == ["a", "c"]
    verdicts = sorted((str(r["id"]), str(r["keep_id"]), r["group_size"], r["kept"]) for r in copy_groups(docs).collect())
    assert verdicts == [("1", "1", 3, True), ("1", "1", 3, True), ("None", "1", 3, False), ("None", "None", 1, True)]
    assert drop_copies(docs.limit(0)).collect() == [] and copy_groups(docs.limit(0)).collect() == []


def test_only_overfull_buckets_split():
    assert split_buckets({}, 3, 10) == [0] * 8
    assert split_buckets({0: 9, 1: 9, 5: 4}, 3, 10) == [0, 1, 2, 2, 3, 3, 3, 3]
    assert split_buckets({3: 99}, 2, 10) == [0, 0, 1, 2]
