"""Mixes: totals per source, bounded repeats, and text that is really taken."""

from __future__ import annotations

import re

import numpy as np
import pytest

from skewkit.llm.mixing import document_mix, draw_shards, mix_sources, mixed_documents, permute, targets


def test_targets_share_what_capped_sources_leave():
    assert targets([100, 100, 100], [3, 1, 2], 1.5, 2) == [200.0, pytest.approx(250 / 3), pytest.approx(500 / 3)]
    assert targets([10, 0], [1, 1], 1.5, 2) == [15.0, 0.0] and targets([], [], 1.5, 2) == []


def test_any_task_can_draw_its_own_shards():
    # 2 ** 40 slots make 16 million shards.
    slots = np.array([3 << 38, 0, 1 << 38, 5])
    some = list(draw_shards(slots, 1 << 16, 4, 9_000_000, 9_000_003))
    assert [s for s, _, _ in some] == [9_000_000, 9_000_001, 9_000_002]
    for (_, before, counts), (_, after, _) in zip(some, some[1:]):
        assert (before + counts).tolist() == after.tolist() and counts.sum() == 1 << 16
        assert abs(counts[0] / (1 << 16) - 0.75) < 0.02
    alone = next(draw_shards(slots, 1 << 16, 4, 9_000_001, 9_000_002))
    assert [x.tolist() for x in alone[1:]] == [x.tolist() for x in some[1][1:]]
    assert list(draw_shards(np.zeros(2, np.int64), 30, 1)) == []


def test_draws_add_up_and_permutations_are_complete():
    slots = np.array([100, 0, 7])
    drawn = np.array([counts for _, _, counts in draw_shards(slots, 30, 1)])
    assert drawn.sum(axis=0).tolist() == [100, 0, 7] and drawn.sum(axis=1).tolist() == [30, 30, 30, 17]
    for size in (1, 2, 5, 64, 1000):
        assert sorted(permute(np.arange(size), size, 3).tolist()) == list(range(size))
    assert permute(np.arange(1000), 1000, 3).tolist() != permute(np.arange(1000), 1000, 4).tolist()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stored_documents(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = document_mix(spark, folder).collect()
    texts = {r[0]: r[1] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    assert {r["doc_id"]: r["size"] for r in rows} == {
        i: len(re.findall("[^\x20\x09-\x0d]+", t or "")) for i, t in texts.items()
    }
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    groups: dict[tuple[int, float], int] = {}
    for r in rows:
        key = (r["source_size"], r["target"])
        groups[key] = groups.get(key, 0) + r["taken"]
    # Half a block of rounding, and a source's last block may be short.
    assert all(abs(taken - target) <= 192 for (_, target), taken in groups.items())
    assert sorted(map(tuple, document_mix(spark, folder).collect())) == sorted(map(tuple, rows))


def test_the_mix_does_not_hang_on_how_the_input_is_split(spark):
    rows = [(i, " ".join(f"w{j}" for j in range(i % 50 + 1)), "ab"[i % 2]) for i in range(300)]
    rows += rows[:3]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixes = [mixed_documents(docs.repartition(n), block_words=20).collect() for n in (1, 7)]
    assert sorted(map(tuple, mixes[0])) == sorted(map(tuple, mixes[1]))


def test_mixed_documents_hold_the_words_taken(spark):
    words = [f"w{i}" for i in range(1000)]
    rows = [(i, "\n".join(words[i : i + 90]), "ab"[i % 2], "z") for i in range(60)]
    rows += [(None, None, None, None), (5, "", "a", "z"), (5, " ".join(words), None, "q"), (5, " ".join(words), None, "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    mixed = mixed_documents(docs, block_words=20)
    assert mixed.columns == docs.columns
    found = mixed.collect()
    taken = sum(len(r["text"].split()) for r in found)
    assert abs(taken - 1.5 * sum(len((r[1] or "").split()) for r in rows)) < 60
    whole = {(r[0], r[2]): r[1] for r in rows}
    for r in found:
        assert all(part in whole[r["doc_id"], r["source"]] for part in r["text"].split("\n"))
    assert mixed_documents(docs.limit(0)).collect() == []
    pieces = mix_sources(docs, block_words=20).pieces
    assert pieces.groupBy("shard", "slot").sum("n_words").filter("`sum(n_words)` > 20").isEmpty()
