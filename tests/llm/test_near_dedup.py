"""Near-duplicate groups against a brute-force comparison of all pairs of small texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skewkit.llm.components import components
from skewkit.llm.near_dedup import document_groups, drop_near_duplicates, min_max_signature, near_duplicate_groups
from skewkit.llm.words import mix, shingle_hashes, word_hashes

SCHEMA = "doc_id long, text string, kept string"


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", low)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    sets = {i: shingle_set(t) for i, t in rows}
    having: dict[tuple[str, ...], list[int]] = {}
    for i, own in sets.items():
        for shingle in own:
            having.setdefault(shingle, []).append(i)
    common = Counter(pair for ids in having.values() for pair in combinations(sorted(ids), 2))
    group = {i: i for i in sets}
    for (i, j), n in common.items():
        if 100 * n >= 75 * (len(sets[i]) + len(sets[j]) - n) and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = {k: low if g == high else g for k, g in group.items()}
    return group


def made_up_rows() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = rng.choices(vocabulary, k=30)
    rows: list[tuple[int, str | None]] = []
    for base in range(25):
        words = rng.choices(vocabulary, k=rng.randint(20, 200))
        if base % 3 == 0:
            words = words[:15] + passage + words[15:]
        for _ in range(rng.randint(1, 9)):
            rows.append((len(rows), " ".join(words)))
            words = list(words)
            for _ in range(max(1, len(words) // 60)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    odd = [None, "", " \t\n", "One two", "one  TWO", "one two three", "é é é é é É", "x " * 4000, "x " * 9000]
    rows += [(len(rows) + i, t) for i, t in enumerate(odd)]
    rng.shuffle(rows)
    return rows


def test_words_split_at_ascii_white_space_and_text_ends():
    texts = ["a b", "b", None, "", "A\x0bb\x1cc", "b "]
    hashes, at = word_hashes(pa.array(texts))
    assert np.diff(at).tolist() == [2, 1, 0, 0, 2, 1]
    assert hashes[1] == hashes[2] == hashes[5] and hashes[0] == hashes[3]
    long = "ab " * 900_000 + "z" * 1_500_000
    hashes, at = word_hashes(pa.array(["q", long]))
    assert np.diff(at).tolist() == [1, 900_001] and len(set(hashes[1:-1].tolist())) == 1


def test_shingle_hashes_are_equal_exactly_for_equal_runs():
    texts = [t for _, t in made_up_rows()]
    runs, at = shingle_hashes(pa.array(texts), 5)
    sets = [set(runs[at[i] : at[i + 1]].tolist()) for i in range(len(texts))]
    words = [shingle_set(t) for t in texts]
    assert [len(s) for s in sets] == [len(w) for w in words]
    assert len(set().union(*sets)) == len(set().union(*words))


def test_signature_agreement_estimates_jaccard():
    items = mix(np.arange(3000, dtype=np.uint64) + np.uint64(7))
    a, b = items[:2000], items[500:2500]
    agreement = (min_max_signature(a) == min_max_signature(b)).mean()
    assert abs(agreement - 1500 / 2500) < 0.12


def test_groups_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)
    found = near_duplicate_groups(docs).collect()
    expected = brute_force(rows)
    assert {r["id"]: r["component_id"] for r in found} == expected
    assert {r["id"]: r["n_shingles"] for r in found} == {i: len(shingle_set(t)) for i, t in rows}
    assert all(r["kept"] == (r["id"] == r["component_id"]) for r in found)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(set(expected.values()))


def test_repeated_and_missing_ids_and_empty_table(spark):
    same = "one two three four five six"
    docs = spark.createDataFrame([(3, same, "a"), (3, same, "a"), (1, same, None), (None, same, "b")], SCHEMA)
    rows = {(r["id"], r["component_id"], r["kept"]) for r in near_duplicate_groups(docs).collect()}
    assert rows == {(3, 1, False), (1, 1, True), (None, None, True)}
    assert near_duplicate_groups(docs.limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 80)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {80: 80, 90: 80}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_stored_documents(spark, request, folder):
    folder = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    found = document_groups(spark, folder).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == brute_force([tuple(r) for r in docs])
