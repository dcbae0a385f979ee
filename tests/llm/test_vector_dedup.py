"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from skewkit.llm import vector_dedup
from skewkit.llm.vector_dedup import banding, near_duplicate_vectors, vector_groups

SCHEMA = "vec_id long, embedding array<double>, component_id string"


def brute_force(rows: list[tuple[int, list | None]]) -> dict[int, tuple[int, int]]:
    """Number of links and least reachable id by id."""
    links: dict[int, set[int]] = {i: set() for i, _ in rows}
    whole = [(i, np.array(v, float)) for i, v in rows if v and None not in v]
    whole = [(i, v / np.abs(v).max()) for i, v in whole if np.isfinite(v).all() and v.any()]
    whole = [(i, v / np.linalg.norm(v)) for i, v in whole]
    for i, v in whole:
        links[i] = {j for j, w in whole if j != i and len(v) == len(w) and v @ w >= 0.95}
    group = {i: i for i in links}
    for _ in links:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
    return {i: (len(links[i]), group[i]) for i in links}


def found(table) -> dict[int, tuple[int, int]]:
    return {r[0]: (r["n_links"], r["component_id"]) for r in table.collect()}


@pytest.mark.parametrize("part_rows", [256, 16])
def test_links_and_groups_equal_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(vector_dedup, "PART_ROWS", part_rows)
    rng = np.random.default_rng(1)
    points = list(rng.standard_normal((150, 32)))
    hot = points[0]
    points += [hot + 0.12 * rng.standard_normal(32) for _ in range(120)] + [hot] * 40
    # A chain whose ends are not alike.
    points += [np.cos(a) * points[1] + np.sin(a) * points[2] for a in np.linspace(0, 1.5, 12)]
    points += [3 * points[3], -points[4], points[5][:31]]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] + [0.0] * 31, [1e-200] * 32, [1e200] * 32]
    order = rng.permutation(len(points) + len(odd)).tolist()
    rows = list(zip(order, [p.tolist() for p in points] + odd))
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    assert found(near_duplicate_vectors(table)) == brute_force(rows)


def test_repeated_and_missing_ids_and_empty_table(spark):
    same = [1.0, 2.0, 3.0]
    table = spark.createDataFrame([(5, same, None), (5, same, None), (None, same, None), (2, [9.0, 0.0, 0.0], None)], SCHEMA)
    rows = sorted(map(str, near_duplicate_vectors(table).collect()))
    assert len(rows) == 4 and found(near_duplicate_vectors(table)) == {5: (1, 5), None: (0, None), 2: (0, 2)}
    assert near_duplicate_vectors(table.limit(0)).collect() == []


def test_more_vectors_get_longer_and_more_keys():
    sizes = [banding(n) for n in (0, 1000, 10**6, 10**9, 10**12)]
    assert sizes == sorted(sizes) and sizes[0][0] == 4 and sizes[-1][0] == 32


def test_stored_vectors(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding").collect()
    ids = [r["vec_id"] for r in rows]
    result = vector_groups(spark, odd)
    assert sorted(r["vec_id"] for r in result.collect()) == sorted(ids)
    if len(set(ids)) == len(ids):
        assert found(result) == brute_force([tuple(r) for r in rows])
