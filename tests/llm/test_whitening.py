"""Whitened vectors against a covariance matrix and eigenvectors computed in one piece."""

from __future__ import annotations

import numpy as np
import pytest

from skewkit.llm.stored import stored
from skewkit.llm.whitening import fit_whitening, identity_error, leading_axes, usable_vectors, whiten

SCHEMA = "id long, embedding array<double>, whitened string"


@pytest.mark.parametrize(
    "values",
    [
        2.0 ** -np.arange(200),
        np.concatenate([[5, 5, 4], np.linspace(1, 0.9, 60), np.zeros(7)]),
        np.concatenate([[3, 2, 1], np.zeros(97)]),
        np.concatenate([[1e6], np.linspace(3, 1, 99)]),
        np.array([2.0, 1.0]),
    ],
)
def test_leading_axes_of_many_spectra(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    whole = (turn * values) @ turn.T
    wanted = min(8, len(values))
    found, axes = leading_axes(lambda block: whole @ block, len(values), wanted)
    assert np.allclose(found, np.sort(values)[::-1][:wanted], atol=1e-12 * values.max())
    assert np.abs(whole @ axes - axes * found).max() <= 1e-12 * values.max()


def test_whitened_vectors_far_from_the_origin(spark):
    rng = np.random.default_rng(2)
    points = 1e6 + rng.standard_normal((3000, 12)) * np.linspace(5, 1, 12)
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    vectors = stored(spark.createDataFrame(rows, SCHEMA).repartition(5), "vectors")
    model = fit_whitening(vectors, components=4)
    found = whiten(vectors, model, whitened_col="out")
    assert found.columns == ["id", "embedding", "whitened", "out"] and identity_error(found, "out") < 1e-9
    centred = points - points.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(points))
    expected = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    out = np.array([r["out"] for r in found.orderBy("id").collect()])
    assert np.allclose(np.abs(out), np.abs(expected), atol=1e-6)
    assert np.allclose(model.variances / model.total_variance, values[::-1][:4] / values.sum())


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    bad = [None, [], [1.0, None], [nan, 1.0], [1.0, -inf], [1.0, 2.0, 3.0]]
    good = [[1.0, 2.0], [1.0, 2.0], [3.0, 4.0]]
    table = spark.createDataFrame([(i, v, None) for i, v in enumerate(bad + good)], SCHEMA)
    usable = stored(usable_vectors(table, "embedding"), "vectors")
    assert sorted(r["id"] for r in usable.collect()) == [6, 7, 8]
    # All variance lies along one axis.
    model = fit_whitening(usable)
    assert model.rows == 3 and model.variances.shape == (1,)
    out = {r["id"]: r["out"][0] for r in whiten(usable, model, whitened_col="out").collect()}
    assert out[6] == out[7] and abs(abs(out[8]) - 2**0.5) < 1e-9
    for few in (table.limit(0), table.filter("id in (6, 7)"), table.filter("id < 5")):
        rows = stored(usable_vectors(few, "embedding"), "vectors")
        model = fit_whitening(rows)
        found = whiten(rows, model, whitened_col="out")
        assert all(r["out"] == [] for r in found.collect()) and identity_error(found, "out") == 0.0
