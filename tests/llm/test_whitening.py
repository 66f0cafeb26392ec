"""Whitening against numpy's eigenvectors of the whole covariance."""

import numpy as np
import pytest

from rankforge.llm.whitening import Spectrum, fit, rank_one_update, whiten


@pytest.mark.parametrize("rows", [
    np.random.default_rng(1).normal(size=(400, 12)) * np.linspace(1, 3, 12) + 1e5,
    np.random.default_rng(2).integers(0, 3, size=(300, 6)).astype(float),
    np.repeat(np.random.default_rng(3).normal(size=(5, 8)), 40, axis=0),
    np.ones((50, 4)),
    np.random.default_rng(4).normal(size=(90, 1)),
    np.eye(5),
])
def test_updates_give_the_scatter(rows):
    scatter = (rows - rows.mean(0)).T @ (rows - rows.mean(0))
    one, parts = Spectrum.empty(rows.shape[1]), [Spectrum.empty(rows.shape[1]) for _ in range(3)]
    for i, row in enumerate(rows):
        one.add(row)
        parts[i % 3].add(row)
    parts[0].merge(parts[1])
    parts[0].merge(parts[2])
    parts[0].merge(Spectrum.empty(rows.shape[1]))
    for found in (one, parts[0]):
        assert found.count == len(rows)
        assert np.allclose(found.axes * found.values @ found.axes.T, scatter, atol=1e-9 * max(1, scatter.max()))
        assert np.allclose(found.axes.T @ found.axes, np.eye(len(found.mean)), atol=1e-12)
        assert np.allclose(found.mean, rows.mean(0))


def test_an_update_with_equal_values_turns_their_axes():
    values, axes = rank_one_update(np.array([0.0, 2.0, 2.0, 2.0]), np.eye(4), np.array([0.0, 3.0, 0.0, 4.0]))
    assert np.allclose(axes * values @ axes.T, np.diag([0.0, 2, 2, 2]) + np.outer([0, 3, 0, 4], [0, 3, 0, 4]))


def test_whitened_rows_have_unit_covariance(spark):
    data = np.random.default_rng(5).normal(size=(500, 10)) * np.linspace(1, 2, 10) + 50
    rows = [(i, [float(x) for x in v], "kept") for i, v in enumerate(data)]
    odd = [(900, None, "a"), (901, [], "b"), (902, [1.0] * 9 + [None], "c"), (903, [float("nan")] * 10, "d"),
           (904, [float("inf")] * 10, "e"), (905, [1.0] * 4, "f")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, Whitened string").repartition(11)
    model = fit(vectors, components=3)
    values, axes = np.linalg.eigh(np.cov(data.T, bias=True))
    assert np.allclose(model.variances, values[::-1][:3], rtol=1e-12)
    assert model.total_variance == pytest.approx(values.sum())
    assert np.allclose(np.abs((model.axes * axes[:, ::-1][:, :3]).sum(0)), 1, atol=1e-12)
    got = whiten(vectors, model).orderBy("vec_id").collect()
    assert [r.vec_id for r in got] == list(range(500))
    assert np.allclose(np.cov(np.array([r.whitened for r in got]).T, bias=True), np.eye(3), atol=1e-10)


def test_tables_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0])] * 4, "vec_id long, embedding array<float>")
    model = fit(same)
    assert len(model.variances) == 0 and [r.whitened for r in whiten(same, model).collect()] == [[]] * 4
    empty = fit(same.limit(0))
    assert empty.count == 0 and whiten(same.limit(0), empty).count() == 0
    assert whiten(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"), empty).count() == 0
