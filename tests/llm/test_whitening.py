"""Whitened embeddings against numpy's eigenvectors."""

import math

import numpy as np
import pytest

from almanac.llm.whitening import fit_whitening, identity_error, leading_axes, polar_factor, usable, whiten

SCHEMA = "vec_id bigint, embedding array<float>, n int, whitened string"


def symmetric(eigenvalues, seed=1):
    basis, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2))
    return basis * np.array(eigenvalues) @ basis.T


SPECTRA = {
    "spread": np.linspace(1, 50, 40),
    "falling fast": 2.0 ** -np.arange(40),
    "two groups": [7.0] * 5 + [1.0] * 20,
    "equal": [3.0] * 12,
    "of low rank": [5.0, 4.0, 1.0] + [0.0] * 30,
    "close together": 1 + 1e-9 * np.arange(30),
    "single": [2.0],
    "zero": [0.0] * 6,
    "diagonal": None,
}


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_axes(name):
    a = np.diag([1.0, 2.0, 9.0, 2.0, 0.0]) if name == "diagonal" else symmetric(SPECTRA[name])
    wanted = min(8, len(a))
    axes = leading_axes(a, wanted)
    expected = np.sort(np.linalg.eigvalsh(a))[::-1][:wanted]
    size = max(np.linalg.norm(a), 1e-300)
    assert axes.shape == (len(a), wanted)
    assert np.abs(axes.T @ axes - np.eye(wanted)).max() < 1e-12
    found = np.einsum("ij,ij->j", axes, a @ axes)
    assert np.abs(np.sort(found)[::-1] - expected).max() < 1e-12 * size
    assert np.linalg.norm(a @ axes - axes * found) < 1e-11 * size


def test_polar_factor_has_the_signs_of_the_eigenvalues():
    values = np.array([4, 1e-9, -1e-12, -3])
    factor = polar_factor(symmetric(values))
    assert np.abs(np.sort(np.linalg.eigvalsh(factor)) - [-1, -1, 1, 1]).max() < 1e-10


def made_up_vectors(n=300, size=12):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((n, size)) @ np.diag(np.linspace(0.02, 0.5, size)) + 0.1
    return vectors.astype(np.float32)


def test_whitened_vectors(spark):
    vectors = made_up_vectors()
    odd = [(900, None), (901, [None] + [0.5] * 11), (902, [math.nan] * 12), (903, [math.inf] * 12), (904, []), (905, [0.5] * 3)]
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)] + [(i, v, 1, "x") for i, v in odd]
    rows += [rows[0], (None, *rows[1][1:])]
    good = usable(spark.createDataFrame(rows, SCHEMA).repartition(5))
    fitted = fit_whitening(good)
    whole = np.floor(1024 * np.vstack([vectors, vectors[:2]]).astype(float)).astype(int) + 100_000
    centred = whole - whole.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(whole))
    expected = centred @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert fitted.n == len(whole) and np.allclose(fitted.explained, values[::-1][:8] / values.sum(), rtol=1e-10)
    found = whiten(good, fitted).collect()
    assert len(found) == len(whole)
    signs = np.sign(np.array(next(r.whitened for r in found if r.vec_id == 5)) * expected[5])
    for r in found:
        i = 1 if r.vec_id is None else r.vec_id
        assert np.abs(np.array(r.whitened) * signs - expected[i]).max() < 1e-8
        assert r.deviation == sum((len(whole) * int(x) - int(s)) ** 2 for x, s in zip(whole[i], whole.sum(axis=0)))
    assert identity_error(good, fitted) < 1e-10


def test_vectors_without_spread_and_empty_tables(spark):
    same = usable(spark.createDataFrame([(1, [0.5, 1.0], 1, ""), (2, [0.5, 1.0], 1, "")], SCHEMA))
    fitted = fit_whitening(same)
    assert [(r.deviation, r.whitened) for r in whiten(same, fitted).collect()] == [(0, [None, None])] * 2
    assert fitted.explained == [None, None] and identity_error(same, fitted) is None
    line = usable(spark.createDataFrame([(1, [0.0, 1.0], 1, ""), (2, [1.0, 1.0], 1, "")], SCHEMA))
    assert sorted(abs(r.whitened[0]) for r in whiten(line, fit_whitening(line)).collect()) == [1, 1]
    assert fit_whitening(usable(spark.createDataFrame([], SCHEMA))) is None
    huge = usable(spark.createDataFrame([(1, [1e30], 1, ""), (2, [0.0], 1, "")], SCHEMA))
    assert [r.deviation for r in whiten(huge, fit_whitening(huge)).collect()] == [None, None]
