"""Finite-difference checks of the NumPy forward/backward used by the neural models."""

import numpy as np
import pytest

from proficio.operators import neural as nn


def _loss(spec, P, U, V, disc, M, y, mf):
    logit, _ = nn.forward(spec, P, U, V, disc, M, mf)
    return nn.bce(logit, y)


@pytest.mark.parametrize("kind,mf", [("NCDM", "gmf"), ("CAKE", "gmf"), ("KaNCD", "mf"), ("KaNCD", "gmf"),
                                     ("KaNCD", "ncf1"), ("KaNCD", "ncf2")])
def test_gradients_match_finite_differences(kind, mf):
    rng = np.random.default_rng(3)
    spec = nn.SPECS[kind]
    spec = nn.Spec(spec.kind, (6, 5), spec.activation, spec.masked, spec.latent)
    width, dim, b = 4, 3, 5
    P = nn.init_shared(spec, width, dim, mf, rng)
    size = dim if spec.latent else width
    U, V = rng.normal(size=(b, size)), rng.normal(size=(b, size))
    disc = rng.normal(size=b)
    M = (rng.random((b, width)) > 0.4).astype(float)
    y = (rng.random(b) > 0.5).astype(float)
    logit, cache = nn.forward(spec, P, U, V, disc, M, mf)
    G, dU, dV, dd = nn.backward(spec, P, U, V, disc, M, y, logit, cache, mf)
    h = 1e-6

    def numeric(arr, idx):
        old = arr[idx]
        arr[idx] = old + h
        up = _loss(spec, P, U, V, disc, M, y, mf)
        arr[idx] = old - h
        down = _loss(spec, P, U, V, disc, M, y, mf)
        arr[idx] = old
        return (up - down) / (2 * h)

    for name, arr in P.items():
        for idx in list(np.ndindex(arr.shape))[:6]:
            assert numeric(arr, idx) == pytest.approx(G[name][idx], rel=1e-4, abs=1e-7), (name, idx)
    for arr, grad in ((U, dU), (V, dV)):
        for idx in [(0, 0), (1, 1), (4, size - 1)]:
            assert numeric(arr, idx) == pytest.approx(grad[idx], rel=1e-4, abs=1e-7)
    for i in range(b):
        assert numeric(disc, i) == pytest.approx(dd[i], rel=1e-4, abs=1e-7)


def test_prediction_is_monotone_in_proficiency():
    rng = np.random.default_rng(5)
    spec = nn.SPECS["NCDM"]
    P = nn.init_shared(spec, 6, 20, "gmf", rng)
    U, V = rng.normal(size=(50, 6)), rng.normal(size=(50, 6))
    disc, M = rng.normal(size=50), np.ones((50, 6))
    base, _ = nn.forward(spec, P, U, V, disc, M, "gmf")
    raised, _ = nn.forward(spec, P, U + np.abs(rng.normal(size=U.shape)), V, disc, M, "gmf")
    assert (raised >= base - 1e-12).all()
