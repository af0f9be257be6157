"""Tests that fit_lasso meets the L1 optimality conditions, including with duplicate rows and separable classes."""

import numpy as np
import pytest

from daymend.llm.lasso import fit_lasso


def make_examples(seed):
    rng = np.random.default_rng(seed)
    features = rng.random((400, 30)) < 0.4
    logits = 3 * features[:, 0] - 2 * features[:, 1] - 0.5
    return (
        features,
        rng.random(400) < 1 / (1 + np.exp(-logits)),
        rng.integers(1, 5, 400),
    )


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("penalty", [0.002, 0.02])
def test_solution_satisfies_kkt_conditions(seed, penalty):
    features, labels, counts = make_examples(seed)
    intercept, weights = fit_lasso(features, labels, counts, penalty)
    residuals = (
        counts
        * (1 / (1 + np.exp(-intercept - features @ weights)) - labels)
        / counts.sum()
    )
    gradient = residuals @ features
    active = weights != 0
    assert residuals.sum() == pytest.approx(0, abs=1e-5)
    assert gradient[active] == pytest.approx(
        -penalty * np.sign(weights[active]), abs=1e-5
    )
    assert (np.abs(gradient[~active]) <= penalty + 1e-5).all()
    assert weights[0] > 0 > weights[1]


def test_counts_are_equivalent_to_repeated_rows():
    features, labels, counts = make_examples(0)
    repeated = (
        np.repeat(features, counts, axis=0),
        np.repeat(labels, counts),
        np.ones(counts.sum()),
    )
    assert fit_lasso(features, labels, counts, 0.01)[1] == pytest.approx(
        fit_lasso(*repeated, 0.01)[1], abs=1e-4
    )


def test_separating_feature_gets_finite_weight_and_constant_features_get_zero():
    labels = np.array([True, False])
    features = np.column_stack([labels, np.zeros(2), np.ones(2)])
    intercept, weights = fit_lasso(features, labels, np.ones(2), 0.01)
    assert (intercept, *weights) == pytest.approx(
        (-np.log(49), 2 * np.log(49), 0, 0), abs=1e-3
    )
