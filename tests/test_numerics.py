"""Properties of the arithmetic that runs inside tasks, on generated input."""

from __future__ import annotations

from functools import partial
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays as matrices

from skerry.numerics import arrays, linear
from skerry.numerics.tree import grow_tree
from tests import brute_force

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def matrix_strategy(values: list, kind=np.int32):
    return matrices(
        kind,
        st.tuples(st.integers(2, 12), st.just(3)),
        elements=st.sampled_from(values),
    )


@deterministic_settings
@given(matrix_strategy([0, 255, 256, -1, 0.5], np.float64))
def test_packing_loses_nothing(rows):
    assert (arrays.to_matrix(arrays.pack_rows(rows)) == rows).all()


@deterministic_settings
@given(matrix_strategy([0, 1, 2, -5], np.float64))
def test_a_tree_takes_the_best_first_split_and_ends_in_equal_rows(rows):
    inputs, targets = rows[:, :2], rows[:, 2:]

    def error(groups: np.ndarray) -> float:
        return sum(
            targets[groups == group].var() * (groups == group).sum()
            for group in np.unique(groups)
        )

    tree = grow_tree(inputs, targets)
    best = min(error(column > value) for column in inputs.T for value in column)
    assert ((tree.predict(inputs, depth=1) - targets) ** 2).sum() == pytest.approx(best)
    assert ((tree.predict(inputs) - targets) ** 2).sum() == pytest.approx(
        error(inputs @ [1, 100])
    )


@pytest.mark.parametrize("count", [1, 2, 12])
def test_lasso_with_far_fewer_rows_than_inputs(count):
    random = np.random.default_rng(count)
    inputs = random.integers(256, size=(count, 400)).astype(float)
    targets = random.normal(0, 20, (count, 2))
    model = linear.fit_lasso(
        linear.Moments.of(linear.product_sums(inputs, targets), targets=2)
    ).model
    reached, least = (
        ((inputs @ weights + intercept - targets) ** 2).mean(axis=0) / 2
        + np.abs(weights).sum(axis=0)
        for weights, intercept in (
            (model.weights, model.intercept),
            brute_force.lasso(inputs, targets),
        )
    )
    assert (reached <= 1.01 * least).all()


def test_solvers_say_whether_they_met_their_tolerance():
    random = np.random.default_rng(0)
    inputs = random.integers(256, size=(300, 40)).astype(float)
    targets = inputs @ random.normal(0, 0.05, (40, 2)) + random.normal(0, 3, (300, 2))
    moments = linear.Moments.of(linear.product_sums(inputs, targets), 2)
    sums_for = partial(linear.svr_sums, inputs, targets)
    assert linear.fit_lasso(moments).converged and linear.fit_lasso(
        moments, max_steps=1
    )[2:] == (1, False)
    settled, stopped = (
        linear.fit_linear_svr(moments, [1e-3, 1.0], sums_for, passes)
        for passes in (200, 4)
    )
    assert (
        settled.converged
        and stopped[2:] == (4, False)
        and (settled.objectives < stopped.objectives).all()
    )
    with mock.patch.object(linear, "SVR_TOLERANCE", -1):
        prolonged = linear.fit_linear_svr(moments, [1e-3, 1.0], sums_for, 80)
    assert settled.objectives == pytest.approx(prolonged.objectives, rel=0.003)
