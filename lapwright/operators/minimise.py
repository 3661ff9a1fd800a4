"""Minimise a strictly convex function with one variable per row.

Implements the vector-free L-BFGS of Chen, Wang and Zhou, "Large-scale L-BFGS using MapReduce"
(2014). The variables and their recent steps and gradients stay in a DataFrame, so they need not
fit on one machine. Only the inner products of those columns are collected from the executors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, array_repeat, coalesce, col, expr, lit

from lapwright.session import materialize_with_metrics, release

# Number of past steps (`moves`) to keep, newest first, each with the gradients before and after it.
_HISTORY_SIZE = 5


class NotConverged(RuntimeError):
    """Raised when the gradient still exceeds the tolerance after the maximum number of iterations."""


def minimise(
    ids: DataFrame,
    derivatives_fn: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_passes: int = 300,
) -> DataFrame:
    """Return the `id` and `x` of a point where no partial derivative exceeds `tolerance`, starting from 0.

    `derivatives_fn` maps a point to one row per `id` with the first and second derivatives with
    respect to that variable, as `gradient` and `curvature`.
    """
    zeros = array_repeat(lit(0.0), _HISTORY_SIZE)
    point = ids.select(
        "id", lit(0.0).alias("x"), zeros.alias("moves"), zeros.alias("gradients")
    )
    gradient_history = F.slice(
        array_prepend("gradients", col("gradient")), 1, _HISTORY_SIZE + 1
    )
    max_abs_gradient = coalesce(F.max(F.abs("gradient")), lit(0.0))
    products, previous_states = _inner_products(), []
    for iteration in range(max_passes):
        with_derivatives = point.join(
            derivatives_fn(point.select("id", "x")), "id"
        ).withColumn("gradients", gradient_history)
        state, metrics = materialize_with_metrics(
            with_derivatives, steepest=max_abs_gradient, products=products
        )
        release(*previous_states)
        if metrics["steepest"] <= tolerance:
            return state.select("id", "x")
        step_products, gradient_products = np.split(
            np.reshape(metrics["products"], (-1, _HISTORY_SIZE + 1)), [_HISTORY_SIZE]
        )
        point = _apply_step(
            state, *_compute_step_weights(step_products, gradient_products, iteration)
        )
        previous_states = [state]
    raise NotConverged(
        f"No point with a gradient within {tolerance} was found in {max_passes} passes"
    )


def _compute_step_weights(
    step_products: np.ndarray, gradient_products: np.ndarray, num_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run the two-loop recursion to get the weights of the past steps and of the gradients divided by curvature."""
    identity = np.eye(_HISTORY_SIZE + 1)
    gradient_diffs = identity[:-1] - identity[1:]
    step_curvatures = (step_products * gradient_diffs).sum(axis=1)
    valid_indices = [
        i for i in range(min(num_steps, _HISTORY_SIZE)) if step_curvatures[i] > 0
    ]

    gradient_weights = -identity[0]
    step_weights = np.zeros(_HISTORY_SIZE)
    alphas = {}
    for i in valid_indices:
        alphas[i] = step_products[i] @ gradient_weights / step_curvatures[i]
        gradient_weights -= alphas[i] * gradient_diffs[i]
    if valid_indices:
        gradient_weights *= step_curvatures[valid_indices[0]] / (
            gradient_diffs[valid_indices[0]]
            @ gradient_products
            @ gradient_diffs[valid_indices[0]]
        )
    for i in reversed(valid_indices):
        step_weights[i] = (
            alphas[i]
            - (gradient_weights @ gradient_products + step_weights @ step_products)
            @ gradient_diffs[i]
            / step_curvatures[i]
        )
    return step_weights, gradient_weights


def _inner_products() -> Column:
    """Aggregate the inner products of the steps, and then of the gradients divided by curvature, with the gradients."""
    gradients = [f"gradients[{i}]" for i in range(_HISTORY_SIZE + 1)]
    basis_vectors = [f"moves[{i}]" for i in range(_HISTORY_SIZE)] + [
        f"{gradient} / curvature" for gradient in gradients
    ]
    return expr(
        f"array({', '.join(f'sum({vector} * {gradient})' for vector in basis_vectors for gradient in gradients)})"
    )


def _apply_step(
    state: DataFrame, step_weights: np.ndarray, gradient_weights: np.ndarray
) -> DataFrame:
    """Advance the point by the step that these weights define, and add that step to the history."""

    def weighted_sum(array_column: str, weights: np.ndarray) -> str:
        literals = ", ".join(f"{weight:.17e}" for weight in weights)
        return f"aggregate(zip_with({array_column}, array({literals}), (a, b) -> a * b), 0e0, (a, b) -> a + b)"

    step_expr = f"{weighted_sum('moves', step_weights)} + {weighted_sum('gradients', gradient_weights)} / curvature"
    return state.selectExpr("*", f"{step_expr} AS move").selectExpr(
        "id",
        "x + move AS x",
        f"slice(array_prepend(moves, move), 1, {_HISTORY_SIZE}) AS moves",
        "gradients",
    )
