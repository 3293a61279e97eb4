"""Calibrate the built-in model's three phase weights against an external service's scores."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.bounded import create_local_dataframe
from touchline.operators.scoring import PHASES


def fit_phase_weights(scores: DataFrame) -> DataFrame:
    """Fit non-negative phase weights that sum to 1 by least squares against ``credit``.

    Because the weights sum to 1, the combined error is the weighted sum of the per-phase errors.
    A single pass computes their Gram matrix, reducing the fit to a problem in three unknowns.
    """
    errors = [F.col(phase) - F.col("credit") for phase in PHASES]
    products = [F.avg(first * second) for first in errors for second in errors]
    complete_scores = scores.na.drop(subset=[*PHASES, "credit"])
    num_examples, *moments = complete_scores.agg(F.count("*"), *products).first()
    rows = []
    if num_examples:
        gram = np.reshape(moments, (len(PHASES), len(PHASES)))
        weights = _minimize_on_simplex(gram)
        rmse = math.sqrt(max(weights @ gram @ weights, 0.0))
        rows = [
            (*pair, num_examples, rmse)
            for pair in zip(PHASES, weights.tolist(), strict=True)
        ]
    ddl = "phase string, weight double, examples bigint, rmse double"
    return create_local_dataframe(scores.sparkSession, rows, ddl)


def _minimize_on_simplex(gram: np.ndarray) -> np.ndarray:
    """Minimize a quadratic form by solving it on every face and keeping the best feasible point."""
    size = len(gram)
    candidates = []
    for face in (
        list(f) for n in range(size, 0, -1) for f in combinations(range(size), n)
    ):
        ones = np.ones((len(face), 1))
        system = np.block(
            [[gram[np.ix_(face, face)], ones], [ones.T, np.zeros((1, 1))]]
        )
        solution = np.linalg.lstsq(system, np.eye(len(face) + 1)[-1], rcond=None)[0][
            :-1
        ]
        if solution.min() >= 0 and solution.sum() > 0:
            weights = np.zeros(size)
            weights[face] = solution / solution.sum()
            candidates.append(weights)
    return min(
        [*candidates, *np.eye(size)], key=lambda weights: weights @ gram @ weights
    )
