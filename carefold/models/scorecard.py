"""Logistic regression on binned factors, producing a points-based scorecard that clinicians can interpret."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, exp, get, lit, when

MAX_CELLS = 200_000
_MAX_STEPS = 100

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Factor:
    """A feature binned at ascending ``edges``. The lowest bin is the baseline and includes nulls."""

    value: Column
    edges: Sequence[float] = (1,)

    @property
    def band(self) -> Column:
        """The bin index: the number of edges less than or equal to the value."""
        value, band = self.value.cast("double"), lit(0)
        for index, edge in enumerate(self.edges, start=1):
            band = when(value >= edge, index).otherwise(band)
        return band


@dataclass(frozen=True)
class Scorecard:
    """The baseline log odds and the points added by each bin of each factor.

    ``examples`` holds the number of training examples per bin. ``is_fitted`` is false if all
    examples had the same label, in which case the model only predicts their smoothed base rate.
    """

    factors: Mapping[str, Factor]
    intercept: float
    points: Mapping[str, list[float]]
    examples: Mapping[str, list[int]]
    is_fitted: bool

    def probability(self) -> Column:
        """Return the predicted probability of a positive label."""
        factor_points = (
            get(lit(self.points[name]), factor.band)
            for name, factor in self.factors.items()
        )
        return 1 / (1 + exp(-sum(factor_points, lit(self.intercept))))


def _fit_newton(
    design: np.ndarray, totals: np.ndarray, positives: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the ridge-penalised binomial loss with Newton's method. The intercept (index 0) is not penalised."""
    ridge = np.full(design.shape[1], penalty)
    ridge[0] = 0

    def loss(coefficients: np.ndarray) -> float:
        margin = design @ coefficients
        return (
            totals @ np.logaddexp(0, margin)
            - positives @ margin
            + ridge @ coefficients**2 / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        probabilities = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (totals * probabilities - positives) + ridge * weights
        hessian = (
            design.T * (totals * probabilities * (1 - probabilities))
        ) @ design + np.diag(ridge)
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights) * (1 + 1e-12):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-10:
            break
    else:
        log.warning("the scorecard has not converged in %d steps", _MAX_STEPS)
    return weights


def fit_scorecard(
    train_df: DataFrame,
    factors: Mapping[str, Factor],
    label: Column,
    penalty: float = 1.0,
) -> Scorecard:
    """Fit a scorecard by minimising the summed negative log-likelihood plus ``penalty`` times half the squared points.

    The likelihood depends only on the example counts per combination of bins. Spark aggregates
    these in one pass, whereas an iterative solver would need dozens. The counts are integers,
    so the result is deterministic regardless of partitioning.
    """
    bins_per_factor = [len(factor.edges) + 1 for factor in factors.values()]
    if math.prod(bins_per_factor) > MAX_CELLS:
        raise ValueError(
            f"the factors have more than {MAX_CELLS} combinations of bands"
        )
    counts_df = train_df.groupBy(
        *(factor.band.alias(name) for name, factor in factors.items())
    ).agg(count("*"), count_if(label))
    cells = np.array(sorted(counts_df.collect()), dtype=np.int64).reshape(
        -1, len(bins_per_factor) + 2
    )
    totals, positives = cells[:, -2], cells[:, -1]
    one_hot = [
        np.eye(num_bins, dtype=np.int64)[cells[:, index]]
        for index, num_bins in enumerate(bins_per_factor)
    ]
    design = np.hstack(
        [np.ones((len(cells), 1)), *(indicators[:, 1:] for indicators in one_hot)]
    )

    is_fitted = bool(0 < positives.sum() < totals.sum())
    if is_fitted:
        coefficients = _fit_newton(design, totals, positives, penalty)
    else:
        coefficients = np.zeros(design.shape[1])
        coefficients[0] = math.log(
            (positives.sum() + 1) / (totals.sum() - positives.sum() + 1)
        )
    factor_points = np.split(
        coefficients[1:], np.cumsum([num_bins - 1 for num_bins in bins_per_factor])[:-1]
    )
    return Scorecard(
        factors,
        float(coefficients[0]),
        {
            name: [0.0, *points.tolist()]
            for name, points in zip(factors, factor_points, strict=True)
        },
        {
            name: (totals @ indicators).tolist()
            for name, indicators in zip(factors, one_hot, strict=True)
        },
        is_fitted,
    )
