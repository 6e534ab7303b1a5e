"""Estimate how steel, corrosive service and permit age each affect exposure odds, controlling for the others."""

import numpy as np
from pyspark.sql import DataFrame

from pipewell.operators.aggregates import constant_rows, summarize

TERMS = {
    "intercept": "1",
    "steel": "material = 'steel'",
    "sour": "environment = 'sour'",
    "wet": "environment = 'wet'",
    "steel_sour": "material = 'steel' AND environment = 'sour'",
    "steel_wet": "material = 'steel' AND environment = 'wet'",
    "permit_decades": "(year(permit_approval_date) - 2000) / 10",
}
_MAX_STEPS = 100


def estimate_factor_effects(exposure: DataFrame, penalty: float = 0.0005) -> DataFrame:
    """Estimate odds ratios by logistic regression, adding ``penalty`` times the squared slopes to the mean loss.

    Spark aggregates the segments to counts per feature combination. There are at most six combinations
    per calendar year, so the fit runs on the driver and needs one pass over the data instead of one per iteration.
    """
    feature_exprs = [f"double({expr}) AS {term}" for term, expr in TERMS.items()]
    counts = summarize(
        exposure, feature_exprs, "count(*) AS n", "count_if(exposed) AS hits"
    ).collect()
    n_segments = sum(row.n for row in counts)
    n_exposed = sum(row.hits for row in counts)
    odds_ratios = [None] * len(TERMS)
    if 0 < n_exposed < n_segments:
        table = np.array(sorted(counts), dtype=float)
        weights = table[:, -2] / n_segments
        pos_weights = table[:, -1] / n_segments
        odds_ratios = np.exp(
            _minimise_loss(table[:, :-2], weights, pos_weights, penalty)
        ).tolist()
    rows = (
        {"term": term, "odds_ratio": ratio, "segments": n_segments}
        for term, ratio in zip(TERMS, odds_ratios)
    )
    return constant_rows(exposure.sparkSession, rows).selectExpr(
        "term", "double(odds_ratio) AS odds_ratio", "bigint(segments) AS segments"
    )


def _minimise_loss(
    features: np.ndarray, weights: np.ndarray, pos_weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit the coefficients by Newton's method with step halving. The first feature is the unpenalized intercept."""
    penalties = np.full(features.shape[1], penalty)
    penalties[0] = 0

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (
            weights @ np.logaddexp(0, logits)
            - pos_weights @ logits
            + penalties @ coefficients**2
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        probs = np.exp(-np.logaddexp(0, -features @ coefficients))
        gradient = (
            features.T @ (weights * probs - pos_weights) + 2 * penalties * coefficients
        )
        hessian = (features.T * (weights * probs * (1 - probs))) @ features + np.diag(
            2 * penalties
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(coefficients - step) > loss(coefficients) + 1e-14:
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-10:
            return coefficients
    raise ArithmeticError(
        f"The logistic regression did not converge in {_MAX_STEPS} steps"
    )
