"""Logistic regression on aggregated binomial counts.

These models use a few discrete features, so Spark can aggregate any number of records to one row
per feature combination. Those counts are sufficient statistics for the likelihood.
"""

import warnings

import numpy as np

MAX_ITERATIONS = 200
TOLERANCE = 1e-11


def fit_logistic(
    features: np.ndarray,
    successes: np.ndarray,
    trials: np.ndarray,
    initial_coefs: np.ndarray,
    prior_precision: np.ndarray | None = None,
) -> np.ndarray:
    """Fit maximum-likelihood coefficients by Newton's method, starting from ``initial_coefs``.

    ``prior_precision`` adds a Gaussian prior centered on ``initial_coefs``. Without it the fit is
    unregularized.
    """
    prior_precision = (
        np.zeros(len(initial_coefs)) if prior_precision is None else prior_precision
    )

    def loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        log_loss = successes @ np.logaddexp(0, -log_odds)
        log_loss += (trials - successes) @ np.logaddexp(0, log_odds)
        return log_loss + prior_precision @ (coefficients - initial_coefs) ** 2 / 2

    coefficients = initial_coefs.astype(float)
    for _ in range(MAX_ITERATIONS):
        probs = np.exp(-np.logaddexp(0, -features @ coefficients))
        gradient = features.T @ (successes - trials * probs) - prior_precision * (
            coefficients - initial_coefs
        )
        hessian = (features.T * (trials * probs * (1 - probs))) @ features + np.diag(
            prior_precision
        )
        step = np.linalg.lstsq(hessian, gradient)[0]
        # Backtracking line search: a full step can overshoot far from the optimum. The small
        # tolerance absorbs rounding error near the optimum, where the loss is flat.
        max_loss = loss(coefficients) * (1 + 1e-12)
        while loss(coefficients + step) > max_loss:
            step /= 2
        coefficients = coefficients + step
        if np.abs(step).max() < TOLERANCE:
            return coefficients
    warnings.warn(
        f"the fit did not converge in {MAX_ITERATIONS} steps",
        RuntimeWarning,
        stacklevel=2,
    )
    return coefficients
