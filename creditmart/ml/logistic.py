"""High-precision logistic regression for an interpretable baseline and score recalibration.

MLlib's L-BFGS stops once the loss no longer changes in floating point, which can leave the gradient
well above 1e-9 after dozens of passes. Newton's method gets below that in about six iterations,
each of which is a single aggregation over the data.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.functions.sql_text import double, quoted
from creditmart.functions.stats import log_loss
from creditmart.ml.bank import TreeModel
from creditmart.ml.scoring import batch_models, margin_columns, with_margins
from creditmart.operators.joins import WEIGHT, with_default_weight
from creditmart.operators.matrix_sums import sum_over_batches
from creditmart.scratch import checkpoint
from creditmart.session import run_concurrently, create_small_df

GRADIENT_TOLERANCE = 1e-10
_MAX_ITERATIONS = 200

# Backtrack only if the loss increases by more than the rounding error due to summation order.
_LOSS_TOLERANCE = 1e-12


def _loss_derivatives(
    df: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean log loss, gradient and Hessian. Columns must be weight, label, features."""
    n_params = len(coefficients)

    def compute_batch_sums(batch: np.ndarray) -> np.ndarray:
        weight, label = batch[:, 0], batch[:, 1]
        design = np.column_stack([np.ones(len(batch)), batch[:, 2:]])
        margin = design @ coefficients
        softplus = np.logaddexp(0, margin)
        probability = np.exp(margin - softplus)
        batch_loss = weight @ (softplus - label * margin)
        batch_gradient = design.T @ (weight * (probability - label))
        batch_hessian = (design.T * (weight * probability * (1 - probability))) @ design
        return np.concatenate(
            [[weight.sum(), batch_loss], batch_gradient, batch_hessian.ravel()]
        )

    totals = sum_over_batches(df, compute_batch_sums, (2 + n_params + n_params**2,))
    (loss,), gradient, hessian = np.split(totals[1:] / totals[0], [1, 1 + n_params])
    return loss, gradient, hessian.reshape(n_params, n_params)


def fit_logistic(
    df: DataFrame, features: Sequence[str], l2: float = 0.0
) -> list[float] | None:
    """Minimise the mean log loss plus ``l2`` times the sum of the squared coefficients.

    Returns the unpenalised intercept followed by the coefficients, or None if either class is
    absent. The input is scanned several times and must have no missing feature values.
    """
    base_rate = df.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return None
    df = with_default_weight(df).select(WEIGHT, "label", *map(quoted, features))
    penalty = np.array([0.0] + [l2] * len(features))
    best_coefs = np.zeros_like(penalty)
    step = np.zeros_like(penalty)
    best_coefs[0], best_loss = math.log(base_rate / (1 - base_rate)), math.inf
    for _ in range(_MAX_ITERATIONS):
        coefs = best_coefs - step
        loss, gradient, hessian = _loss_derivatives(df, coefs)
        loss = loss + penalty @ coefs**2
        gradient = gradient + 2 * penalty * coefs
        if np.abs(gradient).max() <= GRADIENT_TOLERANCE:
            return coefs.tolist()
        if loss <= best_loss + _LOSS_TOLERANCE:
            best_coefs, best_loss = coefs, loss
            step = np.linalg.solve(hessian + np.diag(2 * penalty), gradient)
        else:
            step = step / 2
    raise ArithmeticError(
        f"the logistic fit did not converge in {_MAX_ITERATIONS} passes"
    )


def logistic_baseline(
    scaled_df: DataFrame, features: Sequence[str], l2: float = 0.005
) -> DataFrame:
    """Fit an L2-regularised logistic model on standardised features and return its coefficients.

    Missing values are imputed with the mean, 0. All coefficients are null if a class is absent.
    """
    terms = ["intercept", *features]
    imputed_df = (
        with_default_weight(scaled_df).select(WEIGHT, "label", *features).fillna(0)
    )
    coefficients = fit_logistic(checkpoint(imputed_df), features, l2)
    rows = zip(terms, coefficients or [None] * len(terms))
    return create_small_df(
        scaled_df.sparkSession, rows, "term string, coefficient double"
    )


def _labels_overlap(df: DataFrame, score_col: str) -> bool:
    """Return True if no score threshold separates the classes, so that a finite optimum exists."""
    pos, neg = (F.when(F.col("label") == label, F.col(score_col)) for label in (1, 0))
    return bool(
        df.agg((F.min(pos) < F.max(neg)) & (F.min(neg) < F.max(pos))).first()[0]
    )


def _recalibrate(scored: DataFrame, column: str) -> tuple[float | None, ...]:
    train_df = scored.filter("period = 'train_test'")
    margin = F.col(column)
    label = F.col("label")
    intercept = slope = None
    if _labels_overlap(train_df, column):
        intercept, slope = fit_logistic(train_df, [column])
    calibrated = F.expr(f"{double(intercept)} + {double(slope)} * {column}")
    losses = [
        F.sum(log_loss(m, label) * F.col(WEIGHT)) / F.sum(WEIGHT)
        for m in (margin, calibrated)
    ]
    return intercept, slope, *scored.filter("period = 'oot'").agg(*losses).first()


def score_recalibration(df: DataFrame, models: Sequence[TreeModel]) -> DataFrame:
    """Recalibrate the intercept and slope of each model's log-odds and evaluate out of time.

    The fit uses the 'train_test' period; its coefficients are null if there is no unique finite
    solution. The mean log loss on the 'oot' period is reported before and after recalibration.
    """
    fits = []
    for batch in batch_models(models):
        columns = margin_columns(batch)
        margins = with_margins(with_default_weight(df), batch)
        scored = checkpoint(margins.select("period", "label", WEIGHT, *columns))
        fits += run_concurrently(
            df.sparkSession, [partial(_recalibrate, scored, c) for c in columns]
        )
    return create_small_df(
        df.sparkSession,
        [(model.name, *fit) for model, fit in zip(models, fits)],
        "model_name string, intercept double, slope double, "
        "oot_loss_before double, oot_loss_after double",
    )
