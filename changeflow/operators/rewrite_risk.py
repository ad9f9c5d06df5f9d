"""Predict which rows will change again, so that a mirror can store cold rows separately."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, expr, lit

from changeflow.functions.clock import epoch_micros, timedelta_to_micros
from changeflow.sources.change_records import ROW_KEY
from changeflow.storage.workspace import Workspace

# A change's weight decays exponentially from 1, with a half-life of half the horizon. The features
# are log1p of a row's total weight, the weight of its latest change, and that of its creation.
_FEATURES = ("activity", "recency", "newness")
# Weights are summed as fixed-point integers at this scale, so sums do not depend on row order.
_WEIGHT_SCALE = 1_000_000
# Features are quantized at this scale for training, which leaves fewer than 40,000 combinations.
_FEATURE_SCALE = 10
_NEWTON_ITERATIONS = 25


def predict_rewrite_risk(
    changes: DataFrame, now: datetime, horizon: timedelta, workspace: Workspace
) -> DataFrame:
    """Predict the ``risk`` that each row existing at ``now`` changes within ``horizon``.

    ``changed_again`` holds the actual outcome. The model is a logistic regression trained on
    features as of one horizon earlier. Their labels are known by ``now``, so no future data leaks
    into the predictions.
    """
    cutoff_us = epoch_micros(now)
    horizon_us = timedelta_to_micros(horizon)
    deduplicated = changes.selectExpr(
        *ROW_KEY, "seq", "action", "unix_micros(read_at) AS time"
    ).distinct()
    features = workspace.save(
        deduplicated.groupBy(*ROW_KEY).agg(
            _build_features_as_of(cutoff_us - horizon_us, horizon_us).alias("earlier"),
            _build_features_as_of(cutoff_us, horizon_us).alias("present"),
        )
    )
    intercept, *coefficients = _fit_logistic_regression(
        features.filter("earlier.alive").select("earlier.*")
    )
    terms = (
        col(name) * coefficient
        for name, coefficient in zip(_FEATURES, coefficients, strict=True)
    )
    risk = 1 / (1 + exp(-sum(terms, lit(intercept))))
    live_rows = features.filter("present.alive").select(*ROW_KEY, "present.*")
    return live_rows.select(*ROW_KEY, "n_past", "changed_again", risk.alias("risk"))


def _build_features_as_of(cutoff_us: int, horizon_us: int) -> Column:
    """Build a row's features from changes before the cutoff and its label from the following horizon."""
    before_cutoff = f"time < {cutoff_us}"
    weight = f"if({before_cutoff}, bigint({_WEIGHT_SCALE} * pow(4, (time - {cutoff_us}) / {horizon_us})), 0)"
    return expr(
        f"""(max_by(action <> 'delete', if({before_cutoff}, seq, NULL)) AS alive,
             count_if({before_cutoff}) AS n_past,
             log1p(sum({weight}) / {_WEIGHT_SCALE}) AS activity,
             max({weight}) / {_WEIGHT_SCALE} AS recency,
             max(if(action = 'create', {weight}, 0)) / {_WEIGHT_SCALE} AS newness,
             any(time >= {cutoff_us} AND time < {cutoff_us + horizon_us}) AS changed_again)"""
    )


def _fit_logistic_regression(examples: DataFrame) -> list[float]:
    """Fit the intercept and coefficients from label counts per feature combination.

    The counts are sufficient statistics, so training is deterministic and needs only one pass over
    the examples. An L2 penalty of 1 keeps the coefficients finite on small training sets.
    """
    quantized = [
        F.round(col(name) * _FEATURE_SCALE) / _FEATURE_SCALE for name in _FEATURES
    ]
    counts = examples.groupBy(*quantized).agg(count("*"), count_if("changed_again"))
    bins = np.array(sorted(counts.collect()), dtype=float).reshape(
        -1, len(_FEATURES) + 2
    )
    design = np.column_stack([np.ones(len(bins)), bins[:, :-2]])
    n_rows, n_changed = bins[:, -2], bins[:, -1]
    coefficients = np.zeros(design.shape[1])
    for _ in range(_NEWTON_ITERATIONS):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (n_changed - n_rows * probs) - coefficients
        hessian = (design.T * (n_rows * probs * (1 - probs))) @ design + np.eye(
            len(coefficients)
        )
        coefficients += np.linalg.solve(hessian, gradient)
    return coefficients.tolist()
