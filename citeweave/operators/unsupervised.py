"""Unsupervised link prediction from pair features."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions.columns import flag
from citeweave.operators.comparison import FEATURES
from citeweave.runtime import materialize_measured, compute_aggregates


def predict_unsupervised(
    pair_features: DataFrame, positive_rate: float = 0.5
) -> DataFrame:
    """Add a ``score`` and a binary ``prediction`` based only on the pair features.

    All features are higher for linked papers and otherwise weakly correlated, so their first principal
    component serves as a link score. Roughly the top ``positive_rate`` fraction of pairs are predicted as links.
    Dot products are square-root transformed so that a few long documents do not dominate the scale.
    """
    sqrt_cols = [F.sqrt(name) for name in FEATURES]
    materialized, metrics = materialize_measured(
        pair_features,
        covariance=F.array(
            *(
                F.coalesce(F.covar_pop(a, b), F.lit(0.0))
                for a in sqrt_cols
                for b in sqrt_cols
            )
        ),
    )
    covariance = np.reshape(metrics["covariance"], (len(sqrt_cols), -1))
    stddevs = np.sqrt(covariance.diagonal())
    scale = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 1e-9)
    component = np.linalg.eigh(covariance * np.outer(scale, scale)).eigenvectors[:, -1]

    score = sum(
        column * weight
        for column, weight in zip(sqrt_cols, (np.abs(component) * scale).tolist())
    )
    threshold = compute_aggregates(
        materialized, threshold=F.percentile_approx(score, 1 - positive_rate)
    )["threshold"]
    return materialized.withColumns(
        {"score": score, "prediction": flag(score > F.lit(threshold))}
    )
