"""Single-pass least-squares fits: Spark sums the cross products, and only the small Gram matrix is collected."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame


def compute_gram_matrix(
    df: DataFrame, terms: Sequence[str], weight: str = "1"
) -> np.ndarray:
    """Return the weighted sum of products for each pair of SQL terms, or zeros for an empty DataFrame."""
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    values = df.selectExpr(
        *(f"double({term}) AS t{i}" for i, term in enumerate(terms)),
        f"double({weight}) AS w",
    )
    totals = values.selectExpr(
        *(f"coalesce(sum(w * t{i} * t{j}), 0D)" for i, j in index_pairs)
    ).first()
    gram = np.zeros((len(terms), len(terms)))
    for (i, j), total in zip(index_pairs, totals):
        gram[i, j] = gram[j, i] = total
    return gram


def least_squares(
    gram: np.ndarray, features: Sequence[int], target: int, ridge: float = 0.0
) -> np.ndarray:
    """Regress term ``target`` on terms ``features``; if not unique, return the coefficients of minimum scaled norm."""
    features = list(features)
    normal_matrix = gram[np.ix_(features, features)]
    scale = np.sqrt(
        np.where(normal_matrix.diagonal() > 0, normal_matrix.diagonal(), 1.0)
    )
    scaled = normal_matrix / np.outer(scale, scale) + ridge * np.eye(len(features))
    return (
        np.linalg.lstsq(scaled, gram[features, target] / scale, rcond=1e-12)[0] / scale
    )


def non_negative_least_squares(
    gram: np.ndarray, feature_count: int, target: int
) -> np.ndarray:
    """Fit non-negative coefficients for the first ``feature_count`` terms by exhaustive subset search."""
    best_coefficients = np.zeros(feature_count)
    best_gain = 0.0
    for subset_size in range(1, feature_count + 1):
        for subset in map(list, combinations(range(feature_count), subset_size)):
            coefficients = np.zeros(feature_count)
            coefficients[subset] = least_squares(gram, subset, target)
            gain = coefficients @ gram[:feature_count, target]
            if (coefficients >= 0).all() and gain > best_gain:
                best_coefficients, best_gain = coefficients, gain
    return best_coefficients


def linear_predictor_sql(coefficients: Sequence[float], terms: Sequence[str]) -> str:
    """Return the SQL expression for a fitted linear model's prediction."""
    return (
        "("
        + " + ".join(
            f"{float(coef)!r}D * ({term})" for coef, term in zip(coefficients, terms)
        )
        + ")"
    )
