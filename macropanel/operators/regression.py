"""Multi-target ridge regression, fitted from a single aggregation over the data."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, map_from_arrays, zeroifnull

# Floating-point sums vary with summation order, so coefficients are rounded for reproducibility.
COEFFICIENT_DECIMALS = 8


def linear_score(coefficients: Column, features: Sequence[str]) -> Column:
    """Return the intercept (`coefficients[0]`) plus the weighted sum of the features."""
    terms = (
        coefficients[index] * col(name) for index, name in enumerate(features, start=1)
    )
    return sum(terms, start=coefficients[0])


def coefficient_array(values: Iterable[float]) -> Column:
    """Return the fitted coefficients as an array literal of rounded doubles."""
    return expr(
        f"array({', '.join(f'{value:.{COEFFICIENT_DECIMALS}f}D' for value in values)})"
    )


@dataclass(frozen=True)
class LinearModel:
    """A fitted model with one coefficient matrix per `segment` value and one column per target."""

    features: Sequence[str]
    targets: Sequence[str]
    segment: Column
    coefficients: Mapping[object, np.ndarray]

    def predict(self, target: str) -> Column:
        """Return the prediction for `target`, or zero for segments with no training rows."""
        if not self.coefficients:
            return lit(0.0)
        target_index = self.targets.index(target)
        arrays = [
            coefficient_array(matrix[:, target_index])
            for matrix in self.coefficients.values()
        ]
        by_segment = map_from_arrays(lit(list(self.coefficients)), array(*arrays))
        return zeroifnull(linear_score(by_segment[self.segment], self.features))


def fit_linear(
    df: DataFrame,
    features: Sequence[str],
    targets: Sequence[str],
    segment: Column | None = None,
    ridge: float = 5.0,
) -> LinearModel:
    """Fit a ridge regression per value of a low-cardinality `segment`.

    Rows with any missing target are dropped. The intercept is also penalised, so when the targets
    are residuals from a baseline, predictions shrink to that baseline where data is scarce.
    """
    segment = lit(True) if segment is None else segment
    regressors = ["1D", *features]
    terms = [*regressors, *targets]
    upper_indices = np.triu_indices(len(regressors), m=len(terms))
    sums_sql = ", ".join(
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(*upper_indices)
    )
    training_df = df.dropna(subset=list(targets))
    moments = training_df.groupBy(segment.alias("segment")).agg(
        expr(f"array({sums_sql})")
    )

    coefficients = {}
    for segment_value, cross_products in sorted(moments.collect()):
        matrix = np.zeros((len(regressors), len(terms)))
        matrix[upper_indices] = cross_products
        gram, xty = np.split(matrix, [len(regressors)], axis=1)
        gram = gram + np.triu(gram, 1).T + ridge * np.eye(len(regressors))
        coefficients[segment_value] = np.linalg.solve(gram, xty)
    return LinearModel(features, targets, segment, coefficients)
