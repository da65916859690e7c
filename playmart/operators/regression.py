"""Grouped regression: fits one small model per group in parallel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ridge_by_group(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    penalty: float,
) -> DataFrame:
    """Fit a ridge regression per group.

    Returns `row_count`, `intercept`, a coefficient column named after each feature, and `rmse`.

    The fit minimizes the squared errors plus `penalty` times the squared coefficients; the intercept
    is not penalized. It needs only means and covariances, so each task shuffles a few partial aggregates
    per group, regardless of group size. The columns must not contain nulls.
    """
    variables = [*features, target]
    num_features = len(features)
    matrix_indices = [
        (row, col) for row in range(num_features + 1) for col in range(num_features + 1)
    ]
    moments_df = df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        *(F.avg(name).alias(f"mean_{i}") for i, name in enumerate(variables)),
        *(
            F.covar_pop(variables[row], variables[col]).alias(f"cov_{row}_{col}")
            for row, col in matrix_indices
            if row <= col
        ),
    )

    def build_scatter_sql(row: int, col: int) -> str:
        return f"cov_{min(row, col)}_{max(row, col)} * row_count + {penalty if row == col < num_features else 0}D"

    # Gauss-Jordan elimination on the penalized scatter matrix, which is positive definite and needs no
    # row swaps. It leaves the coefficients in the last column and the minimized objective at the bottom right.
    matrix_df = moments_df.withColumns(
        {
            f"m_{row}_{col}": F.expr(build_scatter_sql(row, col))
            for row, col in matrix_indices
        }
    )
    for pivot in range(num_features):
        updates = {}
        for row, col in matrix_indices:
            if col > pivot:
                scaled_sql = f"try_divide(m_{pivot}_{col}, m_{pivot}_{pivot})"
                updates[f"m_{row}_{col}"] = F.expr(
                    scaled_sql
                    if row == pivot
                    else f"m_{row}_{col} - m_{row}_{pivot} * {scaled_sql}"
                )
        matrix_df = matrix_df.withColumns(updates)

    coefficients = [f"m_{i}_{num_features}" for i in range(num_features)]
    weighted_means_sql = " + ".join(
        f"{coefficient} * mean_{i}" for i, coefficient in enumerate(coefficients)
    )
    squared_norm_sql = " + ".join(
        f"pow({coefficient}, 2)" for coefficient in coefficients
    )
    return matrix_df.selectExpr(
        *keys,
        "row_count",
        f"mean_{num_features} - ({weighted_means_sql}) AS intercept",
        *(
            f"{coefficient} AS {name}"
            for coefficient, name in zip(coefficients, features)
        ),
        f"sqrt(greatest(m_{num_features}_{num_features} - {penalty}D * ({squared_norm_sql}), 0D) / row_count) AS rmse",
    )
