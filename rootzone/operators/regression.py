"""Per-group correlations and small regressions, using partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from rootzone.operators.skew import join_group_totals


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        _is_non_constant(x) & _is_non_constant(y),
        try_divide(covar_pop(x, y), stddev_product),
    )


def fit_grouped_regressions(
    df: DataFrame,
    keys: Sequence[str],
    features: tuple[str, str],
    target: str,
    min_rows: int = 10,
    max_shared_variance: float = 0.9999,
) -> DataFrame:
    """Fit a least-squares regression of ``target`` on two features and an intercept for each key.

    Returns ``n_rows``, ``intercept``, ``<feature>_coef`` and ``rmse``. The fit is null for too few
    rows, or for features that are constant or nearly collinear. ``df`` must have no nulls, and is
    read twice: RMSE is computed from residuals because the single-pass formula suffers from
    catastrophic cancellation for a close fit.
    """
    u, v = features
    var_u = var_pop(u)
    var_v = var_pop(v)
    cov_uv = covar_pop(u, v)
    cov_uy = covar_pop(u, target)
    cov_vy = covar_pop(v, target)
    is_solvable = (count("*") >= min_rows) & (
        correlation(u, v) ** 2 <= max_shared_variance
    )
    determinant = when(is_solvable, var_u * var_v - cov_uv * cov_uv)
    u_coef = (cov_uy * var_v - cov_vy * cov_uv) / determinant
    v_coef = (cov_vy * var_u - cov_uy * cov_uv) / determinant
    coefficients = df.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        (avg(target) - u_coef * avg(u) - v_coef * avg(v)).alias("intercept"),
        u_coef.alias(f"{u}_coef"),
        v_coef.alias(f"{v}_coef"),
    )
    prediction = col("intercept") + sum(
        col(f"{name}_coef") * col(name) for name in features
    )
    return (
        join_group_totals(df, coefficients, keys)
        .groupBy(coefficients.columns)
        .agg(sqrt(avg((col(target) - prediction) ** 2)).alias("rmse"))
    )


def _is_non_constant(column: str) -> Column:
    return F.min(column) < F.max(column)
