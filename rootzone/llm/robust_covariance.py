"""Minimum covariance determinant estimates for many cohorts at once, in built-in functions.

The estimate is the mean and covariance of that share of a cohort's rows whose covariance has the
least determinant, so outliers cannot pull it towards themselves. It is found by concentration
steps (Rousseeuw and Van Driessen, 1999): keep the rows nearest to the current estimate, and
estimate again from those.

A step is one aggregation over all rows. They are summed in thin shells of equal distance, and the
nearest shells are kept, the last of them in part. So a cohort is never sorted or gathered.
"""

import logging
import math
from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_and,
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from rootzone.llm.staging import stage, staged
from rootzone.operators.skew import join_group_totals

log = logging.getLogger(__name__)

SHELLS_PER_E_FOLD = 64
CONVERGENCE_TOLERANCE = 1e-3


@staged
def fit_estimates(
    points: DataFrame,
    floors: Sequence[float],
    support: float = 0.75,
    min_rows: int | Column = 30,
    max_steps: int = 20,
) -> DataFrame:
    """The ``center`` and ``precision`` of each ``cohort`` that has at least ``min_rows`` points.

    ``points`` has a ``cohort`` and an array ``vector``, neither null, and is read once per step.
    The squares of ``floors`` are added to the variances, which keeps a covariance invertible where
    most rows agree exactly (Boudt et al., 2020). The search starts from both the median and the
    mean, and ends once no ``log_det`` falls by ``CONVERGED`` any more. A cohort in which one still
    fell in the last of ``max_steps`` is not ``converged``, which is also logged.
    """
    if not 0.5 <= support < 1 or min(floors) <= 0 or max_steps < 1:
        raise ValueError(
            "support must lie in [0.5, 1), and floors and max_steps must be positive"
        )
    concentrate = _make_concentration_step(points, floors, support)
    estimates = stage(_initial_estimates(points, floors, min_rows))
    still_falls = col("previous_log_det") - col("log_det") > CONVERGENCE_TOLERANCE
    for _ in range(max_steps):
        estimates = stage(concentrate(estimates))
        if estimates.filter(still_falls).isEmpty():
            break
    else:
        log.warning("Some estimates were still improving after %d steps", max_steps)
    best = F.min(struct("log_det", "start", "center", "precision")).alias("best")
    found = estimates.groupBy("cohort").agg(
        best, bool_and(~still_falls).alias("converged")
    )
    return found.select("cohort", "best.*", "converged").drop("start")


def squared_distance(size: int) -> Column:
    """The squared Mahalanobis distance of ``vector`` from ``center``, under ``precision``."""
    terms = (
        f"{1 + (i != j)} * precision[{i * size + j}] * {_deviation_sql(i)} * {_deviation_sql(j)}"
        for i, j in _upper_triangle_indices(size)
    )
    return F.abs(expr(" + ".join(terms)))


def chi_square_cdf(value: float, degrees: int) -> float:
    """The distribution function of chi-square, by the series of the incomplete gamma function."""
    shape, half = degrees / 2, value / 2
    logs = (
        (shape + n) * math.log(half) - half - math.lgamma(shape + n + 1)
        for n in range(1000)
    )
    return sum(map(math.exp, logs))


def chi_square_quantile(share: float, degrees: int) -> float:
    """The inverse of :func:`chi_square_share`, by bisection."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < share else (low, middle)
        )
    return high


def _initial_estimates(
    points: DataFrame, floors: Sequence[float], min_rows: int | Column
) -> DataFrame:
    size = len(floors)
    quartiles = _build_array(
        size, lambda i: f"approx_percentile(vector[{i}], array(.25, .5, .75), 500)"
    )
    cohorts = points.groupBy("cohort").agg(
        count("*").alias("rows"),
        quartiles.alias("q"),
        _build_array(size, lambda i: f"avg(vector[{i}])").alias("mean"),
    )
    centers = array(_build_array(size, lambda i: f"q[{i}][1]"), "mean")

    def precision(i: int, j: int) -> str:
        return (
            f"1 / (pow(q[{i}][2] - q[{i}][0], 2) + {floors[i] ** 2:e})"
            if i == j
            else "0d"
        )

    return cohorts.filter(col("rows") >= min_rows).select(
        "cohort",
        posexplode(centers).alias("start", "center"),
        _build_matrix(size, precision).alias("precision"),
        lit(math.inf).alias("log_det"),
    )


def _make_concentration_step(
    points: DataFrame, floors: Sequence[float], support: float
) -> Callable[[DataFrame], DataFrame]:
    """The step that leads from one table of estimates to the next."""
    size = len(floors)
    keys = ["cohort", "start", "previous_log_det"]
    moments = {f"m{i}": f"vector[{i}]" for i in range(size)}
    moments |= {
        f"m{i}_{j}": f"vector[{i}] * vector[{j}]"
        for i, j in _upper_triangle_indices(size)
    }
    sums = [expr(f"sum({moment}) AS {name}") for name, moment in moments.items()]
    means = [
        expr(f"sum(kept * {name}) / sum(kept * rows) AS {name}") for name in moments
    ]
    shell = F.floor(SHELLS_PER_E_FOLD * F.log(squared_distance(size) + 1e-3)).alias(
        "shell"
    )

    cohort = Window.partitionBy("cohort", "start")
    rows = col("rows")
    nearer = F.sum(rows).over(cohort.orderBy("shell")) - rows
    room = ceil(support * F.sum(rows).over(cohort)) - nearer
    kept = greatest(lit(0.0), least(lit(1.0), room / rows))

    # Trimming shrinks the covariance of normal data by a known factor, which is undone here.
    correction = support / chi_square_cdf(chi_square_quantile(support, size), size + 2)

    def covariance(i: int, j: int) -> str:
        floor = floors[i] ** 2 if i == j else 0
        return f"{correction:e} * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {floor:e}"

    center = _build_array(size, lambda i: f"m{i}").alias("center")
    inverted = _invert_matrix(_build_matrix(size, covariance), size).alias("inverted")

    def step(estimates: DataFrame) -> DataFrame:
        previous = estimates.withColumn("previous_log_det", col("log_det"))
        return (
            join_group_totals(points, previous, ["cohort"])
            .groupBy(*keys, shell)
            .agg(count("*").alias("rows"), *sums)
            .withColumn("kept", kept)
            .groupBy(*keys)
            .agg(*means)
            .select(*keys, center, inverted)
            .select(*keys, "center", "inverted.*")
        )

    return step


def _invert_matrix(matrix: Column, size: int) -> Column:
    """The inverse and log-determinant of a positive definite matrix, by Gauss-Jordan steps."""

    def state(cells: Column, log_det: Column) -> Column:
        return struct(cells.alias("precision"), log_det.alias("log_det"))

    def eliminate(so_far: Column, k: Column) -> Column:
        cells = so_far["precision"]
        pivot = cells[k * size + k]

        def cell(value: Column, place: Column) -> Column:
            i, j = F.floor(place / size), place % size
            return (
                when((i == k) & (j == k), 1 / pivot)
                .when(i == k, value / pivot)
                .when(j == k, -value / pivot)
                .otherwise(value - cells[i * size + k] * cells[k * size + j] / pivot)
            )

        return state(transform(cells, cell), so_far["log_det"] + F.log(pivot))

    return aggregate(
        sequence(lit(0), lit(size - 1)), state(matrix, lit(0.0)), eliminate
    )


def _deviation_sql(i: int) -> str:
    return f"(vector[{i}] - center[{i}])"


def _upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(size), 2))


def _build_array(size: int, element: Callable[[int], str]) -> Column:
    return expr(f"array({', '.join(map(element, range(size)))})")


def _build_matrix(size: int, cell: Callable[[int, int], str]) -> Column:
    """A square matrix as one array, row after row."""
    return _build_array(size * size, lambda place: cell(*divmod(place, size)))
