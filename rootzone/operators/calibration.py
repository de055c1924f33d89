"""Estimation of constant offsets between replicate sensors with partially overlapping days.

The model is ``value = daily level + sensor offset``, fitted by least squares within each group of
replicates. Eliminating the daily levels leaves a linear system in the offsets alone. A typical
group has only a few sensors, and its system is solved directly in a single task.

Larger groups use the conjugate gradient method (Hestenes and Stiefel, 1952), preconditioned by
each sensor's day count. An iteration is a few joins and aggregations, so the group need not fit in
one task. In exact arithmetic, n sensors need at most n-1 iterations.

Offsets are only identifiable up to a constant within each connected component (sensors linked by
shared days), so each component is centred on 0. The iterations find the components by propagating
the minimum sensor id.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nanvl,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from rootzone.errors import DataQualityError
from rootzone.operators.cleaning import union_feeds
from rootzone.operators.skew import (
    GROUP_ROWS,
    compute_group_sizes,
    join_group_totals,
    split_by_groups,
    get_max_task_rows,
)
from rootzone.workspace import ObservedMetrics, compute_aggregates, materialize

# Maximum sensors per group for a single-task solve. Affects the query plan, not the offsets.
MAX_DIRECT_SOLVE_SENSORS = 1_000

# Identifies the set of sensors present on a day: the minimum id plus a 128-bit hash of all ids.
_SENSOR_SET_KEYS = ["_smallest", "_hash_a", "_hash_b"]


def fit_offsets(
    daily_df: DataFrame,
    group_cols: Sequence[str],
    sensor_col: str,
    day_col: str,
    value_col: str,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Fit sensor offsets, returning one row per sensor with ``n_days`` and ``offset``.

    ``daily_df`` must have one row per sensor and day. Each offset is within ``tolerance`` of the
    sensor's mean deviation from the daily levels.
    """
    links = materialize(
        _build_sensor_links(daily_df, group_cols, sensor_col, day_col, value_col)
    )
    group_sizes = compute_group_sizes(
        links, group_cols, count_distinct(sensor_col).alias("_sensors")
    )
    too_many_rows = col(GROUP_ROWS) > get_max_task_rows(links.sparkSession)
    large_groups = materialize(
        group_sizes.filter(too_many_rows | (col("_sensors") > MAX_DIRECT_SOLVE_SENSORS))
    )
    max_sensors = compute_aggregates(large_groups, most=F.max("_sensors"))["most"]
    if max_sensors is None:
        return _solve_directly(links, group_cols, sensor_col)
    small_group_links, large_group_links = split_by_groups(
        links, large_groups, group_cols
    )
    return _solve_directly(small_group_links, group_cols, sensor_col).unionByName(
        _solve_conjugate_gradient(
            materialize(large_group_links),
            group_cols,
            sensor_col,
            tolerance,
            10 * max_sensors,
        )
    )


def _solve_directly(
    links: DataFrame, group_cols: Sequence[str], sensor_col: str
) -> DataFrame:
    """Compute the minimum-norm least-squares fit, which is centred on 0 per connected component."""
    keys = [*group_cols, sensor_col]

    def solve_group(table: pa.Table) -> pa.Table:
        _, first_row_idx, sensor_idx = np.unique(
            table[sensor_col], return_index=True, return_inverse=True
        )
        sensor_sets = np.column_stack([table[name] for name in ("_hash_a", "_hash_b")])
        _, sensor_sets, set_sizes = np.unique(
            sensor_sets, axis=0, return_inverse=True, return_counts=True
        )
        day_counts = table["_days"].to_numpy()
        deviation_sums = np.bincount(sensor_idx, table["_excess"])
        n_days = np.bincount(sensor_idx, day_counts)
        laplacian = np.diag(n_days)
        for row_idx in np.split(np.argsort(sensor_sets), np.cumsum(set_sizes)[:-1]):
            laplacian[np.ix_(sensor_idx[row_idx], sensor_idx[row_idx])] -= day_counts[
                row_idx[0]
            ] / len(row_idx)
        offsets = (
            np.linalg.pinv(laplacian, rcond=1e-12, hermitian=True) @ deviation_sums
        )
        sensors = (
            table.select(keys)
            .take(first_row_idx)
            .append_column("n_days", [n_days.astype(np.int64)])
        )
        return sensors.append_column("offset", [offsets])

    output_template = links.select(
        *keys, col("_days").alias("n_days"), col("_excess").alias("offset")
    )
    return links.groupBy(*group_cols).applyInArrow(solve_group, output_template.schema)


def _solve_conjugate_gradient(
    links: DataFrame,
    group_cols: Sequence[str],
    sensor_col: str,
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Solve for the offsets iteratively, removing each group from the loop once it converges."""
    keys = [*group_cols, sensor_col]
    state = links.groupBy(*keys).agg(
        F.sum("_days").alias("n_days"),
        lit(0.0).alias("offset"),
        F.sum("_excess").alias("residual"),
        (F.sum("_excess") / F.sum("_days")).alias("direction"),
        F.min("_smallest").alias("linked_to"),
    )
    converged_dfs = []
    for _ in range(max_iterations):
        next_state = _conjugate_gradient_step(
            state.join(_apply_laplacian(state, links, group_cols, sensor_col), keys),
            group_cols,
            tolerance,
        )
        metrics = ObservedMetrics(next_state, n_open=count_if(~col("settled")))
        state = materialize(metrics.rows)
        converged_dfs.append(state.filter("settled"))
        if not metrics.result()["n_open"]:
            centered_df = _center_offsets(
                union_feeds(*converged_dfs), [*group_cols, "linked_to"]
            )
            return centered_df.select(*keys, "n_days", "offset")
        state = state.filter(~col("settled"))
    raise DataQualityError(
        f"Sensor offsets did not settle within {max_iterations} steps"
    )


def _build_sensor_links(
    daily_df: DataFrame,
    group_cols: Sequence[str],
    sensor_col: str,
    day_col: str,
    value_col: str,
) -> DataFrame:
    """Count days and sum deviations from the daily mean, per sensor and sensor set.

    Days with the same sensor set can be combined, so the solver never rescans the daily rows.
    """
    daily_stats = daily_df.groupBy(*group_cols, day_col).agg(
        avg(value_col).alias("_mean"),
        F.min(sensor_col).alias("_smallest"),
        bit_xor(xxhash64(sensor_col)).alias("_hash_a"),
        bit_xor(xxhash64(lit("b"), sensor_col)).alias("_hash_b"),
    )
    return (
        join_group_totals(daily_df, daily_stats, [*group_cols, day_col])
        .groupBy(*group_cols, *_SENSOR_SET_KEYS, sensor_col)
        .agg(
            count("*").alias("_days"),
            F.sum(col(value_col) - col("_mean")).alias("_excess"),
        )
    )


def _apply_laplacian(
    state: DataFrame, links: DataFrame, group_cols: Sequence[str], sensor_col: str
) -> DataFrame:
    """Multiply ``direction`` by the sensor graph's Laplacian and propagate component labels.

    ``image`` is the part of a sensor's summed deviation explained by offsets equal to ``direction``.
    """
    keys = [*group_cols, sensor_col]
    sensor_set_keys = [*group_cols, *_SENSOR_SET_KEYS]
    set_members = links.join(state.select(*keys, "direction", "linked_to"), keys)
    set_stats = set_members.groupBy(*sensor_set_keys).agg(
        avg("direction").alias("_mean"), F.min("linked_to").alias("_heard_of")
    )
    explained_deviation = col("_days") * (col("direction") - col("_mean"))
    return (
        join_group_totals(set_members, set_stats, sensor_set_keys)
        .groupBy(*keys)
        .agg(
            F.sum(explained_deviation).alias("image"),
            F.min("_heard_of").alias("_heard_of"),
        )
    )


def _conjugate_gradient_step(
    state: DataFrame, group_cols: Sequence[str], tolerance: float
) -> DataFrame:
    """Run one conjugate gradient iteration, with a separate step size for each group."""
    residual = col("residual")
    direction = col("direction")
    image = col("image")

    def weighted_dot(left: Column, right: Column) -> Column:
        return F.sum(left * right / col("n_days"))

    error = weighted_dot(residual, residual)
    curvature = F.sum(direction * image)
    step_size = zeroifnull(when(error > tolerance**2, try_divide(error, curvature)))
    next_error = (
        error
        - 2 * step_size * weighted_dot(residual, image)
        + step_size**2 * weighted_dot(image, image)
    )
    within_tolerance = nanvl(next_error, lit(0.0)) <= tolerance**2
    step_params = state.groupBy(*group_cols).agg(
        step_size.alias("_length"),
        zeroifnull(try_divide(next_error, error)).alias("_memory"),
        (within_tolerance & bool_and(col("_heard_of") == col("linked_to"))).alias(
            "_settled"
        ),
    )
    next_residual = residual - col("_length") * image
    return (
        join_group_totals(state, step_params, group_cols)
        .withColumns(
            {
                "offset": col("offset") + col("_length") * direction,
                "residual": next_residual,
                "direction": next_residual / col("n_days") + col("_memory") * direction,
                "linked_to": col("_heard_of"),
                "settled": col("_settled"),
            }
        )
        .drop("image", "_heard_of", "_length", "_memory", "_settled")
    )


def _center_offsets(state: DataFrame, component_keys: Sequence[str]) -> DataFrame:
    component_means = state.groupBy(*component_keys).agg(avg("offset").alias("_centre"))
    centered_offset = col("offset") - col("_centre")
    return join_group_totals(state, component_means, component_keys).withColumn(
        "offset", centered_offset
    )
