"""Grouped aggregation with a separate aggregate function for each column."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    lit,
    map_from_entries,
    median,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    var_samp,
    when,
)

from rootzone.errors import RecipeError
from rootzone.operators.cleaning import is_numeric
from rootzone.operators.joins import attach_all
from rootzone.operators.ordering import number_rows_by_range_partition
from rootzone.operators.skew import (
    find_skewed_groups,
    join_null_safe,
    repartition_by_row_count,
    split_by_groups,
)
from rootzone.workspace import materialize

AggregateFunction = str | Callable[[Column], Column]

_UNORDERED_AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "mean": avg,
    "sum": lambda value: coalesce(F.sum(value), lit(0)),
    "count": F.count,
    "min": F.min,
    "max": F.max,
    "median": median,
    "std": stddev_samp,
    "var": var_samp,
    "nunique": count_distinct,
}
_TIME_ORDERED_AGGREGATES = {"first": F.min, "last": F.max}
_ADDITIVE_AGGREGATES = {"mean", "sum", "count"}
_MERGEABLE_AGGREGATES = {*_ADDITIVE_AGGREGATES, "min", "max", *_TIME_ORDERED_AGGREGATES}

FUNCTIONS = (*_UNORDERED_AGGREGATES, *_TIME_ORDERED_AGGREGATES)
NUMERIC_FUNCTIONS = ("mean", "sum", "median", "std", "var")


@dataclass(frozen=True)
class Measure:
    """An output column, defined by a name from ``FUNCTIONS`` or a custom ``Column`` aggregate.

    The built-in functions ignore nulls. With no non-null values, ``sum`` and the counts return 0
    and the others return null. ``first`` and ``last`` order by time and break ties by value, so
    they never depend on row order.
    """

    column: str
    function: AggregateFunction
    renamed: str | None = None

    def __post_init__(self):
        if not callable(self.function) and self.function not in FUNCTIONS:
            raise RecipeError(
                f"Unknown function {self.function!r}; choose from {FUNCTIONS}"
            )

    @property
    def name(self) -> str:
        """The name of the output column."""
        return self.renamed or self.column


def measures_from_scheme(
    scheme: Mapping[AggregateFunction, Sequence[str]],
) -> list[Measure]:
    """Build measures from a function-to-columns mapping. Repeated columns use the last function."""
    functions = {
        column: function for function, columns in scheme.items() for column in columns
    }
    return [Measure(column, function) for column, function in functions.items()]


def measures_by_type(df: DataFrame, columns: Sequence[str]) -> list[Measure]:
    """Build default measures: ``mean`` for numeric columns and ``last`` for all others."""
    return [
        Measure(name, "mean" if is_numeric(df, name) else "last") for name in columns
    ]


def aggregate(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
    time: str | None = None,
) -> DataFrame:
    """Group by ``keys`` and compute each measure. ``time`` orders ``first`` and ``last``."""
    ordered_cols = [
        m.column for m in measures if m.function in _TIME_ORDERED_AGGREGATES
    ]
    if ordered_cols and time is None:
        raise RecipeError(
            f"The first or last value of {ordered_cols} needs a time column"
        )
    if (
        ordered_cols
        and _all_mergeable(measures)
        and not any(is_numeric(df, c) for c in ordered_cols)
    ):
        # First/last on strings forces a sort aggregate, so hash-aggregate first to shrink its input.
        return _merge(
            _combine_partial_aggregates(
                _with_partial_aggregates(df, measures), keys, measures, time
            ),
            keys,
            measures,
        )
    has_median = any(m.function == "median" for m in measures)
    skewed_groups = find_skewed_groups(df, keys) if has_median else None
    if skewed_groups is None:
        return _aggregate_single_pass(df, keys, measures, time)
    unskewed_df, skewed_df = split_by_groups(df, skewed_groups, keys)
    return _aggregate_single_pass(unskewed_df, keys, measures, time).unionByName(
        _aggregate_with_exact_medians(materialize(skewed_df), keys, measures, time)
    )


def aggregate_joined(
    df: DataFrame,
    covariates: DataFrame,
    on: Sequence[str],
    keys: Sequence[str],
    measures: Sequence[Measure],
    time: str,
    period: Column | None = None,
    even_rows: int | None = None,
) -> DataFrame:
    """Compute :func:`aggregate` over ``df`` left-joined to ``covariates``.

    If all measures are mergeable, join fan-out is avoided. The covariates are pre-aggregated per
    join key, so each row of ``df`` joins to at most one row and is weighted by its match count.

    ``period`` is a coarser form of the last join key, with few key values per period, such as the
    day of a time slot. Joining by period lets rows be partially aggregated before the next shuffle.

    If no period is skewed, and each group lies within one period and one value of the other join
    keys, pass the approximate row count as ``even_rows``. Each side is then shuffled only once.
    """
    if not _all_mergeable(measures):
        return aggregate(attach_all(df, covariates, on), keys, measures, time)
    left_measures = [m for m in measures if m.column in df.columns]
    right_measures = [m for m in measures if m not in left_measures]
    # All covariates matching a row share its timestamp, so first and last reduce to min and max.
    to_min_max = {"first": "min", "last": "max"}
    unordered_measures = [
        Measure(m.column, to_min_max.get(m.function, m.function), m.name)
        for m in right_measures
    ]
    period = col(on[-1]) if period is None else period
    join_sides = (df, covariates.dropna(subset=list(on)))
    df, covariates = (side.withColumn("_period", period) for side in join_sides)
    join_keys = [*on[:-1], "_period"]
    is_balanced = even_rows is not None
    if is_balanced:
        df, covariates = (
            repartition_by_row_count(side, even_rows, *join_keys)
            for side in (df, covariates)
        )
        keys = [*keys, "_period"]
    covariate_aggs = _combine_partial_aggregates(
        _with_partial_aggregates(covariates, unordered_measures),
        [*on, "_period"],
        unordered_measures,
    )
    lookup_df = _collect_lookup_map(covariate_aggs, join_keys, on[-1])
    # A plain join preserves the partitioning. A null-safe join lets Spark split a skewed period.
    if is_balanced:
        joined_df = df.join(lookup_df, join_keys, "left")
    else:
        joined_df = join_null_safe(df, lookup_df, join_keys, "left")
    entry = try_element_at("_entry", on[-1])
    enriched_df = joined_df.withColumn("_entry", entry).select(*df.columns, "_entry.*")
    weighted_df = _with_partial_aggregates(
        enriched_df, left_measures, weight=coalesce("_rows", lit(1))
    )
    return _merge(
        _combine_partial_aggregates(weighted_df, keys, measures, time), keys, measures
    ).drop("_period")


def _collect_lookup_map(
    lookup_df: DataFrame, group_cols: Sequence[str], key: str
) -> DataFrame:
    """Collect each group into an ``_entry`` map from ``key`` to a struct of the other columns."""
    entries = collect_list(
        struct(key, struct(*lookup_df.drop(*group_cols, key).columns))
    )
    return lookup_df.groupBy(*group_cols).agg(map_from_entries(entries).alias("_entry"))


def _all_mergeable(measures: Sequence[Measure]) -> bool:
    return all(m.function in _MERGEABLE_AGGREGATES for m in measures)


def _first_or_last_by_time(function: str, value: Column, time: str) -> Column:
    timestamped = when(
        value.isNotNull(), struct(col(time).alias("time"), value.alias("value"))
    )
    return _TIME_ORDERED_AGGREGATES[function](timestamped)["value"]


def _aggregate_single_pass(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Measure], time: str | None
) -> DataFrame:
    def build_agg_expr(measure: Measure) -> Column:
        value = col(measure.column)
        if measure.function in _TIME_ORDERED_AGGREGATES:
            return _first_or_last_by_time(measure.function, value, time)
        return _UNORDERED_AGGREGATES.get(measure.function, measure.function)(value)

    if not measures:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(*(build_agg_expr(m).alias(m.name) for m in measures))


def _with_partial_aggregates(
    df: DataFrame, measures: Sequence[Measure], weight: Column | int = 1
) -> DataFrame:
    """Add partial aggregate columns for each measure, counting each row ``weight`` times."""
    partial_exprs = {}
    for m in measures:
        value = col(m.column)
        if m.function != "count":
            partial_exprs[f"_part_{m.name}"] = (
                value * weight if m.function in _ADDITIVE_AGGREGATES else value
            )
        if m.function in _ADDITIVE_AGGREGATES:
            partial_exprs[f"_count_{m.name}"] = when(
                value.isNotNull(), weight
            ).otherwise(0)
    return df.withColumns(partial_exprs)


def _combine_partial_aggregates(
    partials_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
    time: str | None = None,
) -> DataFrame:
    """Combine partial aggregates for :func:`_merge`, one row per key and first/last candidate."""
    group_cols = list(dict.fromkeys(keys))
    agg_exprs = [F.count("*").alias("_rows")]
    if time:
        agg_exprs += [F.min(time).alias("_first_time"), F.max(time).alias("_last_time")]
    for m in measures:
        partial_cols = [
            name
            for name in (f"_part_{m.name}", f"_count_{m.name}")
            if name in partials_df.columns
        ]
        if m.function in _TIME_ORDERED_AGGREGATES:
            group_cols += partial_cols
        else:
            combine = (
                F.sum
                if m.function in _ADDITIVE_AGGREGATES
                else _UNORDERED_AGGREGATES[m.function]
            )
            agg_exprs += [combine(name).alias(name) for name in partial_cols]
    return partials_df.groupBy(*group_cols).agg(*agg_exprs)


def _merge(
    partials_df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    def build_merge_expr(measure: Measure) -> Column:
        partial = col(f"_part_{measure.name}")
        count = col(f"_count_{measure.name}")
        if measure.function in _TIME_ORDERED_AGGREGATES:
            return _first_or_last_by_time(
                measure.function, partial, f"_{measure.function}_time"
            )
        if measure.function not in _ADDITIVE_AGGREGATES:
            return _UNORDERED_AGGREGATES[measure.function](partial)
        if measure.function == "mean":
            return try_divide(F.sum(partial), F.sum(count))
        return _UNORDERED_AGGREGATES["sum"](
            partial if measure.function == "sum" else count
        )

    return partials_df.groupBy(*keys).agg(
        *(build_merge_expr(m).alias(m.name) for m in measures)
    )


def _aggregate_with_exact_medians(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Measure], time: str | None
) -> DataFrame:
    """Aggregate skewed groups, computing exact medians with a distributed sort."""
    median_measures = [m for m in measures if m.function == "median"]
    group_cols = [*keys, "_measure"]
    unpivoted_df = (
        df.select(
            *keys,
            *(col(m.column).cast("double").alias(m.name) for m in median_measures),
        )
        .unpivot(list(keys), None, "_measure", "_value")
        .dropna(subset="_value")
    )
    group_sizes = materialize(
        unpivoted_df.groupBy(*group_cols).agg(F.count("*").alias("_size"))
    )
    ranked_df = join_null_safe(
        number_rows_by_range_partition(unpivoted_df, group_cols, ["_value"], "_rank"),
        group_sizes,
        group_cols,
    )
    medians_df = (
        ranked_df.filter(F.abs(2 * col("_rank") + 1 - col("_size")) <= 1)
        .groupBy(*keys)
        .pivot("_measure", [m.name for m in median_measures])
        .avg("_value")
    )
    other_aggs_df = _aggregate_single_pass(
        df, keys, [m for m in measures if m not in median_measures], time
    )
    return join_null_safe(other_aggs_df, medians_df, keys, "left")
