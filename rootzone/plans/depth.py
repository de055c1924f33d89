"""The ``depth`` loader: daily soil series per plot, cleaned and pivoted by depth."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from rootzone.columns import SERIES, TIME_INDEX
from rootzone.errors import RecipeError
from rootzone.functions.soil import CURVE_FIELDS
from rootzone.functions.text import composite_key
from rootzone.functions.times import calendar_parts
from rootzone.operators import quality
from rootzone.operators.cleaning import fill_nulls, flag_missing, missing_flag
from rootzone.operators.joins import deduplicate_with_counts
from rootzone.operators.ordering import position
from rootzone.operators.reshape import pivot_column_name, pivot_levels
from rootzone.operators.retention import (
    CURVE,
    HAS_CURVE,
    find_sites_without_curve,
    to_water_content,
)
from rootzone.operators.skew import is_broadcastable
from rootzone.options import Options
from rootzone.plans import pears
from rootzone.plans.panel import Panel
from rootzone.plans.pears import DATE, DEPTH, MOISTURE, TEMPERATURE, YEAR
from rootzone.sources.catalog import Catalog
from rootzone.sources.sql import SqlQuery
from rootzone.workspace import ObservedMetrics, literal_table, materialize

log = logging.getLogger(__name__)

# Defaults for missing records: no root pruning, full irrigation, and no water applied that day.
DEFAULT_FILLS = {
    "pruning_treatment": "NRP",
    "irrigation_treatment": "FI",
    "irrigation_amount": 0.0,
}
# Sentinel values for depths with no reading. Both are outside the sensor's range.
DEFAULT_DEPTH_FILLS = {MOISTURE: 1.0, TEMPERATURE: -10.0}


@dataclass(frozen=True)
class DepthOptions(Options):
    """Options for building the depth-profile panel.

    ``sql`` replaces the built-in star join. It must return the ``series`` columns, ``time`` and
    ``avg_moist``, plus ``depth_cm`` and ``avg_soil_temp`` when pivoting. ``extra_measures`` are
    also pivoted by depth. Other columns pass through, and fail the job if they vary by depth.
    Temperature hardly varies with depth, so only ``temperature_depths`` get a column.
    """

    loader: ClassVar[str] = "depth"

    sql: SqlQuery | None = None
    series: tuple[str, ...] = ("orchard_id", "plot_id", DEPTH, YEAR)
    time: str = DATE
    fills: Mapping[str, str | int | float] = field(default_factory=DEFAULT_FILLS.copy)
    sensor_limit: float = quality.SENSOR_LIMIT
    min_rows: int = quality.MIN_ROWS
    pivot: bool = True
    depths: tuple[int, ...] = (30, 60, 90)
    temperature_depths: tuple[int, ...] = (30,)
    depth_fills: Mapping[str, float] = field(default_factory=DEFAULT_DEPTH_FILLS.copy)
    extra_measures: tuple[str, ...] = ()

    def check(self) -> None:
        """Validate that the series key, depths and measures can be pivoted."""
        if not set(self.series) - {DEPTH}:
            raise RecipeError("series needs a column other than the depth")
        if not self.depths or not set(self.temperature_depths) <= set(self.depths):
            raise RecipeError(
                "depths must not be empty, and must include temperature_depths"
            )
        if set(self.extra_measures) & {
            *self.series,
            self.time,
            DEPTH,
            MOISTURE,
            TEMPERATURE,
        }:
            raise RecipeError("extra_measures cannot be keys or standard measures")
        if not set(self.depth_fills) <= set(self.measures):
            raise RecipeError(f"depth_fills can only fill {', '.join(self.measures)}")

    @property
    def measures(self) -> tuple[str, ...]:
        """The columns that have a value at each depth."""
        return (MOISTURE, TEMPERATURE, *self.extra_measures)

    @property
    def rules(self) -> quality.SeriesQualityRules:
        """The quality rules that each single-depth series must pass."""
        return quality.SeriesQualityRules(self.sensor_limit, self.min_rows)

    @property
    def panel_series(self) -> tuple[str, ...]:
        """The series key of the output panel, excluding depth when pivoted."""
        return tuple(name for name in self.series if not (self.pivot and name == DEPTH))

    def measure_columns(self, measure: str) -> list[str]:
        """Return the panel's column names for one of the ``measures``."""
        depths = self.temperature_depths if measure == TEMPERATURE else self.depths
        return (
            [pivot_column_name(measure, depth) for depth in depths]
            if self.pivot
            else [measure]
        )

    def tables(self, catalog: Catalog) -> list[str]:
        """Return the declared tables the loader reads. Custom SQL inputs can have any schema."""
        return [] if self.sql else list(pears.TABLES)

    def columns(self, catalog: Catalog) -> list[str]:
        """Return the panel's columns, raising on missing source columns without running a job."""
        columns = self.sql.run(catalog).columns if self.sql else pears.LONG_COLUMNS
        required_columns = {*self.series, self.time, MOISTURE, *self.fills}
        if self.pivot:
            required_columns |= {DEPTH, *self.measures}
        if missing_columns := sorted(required_columns - set(columns)):
            raise RecipeError(f"The long table lacks the columns {missing_columns}")
        moisture_columns = self.measure_columns(MOISTURE)
        pivot_mapping = {
            measure: self.measure_columns(measure) for measure in self.measures
        }
        pivot_mapping |= {
            DEPTH: [],
            MOISTURE: [*moisture_columns, *map(missing_flag, moisture_columns)],
        }
        if self.pivot:
            columns = [
                output_name
                for name in columns
                for output_name in pivot_mapping.get(name, [name])
            ]
        return list(dict.fromkeys([SERIES, TIME_INDEX, *columns, "month"]))


@dataclass(frozen=True)
class RetentionCurve(Options):
    """The parameters of one water retention curve; see ``rootzone.functions.soil``."""

    alpha: float
    n: float
    theta_s: float
    theta_r: float


@dataclass(frozen=True)
class WaterContentOptions(Options):
    """Options for converting moisture to water content.

    Uses ``curves``, keyed by orchard name, if given, and the orchard table's curves otherwise.
    An orchard without a usable curve gets null moisture, or fails the job if ``strict``.
    """

    curves: Mapping[str, RetentionCurve] | None = None
    strict: bool = False

    @property
    def site(self) -> str:
        """The join key for the retention curve lookup."""
        return "orchard_id" if self.curves is None else "orchard_name"

    def table(self, catalog: Catalog) -> DataFrame:
        """Return a lookup table with one retention curve per site."""
        if self.curves is None:
            return catalog.table("orchard")
        fields_ddl = ", ".join(f"{name}: double" for name in CURVE_FIELDS)
        rows = [(name, vars(curve)) for name, curve in self.curves.items()]
        return literal_table(
            catalog.spark, rows, f"{self.site} string, {CURVE} struct<{fields_ddl}>"
        )


def build_deduplicated_days(catalog: Catalog, options: DepthOptions) -> DataFrame:
    """Build the null-filled long table, deduplicated by series and day with ``n_rows`` counts."""
    has_sensor_day_grain = {"plot_id", DEPTH} <= set(
        options.series
    ) and options.time == DATE
    if has_sensor_day_grain and not options.sql:
        return fill_nulls(pears.build_deduplicated_long_table(catalog), options.fills)
    long_df = (
        options.sql.run(catalog) if options.sql else pears.build_long_table(catalog)
    )
    dated_df = long_df.withColumn(options.time, col(options.time).try_cast("date"))
    return deduplicate_with_counts(
        fill_nulls(dated_df, options.fills), [*options.series, options.time]
    )


def build_days_with_verdicts(catalog: Catalog, options: DepthOptions) -> DataFrame:
    """Add each series' quality verdict to the output of :func:`build_deduplicated_days`."""
    daily_df = build_deduplicated_days(catalog, options)
    return quality.with_verdict(
        daily_df, options.series, options.time, MOISTURE, options.rules
    )


def pivot_by_depth(daily_df: DataFrame, options: DepthOptions) -> DataFrame:
    """Pivot to one row per plot and day, with a column per depth and nulls for missing values."""
    index_columns = [*options.panel_series, options.time]
    unused_depths = set(options.depths) - set(options.temperature_depths)
    # The star join adds all other columns by plot, year or day, so they cannot vary by depth.
    skip_validation = not options.sql and {"plot_id", YEAR, DATE} <= set(index_columns)
    wide_df = pivot_levels(
        daily_df,
        index_columns,
        DEPTH,
        options.depths,
        options.measures,
        not skip_validation,
    )
    return wide_df.drop(
        *(pivot_column_name(TEMPERATURE, depth) for depth in unused_depths)
    )


def build_profiles_with_verdicts(
    daily_df: DataFrame, options: DepthOptions
) -> DataFrame:
    """Pivot by depth, flag and fill missing values, and add the blackout verdict."""
    moisture_columns = options.measure_columns(MOISTURE)
    flagged_df = flag_missing(pivot_by_depth(daily_df, options), moisture_columns)
    return quality.with_blackout_verdict(
        fill_nulls(flagged_df, _get_depth_fill_values(options)),
        options.panel_series,
        options.time,
        [missing_flag(name) for name in moisture_columns],
    )


def build_wide_table(catalog: Catalog, options: DepthOptions) -> DataFrame:
    """Build the pivoted panel lazily, for reports that read it once and need few columns."""
    daily_df = quality.filter_kept_rows(build_days_with_verdicts(catalog, options))
    return quality.filter_kept_rows(build_profiles_with_verdicts(daily_df, options))


def build_panel(catalog: Catalog, options: DepthOptions) -> Panel:
    """Build the panel, counting dropped series and checking for nulls in the same pass."""
    # Join the large orchard text columns last to keep them out of the sorts and the pivot.
    defer_text_join = not options.sql and "plot_id" in options.series
    defer_text_join &= {*options.series, *options.fills}.isdisjoint(
        pears.ORCHARD_TEXT_COLUMNS
    )
    daily_df = build_days_with_verdicts(catalog, options).drop(
        *(pears.ORCHARD_TEXT_COLUMNS if defer_text_join else ())
    )
    daily_df = _with_time_index(daily_df, options.series, options.time)
    stage_metrics = {"series": _count_series_by_verdict(daily_df, quality.VERDICTS)}
    df = quality.filter_kept_rows(stage_metrics["series"].rows)
    if options.pivot:
        profiles_df = build_profiles_with_verdicts(df.drop(TIME_INDEX), options)
        profiles_df = _with_time_index(profiles_df, options.panel_series, options.time)
        stage_metrics["profiles"] = _count_series_by_verdict(
            profiles_df, quality.BLACKOUT_VERDICTS
        )
        df = quality.filter_kept_rows(stage_metrics["profiles"].rows)
    if defer_text_join:
        df = pears.with_orchard_attributes(df, catalog)
    derived_columns = {
        SERIES: composite_key(*options.panel_series),
        **calendar_parts(col(options.time), "month"),
    }
    null_metrics = ObservedMetrics(
        df.withColumns(derived_columns).select(options.columns(catalog)),
        **quality.null_counts([SERIES, *_get_depth_fill_values(options)]),
    )
    with quality.rule_failures():
        df = materialize(null_metrics.rows)
    quality.require_no_nulls(null_metrics.result())
    counts = {
        f"{verdict}_{stage}": count
        for stage, metrics in stage_metrics.items()
        for verdict, count in metrics.result().items()
    }
    log.info("Series by verdict: %s", counts)
    location_keys = [name for name in options.panel_series if name != YEAR]
    sort_keys = (*location_keys, options.time, *(set(options.panel_series) & {YEAR}))
    return Panel(df, sort_keys, counts)


def convert_panel_to_water_content(
    panel: Panel, catalog: Catalog, columns: Sequence[str], options: WaterContentOptions
) -> Panel:
    """Convert the panel's ``columns`` to water content, including filled values.

    The conversion is lazy. The result is materialized only if the curve table is too large to
    broadcast, since every read would otherwise shuffle the panel again.
    """
    curves_df = options.table(catalog).select(options.site, CURVE)
    violations, n_violations = quality.report_violations(
        find_sites_without_curve(panel.rows, curves_df, options.site),
        "orchards without usable soil parameters",
        options.strict,
    )
    converted_df = to_water_content(panel.rows, curves_df, options.site, columns).drop(
        HAS_CURVE
    )
    return replace(
        panel,
        rows=converted_df if is_broadcastable(curves_df) else materialize(converted_df),
        counts={**panel.counts, "orchards_without_curve": n_violations},
        findings={**panel.findings, "orchards_without_curve": violations},
    )


def _get_depth_fill_values(options: DepthOptions) -> dict[str, float]:
    fills = options.depth_fills.items() if options.pivot else ()
    return {
        name: value
        for measure, value in fills
        for name in options.measure_columns(measure)
    }


def _with_time_index(
    daily_df: DataFrame, series_keys: Sequence[str], time: str
) -> DataFrame:
    return daily_df.withColumn(TIME_INDEX, position(series_keys, [time]))


def _count_series_by_verdict(
    indexed_df: DataFrame, verdicts: Sequence[str]
) -> ObservedMetrics:
    """Count series per verdict, using the first row of each series."""
    is_first = col(TIME_INDEX) == 0
    verdict = col(quality.VERDICT)
    return ObservedMetrics(
        indexed_df,
        **{name: count_if(is_first & (verdict == name)) for name in verdicts},
    )
