"""The ``fusion`` loader: join probe, weather, irrigation and label data sampled at different rates."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from functools import partial
from typing import ClassVar, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, when

from rootzone.columns import SERIES, SPLIT, TIME_INDEX
from rootzone.errors import RecipeError, SourceError
from rootzone.functions.logic import all_of
from rootzone.functions.text import composite_key, id_suffix
from rootzone.functions.times import HALF_HOUR, at_noon, calendar_parts
from rootzone.operators import aggregation, quality
from rootzone.operators.cleaning import fill_nulls, nullify_below, union_feeds
from rootzone.operators.grids import BinGrid, validate_bin_width
from rootzone.operators.joins import (
    JoinStrategy,
    attach_all,
    left_join_lookup,
    materialize_for_join,
)
from rootzone.operators.ordering import number_skewed_groups, position
from rootzone.operators.skew import (
    GROUP_ROWS,
    compute_group_sizes,
    get_top_skewed_groups,
    is_broadcastable,
)
from rootzone.operators.splits import label_bounds, trim_to_labels
from rootzone.options import Options
from rootzone.plans import attributes, extras, oranges
from rootzone.plans.attributes import Attribute, Origin
from rootzone.plans.oranges import LABEL, TreeTreatments
from rootzone.plans.panel import Panel
from rootzone.sources.catalog import Catalog
from rootzone.sources.deliveries import rejected_lines
from rootzone.sources.quarantine import accepted
from rootzone.sources.schemas import (
    DAILY_WEATHER_COLUMNS,
    HALFHOURLY_WEATHER_COLUMNS,
    PROBE_COLUMNS,
    measure_columns,
)
from rootzone.workspace import materialize, materialize_with_metrics, run_concurrently

log = logging.getLogger(__name__)

# tree_id determines the field and plot, so listing them in a scheme is optional.
_TREE_KEYS = ("tree_id", "field_id")
_STATIC_TREE_COLUMNS = (*_TREE_KEYS, "plot_id")
_JOIN_KEYS = ("date", "treatment")
_JOINED_AFTER_BINNING = ("irrigation", "labels")
_READING_ORDER = ("read_at", "feed", "file_name", "row_no", "weather_id")


@dataclass(frozen=True)
class WeatherTimeCorrection(Options):
    """A timestamp correction that moves one half-hourly weather row by ``shift``."""

    id: int
    shift: timedelta


@dataclass(frozen=True)
class FusionOptions(Options):
    """Configuration for building the fused panel.

    With ``daily`` weather the grain is tree and day, and ``scheme`` and ``bin_width`` are unused.
    With ``halfhourly`` weather the grain is tree and time bin, aggregated by ``scheme`` (aggregate
    function to columns; unlisted measures are dropped), or one reading if the scheme is empty.
    Sub-daily rows with a null in any ``required_weather`` column are dropped.

    ``look_back`` is the amount of history to keep before the first label.
    ``extra_probes`` and ``extra_weather`` name additional numeric source columns to keep.
    ``undeclared`` keeps all undeclared probe columns, numeric or string, at daily and reading
    grain, and allows a scheme to list them. ``undeclared_in`` names other sources whose undeclared
    columns are kept. Binned output keeps only the weather columns listed in the scheme.
    ``by_date`` trims and splits sub-daily rows by date rather than by timestamp.
    ``strict`` fails the job if the irrigation join duplicates a (tree, time, treatment) key.
    """

    loader: ClassVar[str] = "fusion"

    weather: Literal["daily", "halfhourly"] = "daily"
    bin_width: timedelta = timedelta(hours=4)
    scheme: Mapping[aggregation.AggregateFunction, tuple[str, ...]] = field(
        default_factory=dict
    )
    extra_probes: tuple[str, ...] = ()
    extra_weather: tuple[str, ...] = ()
    undeclared: bool = False
    undeclared_in: tuple[Origin, ...] = ()
    required_weather: tuple[str, ...] = ("avg_temp", "avg_humidity")
    look_back: timedelta = timedelta(hours=120)
    by_date: bool = False
    label_floor: float = oranges.LABEL_FLOOR
    series: tuple[str, ...] = ("tree_id", "year")
    fills: Mapping[str, str | int | float] = field(default_factory=dict)
    treatments: TreeTreatments = oranges.STUDY_TREATMENTS
    corrections: tuple[WeatherTimeCorrection, ...] = tuple(
        WeatherTimeCorrection(*correction)
        for correction in oranges.WEATHER_CORRECTIONS.items()
    )
    strict: bool = False

    def check(self) -> None:
        """Validate the bin width, aggregate functions and column names."""
        validate_bin_width(self.bin_width)
        scheme_columns = [measure.column for measure in self.measures]
        if not self.undeclared and not self.undeclared_in:
            self._require_listable(scheme_columns)
            self._require_among(self._data_columns)
        elif self.undeclared and self.extra_probes:
            raise RecipeError("undeclared leaves no extra_probes to name")
        if len(set(self._data_columns)) < len(self._data_columns):
            raise RecipeError("An extra measure has the name of another column")
        if not self.series:
            raise RecipeError("series needs at least one column")

    @property
    def is_daily(self) -> bool:
        """Whether readings are aggregated to daily grain."""
        return self.weather == "daily"

    @property
    def keeps_readings(self) -> bool:
        """Whether readings are kept unaggregated."""
        return not self.is_daily and not self.scheme

    @property
    def is_binned(self) -> bool:
        """Whether readings are aggregated into time bins."""
        return not self.is_daily and bool(self.scheme)

    @property
    def row_time(self) -> str:
        """The name of the date or timestamp column at this grain."""
        return "date" if self.is_daily else "datetime"

    @property
    def time(self) -> str:
        """The time column used for trimming and splitting."""
        return "date" if self.by_date else self.row_time

    @property
    def measures(self) -> list[aggregation.Measure]:
        """The scheme's measures. Downstream join keys default to the ``last`` aggregate."""
        scheme_measures = aggregation.measures_from_scheme(self.scheme)
        defaults = [aggregation.Measure(name, "last") for name in _JOIN_KEYS]
        by_column = {
            m.column: m
            for m in (*defaults, *scheme_measures)
            if m.column not in _STATIC_TREE_COLUMNS
        }
        return list(by_column.values())

    @property
    def calendar(self) -> tuple[str, ...]:
        """The calendar columns derived from the time column."""
        return ("month", "year") if self.is_daily else ("hour", "month", "year")

    @property
    def _source_measures(self) -> list[str]:
        weather_columns = (
            DAILY_WEATHER_COLUMNS if self.is_daily else HALFHOURLY_WEATHER_COLUMNS
        )
        return [
            *PROBE_COLUMNS,
            *self.extra_probes,
            *weather_columns,
            *self.extra_weather,
        ]

    @property
    def _data_columns(self) -> list[str]:
        measure_names = self._source_measures
        if self.scheme and not self.is_daily:
            scheme_columns = {measure.column for measure in self.measures}
            measure_names = [name for name in measure_names if name in scheme_columns]
        keys = dict.fromkeys(
            ["tree_id", self.row_time, "date", "field_id", "plot_id", "treatment"]
        )
        return [*keys, *measure_names, "irr_mm", LABEL, *self.calendar]

    def tables(self, catalog: Catalog) -> list[str]:
        """Return the declared tables that the loader reads."""
        feeds = ["vol_water_content", catalog.delivery_table, f"{self.weather}_meteo"]
        return [*feeds, "trees", "tree_swp"]

    def columns(self, catalog: Catalog) -> list[str]:
        """Return the panel's columns. Raise if an ``extra_weather`` column is missing."""
        weather_table = f"{self.weather}_meteo"
        if self.extra_weather and set(self.extra_weather) - set(
            catalog.as_stored(weather_table).columns
        ):
            raise SourceError(
                f"Table {weather_table} lacks some of {self.extra_weather}"
            )
        extra_names, extra_attrs = self.further_columns(catalog)
        columns = [
            *self._data_columns,
            *extra_names.values(),
            *(attr.stored_as for attr in extra_attrs),
        ]
        self._require_among(columns)
        return [SERIES, TIME_INDEX, *columns]

    def further_columns(
        self, catalog: Catalog
    ) -> tuple[dict[str, str], list[Attribute]]:
        """Return the undeclared probe columns and other sources' attributes to keep.

        Probe columns are returned as a mapping from source name to output name.
        """
        extra_names = (
            extras.resolve_extra_column_names(catalog, self.taken_names)
            if self.undeclared
            else {}
        )
        tables = {
            "trees": "trees",
            "weather": f"{self.weather}_meteo",
            "irrigation": catalog.delivery_table,
            "labels": "tree_swp",
        }
        selected_tables = {
            origin: table
            for origin, table in tables.items()
            if origin in self.undeclared_in
        }
        reserved_names = [*self.taken_names, *extra_names.values()]
        extra_attrs = attributes.find_attributes(
            catalog, selected_tables, reserved_names, self.extra_weather
        )
        scheme_columns = {measure.column for measure in self.measures}
        aggregatable = [
            attr.stored_as
            for attr in extra_attrs
            if attr.origin not in _JOINED_AFTER_BINNING
        ]
        self._require_listable(scheme_columns - {*extra_names.values(), *aggregatable})
        if self.is_daily or self.keeps_readings:
            return extra_names, extra_attrs
        return (
            {
                source: output
                for source, output in extra_names.items()
                if output in scheme_columns
            },
            [
                attr
                for attr in extra_attrs
                if attr.origin != "weather" or attr.stored_as in scheme_columns
            ],
        )

    @property
    def taken_names(self) -> list[str]:
        """Reserved output names that undeclared columns cannot use, regardless of the scheme."""
        reserved = [SPLIT, SERIES, TIME_INDEX, "measured_at", *self._data_columns]
        return (
            reserved
            if self.is_daily
            else [*reserved, *self._source_measures, *_READING_ORDER]
        )

    def _require_listable(self, scheme_columns: Iterable[str]) -> None:
        known = {*self._source_measures, *HALFHOURLY_WEATHER_COLUMNS, *_JOIN_KEYS}
        if unknown := sorted(set(scheme_columns) - known):
            raise RecipeError(f"The scheme lists unknown columns {unknown}")

    def _require_among(self, columns: Sequence[str]) -> None:
        required = {
            *self.series,
            *self.fills,
            *(() if self.is_daily else self.required_weather),
        }
        if missing := sorted(required - set(columns)):
            raise RecipeError(f"The panel has no columns {missing}")


def tree_days(readings: DataFrame) -> DataFrame:
    """Aggregate readings by tree and day, taking mean probe values and the latest treatment."""
    measures = aggregation.measures_by_type(
        readings, ["treatment", *measure_columns(readings)]
    )
    return aggregation.aggregate(readings, [*_TREE_KEYS, "date"], measures, "read_at")


def with_plots(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Left join each tree's ``plot_id``. Assumes the time grain limits skew on ``tree_id``."""
    return df.join(catalog.table("trees"), "tree_id", "left")


def readings_with_plots(readings: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``plot_id`` like :func:`with_plots`, handling ``tree_id`` skew in unaggregated readings."""
    if is_broadcastable(catalog.table("trees")):
        return with_plots(readings, catalog)
    readings = materialize(readings)
    skewed_trees = get_top_skewed_groups(compute_group_sizes(readings, ["tree_id"]))
    return left_join_lookup(readings, catalog.table("trees"), ["tree_id"], skewed_trees)


def build_daily_table(
    readings: DataFrame, catalog: Catalog, extra_weather: Sequence[str] = ()
) -> DataFrame:
    """Join :func:`tree_days` to each tree's plot and its field's daily weather."""
    weather = oranges.load_daily_weather(catalog, extra_weather).drop("n_daily")
    return with_plots(tree_days(readings), catalog).join(
        weather, ["field_id", "date"], "left"
    )


def count_rows_per_field(catalog: Catalog, lines: DataFrame) -> DataFrame:
    """Count probe and half-hourly weather rows per field, valid or not, without parsing timestamps."""

    def read_column(table: str, name: str) -> DataFrame:
        return catalog.query(lambda source: source.table(table).select(name))

    tree_ids = union_feeds(
        read_column("vol_water_content", "tree_id"), lines.select("tree_id")
    )
    field_ids = tree_ids.select(id_suffix(col("tree_id")).alias("field_id"))
    return compute_group_sizes(
        union_feeds(field_ids, read_column("halfhourly_meteo", "field_id")),
        ["field_id"],
    )


def aggregate_tree_bins(
    readings: DataFrame,
    weather: DataFrame,
    grid: BinGrid,
    measures: Sequence[aggregation.Measure],
    field_counts: DataFrame | None = None,
) -> DataFrame:
    """Join readings to weather on field and slot, then aggregate by tree and non-empty bin.

    Each weather row is counted once per reading in its slot, so rainfall totals depend on the
    probe's sampling rate. Resample the weather separately for accurate totals.

    Given ``field_counts`` from :func:`count_rows_per_field` and bins that divide a day evenly, the
    join and aggregation run in the same task. Only the most skewed fields are aggregated across
    tasks.
    """

    def aggregate_fields(
        field_filter: Column, even_rows: int | None = None
    ) -> DataFrame:
        return aggregation.aggregate_joined(
            grid.assign(readings.filter(field_filter), "slot", "datetime"),
            weather.filter(field_filter).withColumnRenamed("datetime", "slot"),
            on=["field_id", "slot"],
            keys=[*_TREE_KEYS, "datetime"],
            measures=measures,
            time="read_at",
            period=col("slot").cast("date"),
            even_rows=even_rows,
        )

    if field_counts is None or grid.origins is not None:
        return aggregate_fields(lit(True))
    field_counts, metrics = materialize_with_metrics(
        field_counts.dropna(), rows=F.sum(GROUP_ROWS)
    )
    n_rows = metrics["rows"] or 0
    skewed_fields = get_top_skewed_groups(field_counts)
    if skewed_fields is None:
        return aggregate_fields(lit(True), n_rows)
    is_skewed = col("field_id").isin([row.field_id for row in skewed_fields.collect()])
    return union_feeds(
        aggregate_fields(~is_skewed | isnull("field_id"), n_rows),
        aggregate_fields(is_skewed),
    )


def readings_with_weather(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Join each reading to all weather rows for its field and slot, renaming ``slot`` to ``datetime``."""
    return attach_all(
        readings.withColumnRenamed("slot", "datetime"),
        materialize(weather.withColumnRenamed("id", "weather_id")),
        ["field_id", "datetime"],
    )


def with_irrigation(
    df: DataFrame, lines: DataFrame, join: JoinStrategy = attach_all
) -> DataFrame:
    """Add the full day's ``irr_mm`` from validated irrigation lines to each row, defaulting to 0."""
    joined = join(df, oranges.irrigation(lines), oranges.IRRIGATION_KEYS, "left")
    return fill_nulls(joined, {"irr_mm": 0.0})


def with_labels(
    df: DataFrame,
    labels: DataFrame,
    grid: BinGrid | None = None,
    join: JoinStrategy = attach_all,
) -> DataFrame:
    """Left join labels on tree, treatment and date, or on the bin containing noon if given a grid."""
    labels = labels.withColumn("measured_at", at_noon(col("date")))
    if grid is None:
        return join(df, labels, ["tree_id", "date", "treatment"], "left")
    binned_labels = grid.assign(labels.drop("date"), "measured_at", "datetime")
    return join(df, binned_labels, ["tree_id", "datetime", "treatment"], "left")


def build_panel(
    catalog: Catalog,
    options: FusionOptions,
    keep_rejects: bool = False,
    materialize_lines: Callable[[DataFrame], DataFrame] = materialize,
) -> Panel:
    """Join all feeds, trim them to the labelled period, and index each series.

    ``keep_rejects`` adds rejected file lines to the panel's findings. Parsed probe files are
    materialized with ``materialize_lines``, which lets several panels share them.
    """
    extra_names, extra_attrs = options.further_columns(catalog)
    passthrough_catalog = attributes.carrying(catalog, extra_attrs)
    measures = attributes.resolve_measure_aliases(
        passthrough_catalog, extra_attrs, options.measures
    )
    # Materialize reused inputs so they are parsed only once.
    lines = oranges.probe_lines(catalog, options.extra_probes, options.undeclared)
    is_reused = keep_rejects or options.undeclared or options.is_binned
    probe_lines, (irrigation_lines, join_irrigation), (labels, join_labels) = (
        run_concurrently(
            catalog.spark,
            lambda: materialize_lines(lines) if is_reused else lines,
            lambda: materialize_for_join(
                attributes.irrigation_lines(catalog, extra_attrs)
            ),
            lambda: materialize_for_join(oranges.labels(passthrough_catalog)),
        )
    )
    df, grid = _build_probe_rows(
        probe_lines, passthrough_catalog, options, extra_names, measures
    )
    df = with_labels(df, labels, grid, join_labels)
    df = with_irrigation(df, irrigation_lines, join_irrigation)
    df = df.withColumnsRenamed({attr.alias: attr.stored_as for attr in extra_attrs})
    tiebreakers = [
        LABEL,
        "irr_mm",
        *(a.stored_as for a in extra_attrs if a.origin in _JOINED_AFTER_BINNING),
    ]

    label = when(_has_weather(options), col(LABEL))
    floor = options.label_floor
    joined, bounds = materialize_with_metrics(
        df,
        n_outliers=count_if(label < floor),
        **label_bounds(options.time, label >= floor),
    )
    n_outliers = bounds.pop("n_outliers")
    log.info("%d labels below %s were blanked as outliers", n_outliers, floor)
    (duplicate_keys, n_duplicates), panel = run_concurrently(
        catalog.spark,
        partial(_check_duplicate_keys, joined, options),
        partial(_trim_and_index, joined, options, bounds, tiebreakers),
    )
    findings = {"repeated_keys": duplicate_keys}
    if keep_rejects:
        findings["rejected_lines"] = union_feeds(
            *map(rejected_lines, (probe_lines, irrigation_lines))
        )
    counts = {"repeated_keys": n_duplicates, "outlier_labels": n_outliers}
    columns = options.columns(catalog)
    return replace(
        panel,
        rows=panel.rows.select(columns),
        draft=panel.draft.select(*dict.fromkeys([*columns, *panel.indexed_by])),
        counts=counts,
        findings=findings,
    )


def _build_probe_rows(
    lines: DataFrame,
    catalog: Catalog,
    options: FusionOptions,
    extra_names: Mapping[str, str],
    measures: Sequence[aggregation.Measure],
) -> tuple[DataFrame, BinGrid | None]:
    """Apply :func:`_aggregate_to_grain` to both probe feeds, keeping the undeclared ``extra_names``."""
    if not options.is_daily and extra_names:
        # Use numbered aliases so that names such as "slot" cannot collide with join columns.
        aliases = {
            output: f"_extra_{index}"
            for index, output in enumerate(extra_names.values())
        }
        source_aliases = {
            source: aliases[output] for source, output in extra_names.items()
        }
        measures = [
            aggregation.Measure(aliases.get(m.column, m.column), m.function, m.column)
            for m in measures
        ]
        readings = extras.load_readings_with_extras(
            catalog, lines, options.treatments, source_aliases, measures
        )
        df, grid = _aggregate_to_grain(
            readings.drop("delivered_at"), lines, catalog, options, measures
        )
        return (
            df.withColumnsRenamed({alias: name for name, alias in aliases.items()}),
            grid,
        )
    readings = union_feeds(
        oranges.load_database_readings(
            catalog, options.treatments, options.extra_probes
        ),
        oranges.to_file_readings(accepted(lines)),
    )
    df, grid = _aggregate_to_grain(readings, lines, catalog, options, measures)
    if options.undeclared and options.is_daily:
        df = extras.with_extra_columns(
            df, *extras.find_extras(catalog, lines, options.taken_names)
        )
    return df, grid


def _aggregate_to_grain(
    readings: DataFrame,
    lines: DataFrame,
    catalog: Catalog,
    options: FusionOptions,
    measures: Sequence[aggregation.Measure],
) -> tuple[DataFrame, BinGrid | None]:
    """Return readings at the configured grain, joined to plots and weather, and their bin grid."""
    if options.is_daily:
        return build_daily_table(readings, catalog, options.extra_weather), None
    shifts = {correction.id: correction.shift for correction in options.corrections}
    raw_weather = catalog.table("halfhourly_meteo", options.extra_weather)
    weather = oranges.halfhourly_weather(raw_weather, shifts)
    if options.keeps_readings:
        df = readings_with_weather(readings_with_plots(readings, catalog), weather)
        return df, BinGrid(HALF_HOUR)
    grid = BinGrid.fit(readings, ["tree_id"], "slot", options.bin_width)
    bins = aggregate_tree_bins(
        readings, weather, grid, measures, count_rows_per_field(catalog, lines)
    )
    return with_plots(bins, catalog), grid


def _has_weather(options: FusionOptions) -> Column:
    required = () if options.is_daily else options.required_weather
    return all_of([lit(True), *map(isnotnull, required)])


def _check_duplicate_keys(
    joined: DataFrame, options: FusionOptions
) -> tuple[DataFrame, int]:
    """Return duplicate keys and their count, ignoring duplicates caused only by multiple labels."""
    keys = ["tree_id", options.row_time, "treatment"]
    duplicates_per_label = quality.repeated_keys(joined, [*keys, "measured_at", LABEL])
    duplicate_keys = duplicates_per_label.drop("measured_at", LABEL).distinct()
    return quality.report_violations(
        duplicate_keys, "repeated tree-time keys", options.strict
    )


def _trim_and_index(
    joined: DataFrame,
    options: FusionOptions,
    bounds: Mapping[str, date | None],
    ties: Sequence[str],
) -> Panel:
    """Trim rows to the label ``bounds`` plus the look-back period, and index each series.

    ``ties`` lists the tiebreaker columns for ordering rows duplicated by a join.
    """
    df = nullify_below(joined.filter(_has_weather(options)), LABEL, options.label_floor)
    df = trim_to_labels(df, options.time, options.look_back, **bounds)
    df = df.withColumns(calendar_parts(col(options.row_time), *options.calendar))
    df = fill_nulls(df, options.fills).withColumn(
        SERIES, composite_key(*options.series)
    )
    order = ("tree_id", options.row_time)
    series_order = (options.row_time, *ties)
    if options.keeps_readings:
        order = (*options.series, TIME_INDEX)
        series_order = (*_READING_ORDER, *ties)
    unskewed, indexed_skewed = number_skewed_groups(
        df, [SERIES], series_order, TIME_INDEX
    )
    indexed = union_feeds(
        unskewed.withColumn(TIME_INDEX, position([SERIES], series_order)),
        *indexed_skewed,
    )
    draft = union_feeds(
        unskewed.withColumn(TIME_INDEX, lit(None).cast("long")), *indexed_skewed
    )
    return Panel(indexed, order, indexed_by=series_order, draft=draft)
