"""The declared schema of every source table."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, DataType, StructType

from rootzone.errors import SourceError
from rootzone.functions.logic import nan_to_null

PROBE_DEPTHS = (10, 30, 50, 70)
PROBE_COLUMNS = tuple(f"vmc_{depth}" for depth in PROBE_DEPTHS)
DAILY_WEATHER_COLUMNS = ("temp", "precip_mm", "eto_mm")
HALFHOURLY_WEATHER_COLUMNS = (
    "avg_temp",
    "avg_humidity",
    "wind_speed",
    "wind_dir",
    "radiation",
    "dew_point_kpa",
    "precipitation",
)
# Name prefix for undeclared columns that are passed through a job.
PASSTHROUGH_PREFIX = "_carried_"


def _double_columns_ddl(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{name} double" for name in columns)


SCHEMAS = {
    "soil_moisture": (
        "sensor_id bigint, measurement_date date, measurement_year int, "
        "soil_moisture double, soil_temp double"
    ),
    "field_sensor": "sensor_id bigint, plot_id bigint, depth_cm int",
    "plot": (
        "plot_id bigint, orchard_id bigint, treatments array<struct<"
        "treatment_year: int, irrigation_treatment: string, pruning_treatment: string>>"
    ),
    "orchard": (
        "orchard_id bigint, orchard_name string, soil_text_0to30cm string, "
        "station_ids array<string>, "
        "vg struct<alpha: double, n: double, theta_s: double, theta_r: double>"
    ),
    "plot_log": "plot_id bigint, logged_at timestamp_ntz, kind string, amount double",
    "station_daily": (
        "station_id string, measurement_date timestamp_ntz, kind string, amount double"
    ),
    "vol_water_content": f"id bigint, tree_id string, datetime string, {_double_columns_ddl(PROBE_COLUMNS)}",
    "csv_files": "file_name string, delivered_at timestamp_ntz, content string",
    "csv_lines": (
        "file_name string, delivered_at timestamp_ntz, file_size bigint, header array<string>, "
        "line_no bigint, line string"
    ),
    "trees": "tree_id string, plot_id string",
    "daily_meteo": f"date string, field_id string, {_double_columns_ddl(DAILY_WEATHER_COLUMNS)}",
    "halfhourly_meteo": (
        "id bigint, date string, datetime string, field_id string, "
        f"{_double_columns_ddl(HALFHOURLY_WEATHER_COLUMNS)}"
    ),
    "tree_swp": "date string, tree_id string, avg_swp double, treatment string",
}


def get_schema_ddl(table: str, extra_measures: Sequence[str] = ()) -> str:
    """Return the DDL for the declared schema of ``table``, followed by any ``extra_measures``."""
    return ", ".join([SCHEMAS[table], *(f"`{name}` double" for name in extra_measures)])


def declared_schema(table: str) -> StructType:
    """Return the declared schema of ``table``."""
    return _parse_ddl(SCHEMAS[table])


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Apply :func:`cast_to_schema` to ``df`` and replace NaN with null."""
    return without_nan(cast_to_schema(df, table))


def cast_to_schema(
    df: DataFrame,
    table: str,
    extra_measures: Sequence[str] = (),
    further: Sequence[Column] = (),
) -> DataFrame:
    """Select and cast the declared columns of ``table``, appending any ``further`` columns.

    Casting gives join keys a consistent type across sources, such as string for a plot ID that a
    database stores as an integer. Any ``extra_measures`` missing from ``df`` are added as null.
    """
    expected = _parse_ddl(get_schema_ddl(table, extra_measures))
    if further or df.schema.simpleString() != expected.simpleString():
        require_columns(df.schema, table)
        df = df.withColumns(
            dict.fromkeys(_missing_columns(df, extra_measures), lit(None))
        )
        df = df.select(
            *(col(f.name).cast(f.dataType).alias(f.name) for f in expected), *further
        )
    return df


def require_columns(schema: StructType, table: str, file: str | None = None) -> None:
    """Raise if ``schema`` is missing any declared column or nested field of ``table``."""
    if missing := _missing_fields(schema, declared_schema(table)):
        location = f" in {file}" if file else ""
        raise SourceError(f"Table {table} lacks the columns {missing}{location}")


def measure_columns(df: DataFrame) -> list[str]:
    """Return the floating-point columns, which are the measures in every source table."""
    return [name for name, dtype in df.dtypes if dtype in ("double", "float")]


def undeclared_columns(
    df: DataFrame, table: str, extra_measures: Sequence[str] = ()
) -> list[str]:
    """Return the columns not declared for ``table`` or in ``extra_measures``, ignoring case."""
    known_names = {
        name.lower() for name in (*declared_schema(table).names, *extra_measures)
    }
    return [name for name in df.columns if name.lower() not in known_names]


def passthrough_columns(df: DataFrame) -> list[str]:
    """Return the undeclared columns that the job is configured to pass through."""
    return [name for name in df.columns if name.startswith(PASSTHROUGH_PREFIX)]


def value_columns(df: DataFrame) -> list[str]:
    """Return the measure and passthrough columns."""
    return list(dict.fromkeys([*measure_columns(df), *passthrough_columns(df)]))


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that missing values have a single representation."""
    return df.withColumns(
        {name: nan_to_null(col(f"`{name}`")) for name in measure_columns(df)}
    )


def _missing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    actual_names = {name.lower() for name in df.columns}
    return [name for name in columns if name.lower() not in actual_names]


def _missing_fields(actual: DataType, expected: DataType) -> list[str]:
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _missing_fields(actual.elementType, expected.elementType)
    if not (isinstance(actual, StructType) and isinstance(expected, StructType)):
        return []
    actual_types = {field.name.lower(): field.dataType for field in actual}
    missing_by_field = {
        f.name: _missing_fields(actual_types[f.name], f.dataType)
        for f in expected
        if f.name in actual_types
    }
    missing_nested = [
        f"{name}.{subfield}"
        for name, subfields in missing_by_field.items()
        for subfield in subfields
    ]
    return [
        name for name in expected.names if name not in actual_types
    ] + missing_nested


@cache
def _parse_ddl(schema: str) -> StructType:
    return StructType.fromDDL(schema)
