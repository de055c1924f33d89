"""Pass through undeclared columns from the sources that are joined to the probe data.

Examples of these *attributes* are tree variety, sky condition, the valve that irrigated a plot or
the person who measured a label. Attributes pass through the joins that the panel already needs, so
they add no shuffle and never change its rows. They use numbered aliases during processing to avoid
collisions with join keys.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from rootzone.errors import RecipeError, SourceError
from rootzone.operators.aggregation import NUMERIC_FUNCTIONS, Measure
from rootzone.operators.cleaning import is_numeric
from rootzone.plans import extras, oranges
from rootzone.sources.catalog import Catalog
from rootzone.sources.deliveries import (
    EXTRAS,
    IRRIGATION_FILES,
    find_extra_headers,
    parse_and_validate_lines,
)
from rootzone.sources.quarantine import accepted
from rootzone.sources.schemas import PASSTHROUGH_PREFIX, undeclared_columns
from rootzone.workspace import materialize

Origin = Literal["trees", "weather", "irrigation", "labels"]


class Attribute(NamedTuple):
    """A column's source name (``written``), internal ``alias`` and panel name (``stored_as``)."""

    origin: Origin
    table: str
    written: str
    alias: str
    stored_as: str


def find_attributes(
    catalog: Catalog,
    tables: Mapping[Origin, str],
    reserved_names: Iterable[str],
    extra_weather: Sequence[str] = (),
) -> list[Attribute]:
    """Find undeclared columns in all files of ``tables``, naming them to avoid ``reserved_names``.

    Only schemas and headers are inspected. On a name collision, the earlier table keeps the name.
    """
    attributes, used_names = [], list(reserved_names)
    for origin, table in tables.items():
        if origin == "irrigation":
            headers = find_extra_headers(catalog.table(table), IRRIGATION_FILES)
            source_names = [
                name for (name,) in headers.head(extras.MOST_EXTRA_COLUMNS + 1)
            ]
        else:
            requested_cols = extra_weather if origin == "weather" else ()
            source_names = undeclared_columns(
                catalog.all_columns(table), table, requested_cols
            )
        if len(source_names) > extras.MOST_EXTRA_COLUMNS:
            raise SourceError(
                f"Over {extras.MOST_EXTRA_COLUMNS} extra columns in the {origin}"
            )
        for name, output_name in extras.make_unique_names(
            source_names, used_names
        ).items():
            attributes.append(
                Attribute(
                    origin,
                    table,
                    name,
                    f"{PASSTHROUGH_PREFIX}{len(attributes)}",
                    output_name,
                )
            )
            used_names.append(output_name)
    return attributes


def carrying(catalog: Catalog, attributes: Sequence[Attribute]) -> Catalog:
    """Return a catalog whose tree, weather and label tables include their attribute columns."""
    for table in dict.fromkeys(
        attr.table for attr in attributes if attr.origin != "irrigation"
    ):
        aliases = {
            attr.written: attr.alias for attr in attributes if attr.table == table
        }
        catalog = catalog.carrying(table, aliases)
    return catalog


def irrigation_lines(catalog: Catalog, attributes: Sequence[Attribute]) -> DataFrame:
    """Return the validated irrigation lines with their attributes, null where a file lacks them.

    An attribute is numeric if all of its values in the accepted lines of all files are numbers.
    """
    aliases = {
        attr.written: attr.alias for attr in attributes if attr.origin == "irrigation"
    }
    if not aliases:
        return oranges.irrigation_lines(catalog)
    layout = replace(IRRIGATION_FILES, keeps_extras=True)
    lines = materialize(
        parse_and_validate_lines(oranges.load_deliveries(catalog), layout)
    )
    non_numeric_cells = extras.explode_extra_cells(accepted(lines)).filter(
        isnull("number")
    )
    string_cols = {
        name for (name,) in non_numeric_cells.select("column_name").distinct().collect()
    }
    typed_cols = {
        alias: extras.cast_extra_cell(name, name in string_cols)
        for name, alias in aliases.items()
    }
    return lines.withColumns(typed_cols).drop(EXTRAS)


def resolve_measure_aliases(
    catalog: Catalog, attributes: Sequence[Attribute], measures: Sequence[Measure]
) -> list[Measure]:
    """Rewrite ``measures`` to use the attribute aliases in the catalog from :func:`carrying`.

    Raises :class:`RecipeError` for a numeric aggregate of a non-numeric attribute. A tree's
    attributes are constant across its time bins, so they are joined rather than aggregated.
    """
    attrs_by_name = {attr.stored_as: attr for attr in attributes}
    resolved = []
    for measure in measures:
        if (attr := attrs_by_name.get(measure.column)) is None:
            resolved.append(measure)
        elif attr.origin == "weather":
            is_numeric_attr = is_numeric(catalog.table(attr.table), attr.alias)
            if measure.function in NUMERIC_FUNCTIONS and not is_numeric_attr:
                raise RecipeError(
                    f"{measure.name} has no {measure.function}, as it is not numeric"
                )
            resolved.append(Measure(attr.alias, measure.function))
    return resolved
