"""Convert soil water potential to water content using each site's retention curve."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rootzone.functions.soil import is_usable_curve, pressure_head, water_content

CURVE = "vg"
HAS_CURVE = "has_curve"


def to_water_content(
    df: DataFrame, curves: DataFrame, site_col: str, columns: Sequence[str]
) -> DataFrame:
    """Replace potentials in kPa with volumetric water content, and add ``has_curve``.

    ``curves`` has one row per ``site_col`` value, with its curve in ``vg``. Rows for sites without
    a usable curve are retained with null water content.
    """
    curve = col(CURVE)
    conversions = {
        name: water_content(pressure_head(col(name)), curve) for name in columns
    }
    return (
        df.join(_filter_usable_curves(curves, site_col), site_col, "left")
        .withColumns({**conversions, HAS_CURVE: curve.isNotNull()})
        .select(*df.columns, HAS_CURVE)
    )


def find_sites_without_curve(
    df: DataFrame, curves: DataFrame, site_col: str
) -> DataFrame:
    """Return the distinct sites in ``df`` that :func:`to_water_content` cannot convert."""
    return (
        df.select(site_col)
        .distinct()
        .join(_filter_usable_curves(curves, site_col), site_col, "left_anti")
    )


def _filter_usable_curves(curves: DataFrame, site_col: str) -> DataFrame:
    return curves.filter(is_usable_curve(col(CURVE))).select(site_col, CURVE)
