"""Soil water retention model of van Genuchten (1980), Soil Sci. Soc. Am. J. 44, 892-898.

A *curve* is a struct of ``alpha`` (per cm of head), the shape parameter ``n``, and the saturated
and residual water contents ``theta_s`` and ``theta_r``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rootzone.functions.logic import all_of, nan_to_null

CURVE_FIELDS = ("alpha", "n", "theta_s", "theta_r")

# Height of the water column that exerts a pressure of one kilopascal.
CM_PER_KPA = 10.197


def pressure_head(kpa: Column) -> Column:
    """Convert water potential from kPa to centimetres of water, preserving the sign."""
    return kpa * CM_PER_KPA


def is_usable_curve(curve: Column) -> Column:
    """Return whether the curve parameters are complete and physically valid. Never null."""
    is_complete = all_of(
        nan_to_null(curve[field]).isNotNull() for field in CURVE_FIELDS
    )
    return is_complete & (curve["alpha"] > 0) & (curve["n"] > 1)


def water_content(head_cm: Column, curve: Column) -> Column:
    """Compute volumetric water content, as a fraction, from a pressure head of either sign."""
    suction = F.pow(curve["alpha"] * F.abs(head_cm), curve["n"])
    theta_range = curve["theta_s"] - curve["theta_r"]
    return curve["theta_r"] + theta_range / F.pow(1 + suction, 1 - 1 / curve["n"])
