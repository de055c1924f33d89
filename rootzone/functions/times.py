"""Column expressions for parsing, rounding and binning local timestamps.

All timestamps are ``timestamp_ntz``, so results are independent of the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    hour,
    lit,
    month,
    pmod,
    regexp_replace,
    trim,
    trunc,
    when,
    year,
)

SECOND = timedelta(seconds=1)
HALF_HOUR = timedelta(minutes=30)
DAY = timedelta(days=1)

# Accepted timestamp formats, with each digit masked as 9.
_TIME_OF_DAY_MASKS = [
    "99:99",
    "99:99:99",
    *(f"99:99:99.{'9' * digits}" for digits in range(1, 7)),
]
_TIMESTAMP_MASKS = [
    date_mask + time_mask
    for date_mask in ("9999-99-99", "99/99/9999")
    for time_mask in ("", *(sep + mask for sep in " T" for mask in _TIME_OF_DAY_MASKS))
]


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` or ``MM/dd/yyyy``, with an optional ``HH:mm[:ss[.ffffff]]``.

    A space or ``T`` separates the date and time, and surrounding spaces are ignored. Other formats
    and invalid dates or times return null.
    """
    text = trim(text)
    year_first = regexp_replace(text, r"\A(\d\d)/(\d\d)/(\d{4})", "$3-$1-$2")
    iso = when(text.contains("/"), year_first).otherwise(text)
    no_mask = lit(None).cast("string")
    mask = F.mask(text, no_mask, no_mask, lit("9"), no_mask)
    return when(
        mask.isin(_TIMESTAMP_MASKS) & (iso >= "0001"), iso.try_cast("timestamp_ntz")
    )


def parse_day(text: Column) -> Column:
    """Parse a string to a date; see :func:`parse_time` for the accepted formats."""
    return parse_time(text).cast("date")


def time_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_seconds(time: Column) -> Column:
    """Convert a date or timestamp to whole seconds since 0001-01-01, which is never negative."""
    return _interval_since_year_one(time).cast("long")


def from_seconds(seconds: Column) -> Column:
    """Convert seconds since 0001-01-01 to a timestamp; the inverse of :func:`to_seconds`."""
    return time_literal(date.min) + seconds.cast("interval second")


def floor_time(time: Column, step: timedelta, origin: Column | None = None) -> Column:
    """Floor ``time`` to the start of its left-closed bin of width ``step``.

    Bins are aligned to ``origin``. By default, steps that evenly divide a day align to midnight.
    """
    seconds = to_seconds(time)
    elapsed = seconds if origin is None else seconds - to_seconds(origin)
    return from_seconds(seconds - pmod(elapsed, lit(step // SECOND)))


def nearest_slot(time: Column, step: timedelta = HALF_HOUR) -> Column:
    """Round to the nearest multiple of ``step``, ties to even (by default, :15 down and :45 up)."""
    step_seconds = step // SECOND
    elapsed = _interval_since_year_one(time)
    in_even_slot = elapsed.cast("long") % (2 * step_seconds) < step_seconds
    offset = when(in_even_slot, lit(step / 2 - timedelta.resolution)).otherwise(
        step / 2
    )
    seconds = (elapsed + offset).cast("long")
    return from_seconds(seconds - seconds % step_seconds)


def shift_time(time: Column, offset: timedelta) -> Column:
    """Shift a date or timestamp by ``offset``."""
    return time.cast("timestamp_ntz") + lit(offset)


def at_noon(day: Column) -> Column:
    """Return 12:00 on ``day``, the time of manual water potential measurements."""
    return shift_time(day, timedelta(hours=12))


def month_start(time: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(time.cast("date"), "month")


def calendar_parts(time: Column, *parts: str) -> dict[str, Column]:
    """Extract the requested parts (``year``, ``month``, ``hour``) as a dict for ``withColumns``."""
    extractors = {"year": year, "month": month, "hour": hour}
    return {part: extractors[part](time) for part in parts}


def _interval_since_year_one(time: Column) -> Column:
    return time.cast("timestamp_ntz") - time_literal(date.min)
