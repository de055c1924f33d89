"""Type-validated job parameters, loaded from a file or constructed in Python."""

import re
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import MISSING, fields
from datetime import date, datetime, timedelta
from types import UnionType
from typing import Any, Literal, Self, Union, get_args, get_origin, get_type_hints

from rootzone.errors import RecipeError

_DURATION = re.compile(r"(\d+(?:\.\d+)?) *(s|min|h|d)", re.IGNORECASE)
_UNITS = {"s": "seconds", "min": "minutes", "h": "hours", "d": "days"}


class Options:
    """Base class for frozen dataclasses whose fields are converted to their annotated types.

    Lists become tuples, mappings become nested options, ``"4h"`` a duration, and ``"2010-07"`` the
    start of that month. Any other type mismatch raises :class:`RecipeError`.
    """

    def __post_init__(self):
        hints = get_type_hints(type(self))
        for field in fields(self):
            value = _convert(getattr(self, field.name), hints[field.name], field.name)
            object.__setattr__(self, field.name, value)
        self.check()

    def check(self) -> None:
        """Raise :class:`RecipeError` if correctly typed values form an invalid combination."""

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Self:
        """Build options from a parsed config, rejecting unknown keys and missing required keys."""
        known_fields = {field.name: field for field in fields(cls)}
        if unknown := sorted(set(values) - set(known_fields)):
            raise RecipeError(
                f"Unknown parameters {unknown}; choose from {sorted(known_fields)}"
            )
        required = {
            name
            for name, f in known_fields.items()
            if f.default is f.default_factory is MISSING
        }
        if missing := sorted(required - set(values)):
            raise RecipeError(f"{cls.__name__} lacks the parameters {missing}")
        return cls(**values)

    def to_mapping(self) -> dict[str, Any]:
        """Return the options as a JSON-serializable dict that :meth:`from_mapping` can load."""
        return {
            field.name: _to_serializable(getattr(self, field.name))
            for field in fields(self)
        }


def parse_duration(text: str) -> timedelta:
    """Parse a duration such as ``30min``, ``4h`` or ``-1d``."""
    match = _DURATION.fullmatch(text.removeprefix("-"))
    if not match:
        raise RecipeError(f"{text!r} is not a duration such as 30min, 4h or 5d")
    duration = timedelta(**{_UNITS[match[2].lower()]: float(match[1])})
    return -duration if text.startswith("-") else duration


def parse_instant(text: str) -> datetime:
    """Parse an ISO date or naive datetime. A bare year or month resolves to its start."""
    padding = {4: "-01-01", 7: "-01"}.get(len(text), "")
    with suppress(ValueError):
        if (instant := datetime.fromisoformat(text + padding)).tzinfo is None:
            return instant
    raise RecipeError(f"{text!r} is not a year, month, date or local time")


def _to_serializable(value: Any) -> Any:
    """Make a value JSON-serializable. Callables use their ``repr``, valid only in this process."""
    match value:
        case Options():
            return value.to_mapping()
        case Mapping():
            return {
                _to_serializable(key): _to_serializable(item)
                for key, item in value.items()
            }
        case tuple():
            return [_to_serializable(item) for item in value]
        case timedelta():
            return f"{value.total_seconds():f}s"
        case datetime():
            return value.isoformat()
    return repr(value) if callable(value) else value


def _convert(value: Any, type_hint: Any, name: str) -> Any:
    base_type = get_origin(type_hint) or type_hint
    type_args = get_args(type_hint)
    if base_type in (Union, UnionType):
        return _convert_union(value, type_args, name)
    if base_type is Literal:
        if value in type_args:
            return value
        raise RecipeError(f"{name} must be one of {type_args}, not {value!r}")
    match value:
        case list() | tuple() if base_type is tuple:
            return tuple(_convert(item, type_args[0], name) for item in value)
        case Mapping() if base_type is Mapping:
            return {
                _convert(key, type_args[0], name): _convert(
                    item, type_args[1], f"{name}.{key}"
                )
                for key, item in value.items()
            }
        case Mapping() if issubclass(base_type, Options):
            return base_type.from_mapping(value)
        case str() if base_type is timedelta:
            return parse_duration(value)
        case str() | date() if base_type is datetime:
            return parse_instant(str(value))
        case bool() if base_type is not bool:
            pass
        case int() if base_type is float:
            return float(value)
        case _ if isinstance(value, base_type):
            return value
    raise RecipeError(f"{name} must be of type {base_type.__name__}, not {value!r}")


def _convert_union(value: Any, member_types: tuple, name: str) -> Any:
    errors = []
    for member_type in member_types:
        try:
            return _convert(value, member_type, name)
        except RecipeError as error:
            errors.append(error)
    raise errors[0]
