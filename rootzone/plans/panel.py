"""The loader output consumed by the pipeline steps common to all datasets."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Panel:
    """Cleaned time series in original units, before splitting, encoding or scaling.

    ``rows`` is cheap to re-read and includes the string series id and ``time_idx``. ``order`` lists
    the sort columns that determine each category's first appearance. ``counts`` and ``findings``
    report dropped records and data quality issues.

    ``draft`` is set when ``time_idx`` has yet to be computed as each row's position in its series,
    ordered by ``indexed_by``. It has the same rows plus the ``indexed_by`` columns, and its
    ``time_idx`` is null except in series too large for a single task.
    """

    rows: DataFrame
    order: tuple[str, ...]
    counts: Mapping[str, int] = field(default_factory=dict)
    findings: Mapping[str, DataFrame] = field(default_factory=dict)
    indexed_by: tuple[str, ...] = ()
    draft: DataFrame | None = None
