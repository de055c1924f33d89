"""Incremental aggregation of means, counts and maxima."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide


@dataclass(frozen=True)
class RunningTotals:
    """Mergeable per-key aggregates whose results do not depend on how rows are batched.

    ``counts`` maps output names to aggregates that are additive across batches, ``means`` lists the
    columns to average, and ``maxima`` maps output names to the columns whose maximum is tracked.
    """

    keys: tuple[str, ...]
    counts: Mapping[str, Column]
    means: tuple[str, ...]
    maxima: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The public output columns, excluding the intermediate sum and count for each mean."""
        return [*self.keys, *self.counts, *self.means, *self.maxima]

    def of(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a single batch."""
        return self._with_means(
            batch_df.groupBy(*self.keys).agg(
                *(count.alias(name) for name, count in self.counts.items()),
                *(F.sum(name).alias(f"{name}_sum") for name in self.means),
                *(F.count(name).alias(f"{name}_count") for name in self.means),
                *(F.max(column).alias(name) for name, column in self.maxima.items()),
            )
        )

    def combine(self, totals: DataFrame, new_totals: DataFrame) -> DataFrame:
        """Merge two sets of partial aggregates."""
        mean_state_cols = [
            f"{name}_{suffix}" for suffix in ("sum", "count") for name in self.means
        ]
        return self._with_means(
            totals.unionByName(new_totals)
            .groupBy(*self.keys)
            .agg(
                *(F.sum(name).alias(name) for name in (*self.counts, *mean_state_cols)),
                *(F.max(name).alias(name) for name in self.maxima),
            )
        )

    def _with_means(self, totals: DataFrame) -> DataFrame:
        return totals.withColumns(
            {name: try_divide(f"{name}_sum", f"{name}_count") for name in self.means}
        )
