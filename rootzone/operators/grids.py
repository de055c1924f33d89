"""Regular time grids: assigning rows to bins and filling gaps with empty bins."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from rootzone.errors import RecipeError
from rootzone.functions.times import DAY, SECOND, floor_time, from_seconds, to_seconds
from rootzone.operators.joins import left_join_lookup
from rootzone.operators.skew import (
    GROUP_ROWS,
    compute_group_sizes,
    get_top_skewed_groups,
    repartition_for_fanout,
)
from rootzone.workspace import materialize

# Gaps are exploded in chunks of this many bins, so no row or task has to hold an entire gap.
BINS_PER_CHUNK = 1_024


def validate_bin_width(width: timedelta) -> None:
    """Raise ``RecipeError`` unless ``width`` is a positive, whole number of seconds."""
    if width < SECOND or width % SECOND:
        raise RecipeError(
            f"A bin must last a positive, whole number of seconds, not {width}"
        )


@dataclass(frozen=True)
class BinGrid:
    """Left-closed time bins anchored at midnight of each entity's first day.

    If the width divides a day evenly, all entities share the same bins and no ``origins`` are
    needed. Otherwise ``heaviest`` holds the most skewed entities, so that the join to ``origins``
    can spread their rows across tasks.
    """

    width: timedelta
    entity: tuple[str, ...] = ()
    origins: DataFrame | None = None
    heaviest: DataFrame | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, entity: Sequence[str], time: str, width: timedelta
    ) -> Self:
        """Build the grid for the entities in ``df``."""
        validate_bin_width(width)
        if not DAY % width:
            return cls(width)
        origins = materialize(
            compute_group_sizes(df, entity, F.min(time).cast("date").alias("_origin"))
        )
        return cls(
            width,
            tuple(entity),
            origins.drop(GROUP_ROWS),
            get_top_skewed_groups(origins),
        )

    def assign(self, df: DataFrame, time: str, output_col: str) -> DataFrame:
        """Add the start of the bin containing ``time``, or null for an entity without a grid."""
        if self.origins is None:
            return df.withColumn(output_col, floor_time(col(time), self.width))
        return (
            left_join_lookup(df, self.origins, self.entity, self.heaviest)
            .withColumn(output_col, floor_time(col(time), self.width, col("_origin")))
            .drop("_origin")
        )


def densify(
    bins: DataFrame,
    entity: Sequence[str],
    start_col: str,
    width: timedelta,
    zeros: Sequence[str] = (),
) -> DataFrame:
    """Fill gaps of any length between each entity's first and last bin with empty bins.

    ``bins`` must have one row per entity and non-empty bin. In added bins, the ``zeros`` columns
    (sums and counts) are 0 and other value columns are null. Each input bin generates the rows for
    the gap after it, so the full grid is never shuffled or joined.
    """
    bin_seconds = width // SECOND
    chunk_seconds = bin_seconds * BINS_PER_CHUNK
    source_start = col("_begin")
    chunk_start = col("_stretch")
    bin_start = col("_second")
    next_start = lead(source_start).over(
        Window.partitionBy(*entity).orderBy(source_start)
    )
    chunks_df = (
        bins.withColumn("_begin", to_seconds(col(start_col)))
        .withColumn("_end", coalesce(next_start - bin_seconds, source_start))
        .withColumn(
            "_stretch", explode(sequence(source_start, "_end", lit(chunk_seconds)))
        )
    )
    bin_starts = sequence(
        chunk_start,
        least(chunk_start + chunk_seconds - bin_seconds, "_end"),
        lit(bin_seconds),
    )

    def build_output_column(name: str):
        if name == start_col:
            return from_seconds(bin_start).alias(name)
        if name in entity:
            return name
        fill_value = 0 if name in zeros else None
        return (
            when(bin_start == source_start, col(name)).otherwise(fill_value).alias(name)
        )

    return (
        repartition_for_fanout(chunks_df, *entity, "_stretch")
        .withColumn("_second", explode(bin_starts))
        .select([build_output_column(name) for name in bins.columns])
    )
