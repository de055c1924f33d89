"""Trim a panel to its labelled time range and split it into train, val and test sets."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    dayofmonth,
    explode,
    lit,
    when,
)

from rootzone.columns import SERIES, SPLIT, SPLITS, TEST, TRAIN, VAL
from rootzone.functions.times import shift_time, time_literal
from rootzone.operators.ordering import assign_random_positions
from rootzone.workspace import literal_table, materialize

# Labels through this day of each month belong to val; later ones belong to test.
LAST_VAL_DAY = 14


def label_bounds(time: str, is_labelled: Column) -> dict[str, Column]:
    """Return ``first_label`` and ``last_label`` aggregates: the min and max labelled times."""
    label_time = when(is_labelled, col(time))
    return {"first_label": F.min(label_time), "last_label": F.max(label_time)}


def trim_to_labels(
    df: DataFrame,
    time: str,
    look_back: timedelta,
    first_label: date | None,
    last_label: date | None,
) -> DataFrame:
    """Keep the rows from ``look_back`` before the first label through the last label, inclusive.

    The bounds apply to the whole table, not per series. The result is empty if there are no labels.
    """
    if first_label is None:
        return df.filter(lit(False))
    start = shift_time(time_literal(first_label), -look_back)
    return df.filter(col(time).between(start, time_literal(last_label)))


@dataclass(frozen=True)
class TimeSplit:
    """Train on all rows through ``cutoff``, and assign every later row to both val and test.

    Both then have the contiguous history that a sequence model needs. They differ in their labels:
    val keeps those in the first two weeks of each month, and test keeps the rest. Rows with a null
    time are dropped.
    """

    time: str
    cutoff: datetime
    target: str

    def is_train(self) -> Column:
        """Return a predicate that matches training rows."""
        return col(self.time) <= time_literal(self.cutoff)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``split`` column and null out labels that belong to the other split."""
        splits = when(self.is_train(), lit([TRAIN])).when(
            ~self.is_train(), lit([VAL, TEST])
        )
        label_split = when(dayofmonth(self.time) <= LAST_VAL_DAY, VAL).otherwise(TEST)
        label = when(col(SPLIT).isin(lit(TRAIN), label_split), col(self.target))
        return df.withColumn(SPLIT, explode(splits)).withColumn(self.target, label)


@dataclass(frozen=True)
class HoldoutSplit:
    """Hold out the rows whose ``column``, cast to string, equals ``value``, and train on the rest.

    Whole held-out series are assigned alternately to test and val in random order, so val gets
    half of them, rounded down. No rows are duplicated and no labels are masked.
    """

    column: str
    value: str | None
    seed: int

    def is_train(self) -> Column:
        """Return a predicate that matches training rows."""
        is_held_out = col(self.column).cast("string") == lit(self.value)
        return ~coalesce(is_held_out, lit(False))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``split`` column."""
        positions = assign_random_positions(
            df.filter(~self.is_train()), [self.column], SERIES, self.seed, "_turn"
        )
        holdout_split = when(col("_turn") % 2 == 1, VAL).otherwise(TEST)
        assignments = materialize(positions.select(SERIES, holdout_split.alias(SPLIT)))
        return df.join(assignments, SERIES, "left").withColumn(
            SPLIT, when(self.is_train(), TRAIN).otherwise(col(SPLIT))
        )


def summarize_splits(df: DataFrame, target: str, *extra_aggs: Column) -> DataFrame:
    """Return ``n_rows``, ``n_series``, ``n_labels`` and ``extra_aggs`` per split, even if empty."""
    split_stats = df.groupBy(SPLIT).agg(
        count("*").alias("n_rows"),
        count_distinct(SERIES).alias("n_series"),
        count(target).alias("n_labels"),
        *extra_aggs,
    )
    splits = literal_table(
        df.sparkSession, [(name,) for name in SPLITS], f"{SPLIT} string"
    )
    return splits.join(split_stats, SPLIT, "left").fillna(
        0, ["n_rows", "n_series", "n_labels"]
    )
