"""Build fixed-length look-back examples for a sequence model from a stored dataset."""

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
)

from rootzone import files
from rootzone.columns import SERIES, SPLIT, SPLITS, TIME_INDEX
from rootzone.errors import RecipeError
from rootzone.operators.skew import join_group_totals
from rootzone.sources.datasets import StoredDataset
from rootzone.sources.outputs import OutputFolder
from rootzone.workspace import ObservedMetrics

log = logging.getLogger(__name__)

_EXAMPLE_KEYS = (SPLIT, SERIES, TIME_INDEX)


def build_look_back_examples(
    df: DataFrame,
    time: str,
    target: str,
    features: Sequence[str],
    window: timedelta,
    bin_width: timedelta,
) -> DataFrame:
    """Build one example per labelled row, with its keys, ``label`` and ``steps`` (oldest first).

    Each step holds ``steps_back``, the timestamp, a ``present`` flag and the row's features.
    Step 0 is the labelled row itself. Earlier steps use the series' first row at that time, from
    any split. Missing steps are not imputed, and examples with incomplete history are kept.
    """
    if missing_columns := sorted({time, target, *features} - set(df.columns)):
        raise RecipeError(f"The dataset has no columns {missing_columns}")
    if target in features or not features:
        raise RecipeError(
            f"Examples need features, and the label {target} cannot be one"
        )
    if not timedelta(0) < bin_width <= window or window % bin_width:
        raise RecipeError(f"The window must be one or more whole bins of {bin_width}")

    def build_step(steps_back: Column) -> Column:
        feature_fields = (col("features")[name].alias(name) for name in features)
        time_fields = (steps_back.alias("steps_back"), col("time").alias(time))
        return struct(
            *time_fields, isnotnull("features").alias("present"), *feature_fields
        )

    df = df.select(
        *_EXAMPLE_KEYS,
        col(time).cast("timestamp_ntz").alias("time"),
        struct(*features).alias("features"),
        col(target).alias("label"),
    )
    labelled_df = df.filter(isnotnull("label"))
    join_keys = [SERIES, "time"]
    first_features_df = df.groupBy(join_keys).agg(
        min_by("features", TIME_INDEX).alias("features")
    )
    # Labels with the same series and timestamp share a history, so compute it only once.
    history_df = (
        labelled_df.select(SERIES, col("time").alias("labelled_at"))
        .distinct()
        .withColumn("back", explode(sequence(lit(1), lit(window // bin_width))))
        .withColumn("time", col("labelled_at") - lit(bin_width) * col("back"))
        .join(first_features_df, join_keys, "left")
        .groupBy(SERIES, "labelled_at")
        .agg(
            sort_array(collect_list(build_step(col("back"))), asc=False).alias(
                "history"
            )
        )
        .withColumnRenamed("labelled_at", "time")
    )
    steps = concat("history", array(build_step(lit(0)))).alias("steps")
    return join_group_totals(labelled_df, history_df, join_keys).select(
        *_EXAMPLE_KEYS, "label", steps
    )


class StoredExamples(OutputFolder):
    """A dataset's examples, stored as Parquet and partitioned by split."""

    def write(
        self,
        dataset: StoredDataset,
        features: Sequence[str],
        window: timedelta,
        bin_width: timedelta,
        time: str = "datetime",
    ) -> None:
        """Run :func:`build_look_back_examples` on ``dataset`` and overwrite the stored examples."""
        df = dataset.rows()
        target = dataset.notes()["target"]
        has_gaps = array_contains("steps.present", False)
        metrics = ObservedMetrics(
            build_look_back_examples(df, time, target, features, window, bin_width),
            **{f"{split}_examples": count_if(col(SPLIT) == split) for split in SPLITS},
            **{
                f"{split}_incomplete": count_if((col(SPLIT) == split) & has_gaps)
                for split in SPLITS
            },
        )
        with self.replacing() as writer:
            writer.parquet("examples", metrics.rows, partition_by=SPLIT)
            for split in SPLITS:
                files.make_folder(
                    self.spark, f"{writer.folder}/examples/{SPLIT}={split}"
                )
            writer.notes.update(
                dataset_build=dataset.build_id(), counts=metrics.result()
            )
        log.info("Wrote examples to %s: %s", self.location(), self.counts())

    def examples(self) -> DataFrame:
        """Read the stored examples, one row per example."""
        return self.read("examples")

    def steps(self) -> DataFrame:
        """Explode the examples into one row per step."""
        return self.examples().select(*_EXAMPLE_KEYS, inline("steps"), "label")

    def counts(self) -> dict[str, int]:
        """Return per-split counts of all examples and of those with incomplete history."""
        return self.notes()["counts"]
