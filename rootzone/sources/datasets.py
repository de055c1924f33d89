"""Persist a model-ready dataset together with its fitted preprocessing state.

A dataset directory contains ``_manifest.json``, which points to the current build directory::

    data/split=train, data/split=val, data/split=test    Parquet, sorted by series and time
    scaler, dictionary                                   JSON Lines
    findings/<name>                                      Parquet: rejected lines, duplicate keys...
    recipe.json                                          the full recipe, including its SQL text
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count_if, lit, lpad

from rootzone import files
from rootzone.columns import SERIES, SPLIT, SPLITS, TIME_INDEX
from rootzone.errors import StorageError
from rootzone.files import ManagedFolder
from rootzone.sources.outputs import OutputFolder, TableWriter
from rootzone.workspace import ObservedMetrics, run_concurrently

log = logging.getLogger(__name__)

RUN_COLUMN = "stored_run"


@dataclass(frozen=True)
class Dataset:
    """Split, encoded and scaled rows, with their fitted state and data quality findings.

    ``in_ranges`` indicates that the rows are already range-partitioned by series and time. Any
    ``appended`` rows sort after them and come from :meth:`StoredDataset.rows_in_runs`.
    """

    rows: DataFrame
    scaler: DataFrame
    dictionary: DataFrame
    counts: Mapping[str, int] = field(default_factory=dict)
    findings: Mapping[str, DataFrame] = field(default_factory=dict)
    recipe: Mapping[str, Any] = field(default_factory=dict)
    in_ranges: bool = False
    appended: DataFrame | None = None


def _split_folder(build_dir: str, split: str) -> str:
    return f"{build_dir}/data/{SPLIT}={split}"


def _count_rows_by_split(df: DataFrame) -> ObservedMetrics:
    return ObservedMetrics(
        df, **{f"{split}_rows": count_if(col(SPLIT) == split) for split in SPLITS}
    )


class StoredDataset(OutputFolder):
    """A dataset directory. Rows and fitted state are always read from the same complete build."""

    def write(self, dataset: Dataset, **notes: Any) -> None:
        """Replace the stored dataset with ``dataset`` and record ``notes`` in the manifest."""
        with self.replacing() as writer:
            row_counts, *_ = run_concurrently(
                self.spark,
                partial(self._write_rows, dataset, writer),
                partial(writer.json, "scaler", dataset.scaler.coalesce(1)),
                partial(writer.json, "dictionary", dataset.dictionary),
                *(
                    partial(writer.parquet, f"findings/{name}", finding_df)
                    for name, finding_df in dataset.findings.items()
                ),
            )
            for split in SPLITS:
                files.make_folder(self.spark, _split_folder(writer.folder, split))
            files.write_json(
                self.spark, f"{writer.folder}/recipe.json", dict(dataset.recipe)
            )
            writer.notes.update(notes, counts={**dataset.counts, **row_counts})
        log.info(
            "Wrote %d rows to %s: %s",
            sum(row_counts.values()),
            self.location(),
            row_counts,
        )

    def _write_rows(self, dataset: Dataset, writer: TableWriter) -> dict[str, int]:
        """Write sorted rows and return the row count per split. Appended rows are not shuffled.

        Tasks receive appended rows in arbitrary order, so each sorted run is written to its own
        file. The files are then renamed to sort in run order, after the other rows' ``part`` files.
        """
        df = dataset.rows
        main_metrics = _count_rows_by_split(
            df if dataset.in_ranges else df.repartitionByRange(SERIES, TIME_INDEX)
        )
        sorted_df = main_metrics.rows.sortWithinPartitions(SPLIT, SERIES, TIME_INDEX)
        write_main = partial(writer.parquet, "data", sorted_df, partition_by=SPLIT)
        if dataset.appended is None:
            write_main()
            return main_metrics.result()

        appended_metrics = _count_rows_by_split(dataset.appended)
        staging = ManagedFolder(self.spark, writer.folder, "runs")
        runs_df = appended_metrics.rows.sortWithinPartitions(
            SPLIT, RUN_COLUMN, SERIES, TIME_INDEX
        )
        write_runs = partial(
            runs_df.write.parquet, staging.path, "append", [SPLIT, RUN_COLUMN]
        )
        run_concurrently(self.spark, write_main, write_runs)
        for split in SPLITS:
            pattern = (
                f"{files.without_wildcards(staging.path)}/{SPLIT}={split}/*/part-*"
            )
            for index, file in enumerate(sorted(files.glob_paths(self.spark, pattern))):
                target = (
                    f"{_split_folder(writer.folder, split)}/rest-{index:07}.parquet"
                )
                files.move(self.spark, file, target)
        staging.remove()
        appended_counts = appended_metrics.result()
        return {
            name: count + appended_counts[name]
            for name, count in main_metrics.result().items()
        }

    def rows(self) -> DataFrame:
        """Read all three splits. Filtering on ``split`` prunes the other partitions."""
        df = self.read("data")
        for split in SPLITS:
            if not files.exists(self.spark, _split_folder(self.location(), split)):
                raise StorageError(f"{self.path} has lost its {split} split")
        return df

    def rows_in_runs(self) -> DataFrame:
        """Return :meth:`rows` with ``RUN_COLUMN``, a file block ID that sorts in row order."""
        block_start = lpad(col("_metadata.file_block_start").cast("string"), 15, "0")
        return self.rows().withColumn(
            RUN_COLUMN, concat("_metadata.file_name", lit("-"), block_start)
        )

    def scaler(self) -> DataFrame:
        """Read the scaling ranges fitted on the training data."""
        return self.read("scaler")

    def dictionary(self) -> DataFrame:
        """Read the saved category codes."""
        return self.read("dictionary")

    def finding(self, name: str) -> DataFrame:
        """Read a table of records that the build rejected or warned about."""
        return self.read(f"findings/{name}")

    def counts(self) -> dict[str, int]:
        """Return the build's counts of dropped series, nulled labels and rows written."""
        return self.notes()["counts"]
