"""Streaming tables built from the database feed of orange tree probe readings."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from rootzone.functions.times import floor_time
from rootzone.operators.runs import merge_sessions, session_fragments
from rootzone.operators.scaling import scale
from rootzone.operators.totals import RunningTotals
from rootzone.plans import fusion, oranges
from rootzone.plans.datasets import DatasetBuilder, fit_recipe_scaler
from rootzone.plans.recipes import load_recipe
from rootzone.sources.catalog import Catalog
from rootzone.sources.datasets import StoredDataset
from rootzone.sources.outputs import OutputFolder
from rootzone.sources.quarantine import STATUS_COLUMN, accepted, with_status
from rootzone.sources.schemas import PROBE_COLUMNS
from rootzone.sources.upserts import Partitioning
from rootzone.streaming.job import AVAILABLE_NOW, TriggerConfig, StreamJob
from rootzone.workspace import materialize, staging_scope

BIN_WIDTH = timedelta(hours=4)


def _readings(job: StreamJob) -> DataFrame:
    return oranges.align(oranges.filter_valid_probe_rows(job.read("vol_water_content")))


def stream_probe_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append valid readings, aligned to the half hour, and quarantine invalid ones with a reason."""
    job = StreamJob(spark, data_dir, output_dir, "probe_ingest", pace)
    validated_df = oranges.validate_probe_rows(job.read("vol_water_content"))
    readings_df = with_status(oranges.with_treatment(oranges.align(validated_df)))
    return accepted(job.append(readings_df, partition_by=[STATUS_COLUMN])).select(
        "id", "tree_id", "field_id", "treatment", "date", "slot", *PROBE_COLUMNS
    )


def stream_probe_bins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain four-hour means per tree. Late-arriving readings update the affected bins."""
    job = StreamJob(spark, data_dir, output_dir, "probe_bins", pace)
    totals = RunningTotals(
        ("tree_id", "bin_start"), {"n_readings": count("*")}, PROBE_COLUMNS
    )
    binned_df = _readings(job).withColumn(
        "bin_start", floor_time(col("slot"), BIN_WIDTH)
    )
    return job.accumulate(
        binned_df.select(*totals.keys, *totals.means), totals, dated_by="bin_start"
    )


def stream_latest_tree_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest valid reading per tree. Late data never overwrites a newer reading."""
    job = StreamJob(spark, data_dir, output_dir, "latest_tree_state", pace)
    latest_reading = F.max(struct("read_at", "id", *PROBE_COLUMNS))
    latest_df = (
        _readings(job)
        .groupBy("tree_id")
        .agg(latest_reading.alias("newest"), count("*").alias("n_readings"))
        .select("tree_id", "newest.*", "n_readings")
    )
    columns = ["tree_id", "plot_id", "id", "read_at", *PROBE_COLUMNS, "n_readings"]
    enriched_df = fusion.with_plots(latest_df, job.catalog).select(columns)
    return job.upsert(enriched_df, ["tree_id"], Partitioning("tree_id", "hash"))


def stream_logger_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each logger's valid readings. A gap longer than ``BIN_WIDTH`` ends a session.

    A late reading can bridge two sessions, so each batch is merged with the stored sessions for its
    trees, and superseded sessions are deleted. Spark's session windows would require either
    dropping late rows or rewriting the whole table on every batch. The table is hash-partitioned
    by tree, so a batch reads only the partitions for its own trees.
    """
    job = StreamJob(spark, data_dir, output_dir, "logger_sessions", pace)
    entity_keys = ["tree_id"]
    readings_df = _readings(job).select("tree_id", "read_at")
    build_fragments = partial(
        session_fragments, entity=entity_keys, time="read_at", gap=BIN_WIDTH
    )
    table = job.table(
        build_fragments(readings_df),
        [*entity_keys, "started_at"],
        Partitioning(*entity_keys, "hash"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        fragments_df = materialize(build_fragments(batch_df))
        existing_df = materialize(
            table.read(partitions_of=fragments_df).join(
                fragments_df, entity_keys, "left_semi"
            )
        )
        merged_df = materialize(
            merge_sessions(
                fragments_df.unionByName(existing_df), entity_keys, BIN_WIDTH
            )
        )
        changes_df = merged_df.join(existing_df, merged_df.columns, "left_anti")
        table.upsert(
            changes_df,
            batch_id,
            deleted=existing_df.join(merged_df, table.keys, "left_anti"),
        )

    job.each_batch(readings_df, process_batch)
    return table.read()


def stream_scaled_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    dataset_dir: str | None = None,
) -> DataFrame:
    """Append readings scaled with the saved ranges of a model's training data.

    The ranges are loaded from the dataset at ``dataset_dir`` if given, or fitted with the
    four-hourly dataset's recipe. The job saves a copy before its first run and reuses it on later
    runs, so all rows are scaled consistently even if the dataset is rebuilt.
    """
    job = StreamJob(spark, data_dir, output_dir, "scaled_readings", pace)
    ranges_folder = OutputFolder(spark, f"{job.folder}/ranges")
    if not ranges_folder.is_complete():
        with staging_scope(), ranges_folder.replacing() as writer:
            writer.json(
                "scaler", _fit_training_ranges(job.catalog, dataset_dir).coalesce(1)
            )
    readings_df = _readings(job).select("id", "tree_id", "read_at", *PROBE_COLUMNS)
    return job.append(scale(readings_df, ranges_folder.read("scaler"), PROBE_COLUMNS))


def _fit_training_ranges(catalog: Catalog, dataset_dir: str | None) -> DataFrame:
    if dataset_dir:
        return StoredDataset(catalog.spark, dataset_dir).scaler()
    recipe = load_recipe("fusion_subdaily_dataset")
    return fit_recipe_scaler(
        DatasetBuilder(catalog, keep_rejects=False).panel(recipe), recipe
    )
