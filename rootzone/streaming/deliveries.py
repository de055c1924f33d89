"""Streaming ingestion of probe CSV files and manually measured labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, isnull

from rootzone.functions.logic import first_match
from rootzone.functions.times import at_noon
from rootzone.operators.cleaning import union_feeds
from rootzone.operators.totals import RunningTotals
from rootzone.plans import oranges
from rootzone.plans.incremental import upsert_totals
from rootzone.plans.oranges import LABEL
from rootzone.sources.deliveries import (
    PROBE_FILES,
    rejected_lines,
    parse_and_validate_lines,
)
from rootzone.sources.quarantine import (
    REASON_COLUMN,
    STATUS_COLUMN,
    accepted,
    quarantined,
    with_status,
)
from rootzone.sources.schemas import PROBE_COLUMNS
from rootzone.sources.upserts import Partitioning
from rootzone.streaming.job import AVAILABLE_NOW, TriggerConfig, StreamJob
from rootzone.workspace import materialize


def stream_csv_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily means per tree across all probe files, writing rejected lines to ``quarantine``."""
    job = StreamJob(spark, data_dir, output_dir, "csv_arrivals", pace)
    lines_df = oranges.align(
        parse_and_validate_lines(job.read("csv_files"), PROBE_FILES)
    )
    # A file never spans micro-batches, so per-batch distinct file counts are additive.
    totals = RunningTotals(
        keys=("tree_id", "date"),
        counts={"n_readings": count("*"), "n_files": count_distinct("file_name")},
        means=PROBE_COLUMNS,
        maxima={"last_delivered_at": "delivered_at"},
    )
    means_table = job.table(totals.of(lines_df), totals.keys, Partitioning("date"))
    by_file = Partitioning("file_name", "hash", buckets=16)
    quarantine_table = job.table(
        rejected_lines(lines_df), ["file_name", "line_no"], by_file, "quarantine"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        quarantine_table.upsert(rejected_lines(batch_df), batch_id)
        upsert_totals(means_table, totals, accepted(batch_df), batch_id)

    job.each_batch(lines_df.drop("field_id", "slot", "treatment"), process_batch)
    return means_table.read().select(totals.columns)


def stream_label_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append deduplicated labels with noon timestamps and outlier flags; quarantine invalid rows."""
    job = StreamJob(spark, data_dir, output_dir, "label_intake", pace)
    parsed_df = oranges.parse_labels(
        job.read("tree_swp").withColumn("raw_date", col("date"))
    )
    null_checks = {
        f"bad_{name}": isnull(name) for name in ("date", "tree_id", "treatment", LABEL)
    }
    validated_df = parsed_df.withColumns(
        {"datetime": at_noon(col("date")), REASON_COLUMN: first_match(null_checks)}
    )
    # The state store compares numbers bitwise; adding zero normalizes -0.0 to 0.0.
    normalized_label = (col(LABEL) + 0.0).alias(LABEL)
    labels_df = (
        accepted(validated_df)
        .select("tree_id", "datetime", "treatment", normalized_label)
        .dropDuplicates()
        .withColumn("is_outlier", col(LABEL) < oranges.LABEL_FLOOR)
    )
    stored_df = job.append(
        with_status(union_feeds(labels_df, quarantined(validated_df))),
        partition_by=[STATUS_COLUMN],
    )
    return accepted(stored_df).select(labels_df.columns)
