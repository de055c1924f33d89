"""Quarantine rejected rows alongside accepted ones.

A *validated* table has a ``reason`` column that is null for valid rows. It is written in one pass to
two partitions, ``status=accepted`` and ``status=quarantined``, so each row is in exactly one.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rootzone.sources.outputs import OutputFolder

REASON_COLUMN = "reason"
STATUS_COLUMN = "status"


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows. For a stored table, only the accepted partition is read."""
    if STATUS_COLUMN in validated_df.columns:
        return validated_df.filter(col(STATUS_COLUMN) == "accepted").drop(
            REASON_COLUMN, STATUS_COLUMN
        )
    return validated_df.filter(col(REASON_COLUMN).isNull()).drop(REASON_COLUMN)


def quarantined(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows with their rejection reasons."""
    return validated_df.filter(col(REASON_COLUMN).isNotNull()).drop(STATUS_COLUMN)


def with_status(validated_df: DataFrame) -> DataFrame:
    """Add the ``status`` column used to partition a validated table on write."""
    status = when(col(REASON_COLUMN).isNull(), "accepted").otherwise("quarantined")
    return validated_df.withColumn(STATUS_COLUMN, status)


def write_with_quarantine(validated_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the output with valid and rejected rows, and return the stored valid rows."""
    output = OutputFolder(validated_df.sparkSession, output_dir)
    with output.replacing() as writer:
        writer.parquet("rows", with_status(validated_df), partition_by=STATUS_COLUMN)
    return accepted(output.read("rows"))
