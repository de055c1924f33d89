"""Stream-stream join of probe readings and weather, independent of arrival order.

Spark's native stream-stream outer join requires a watermark; without one, both feeds would stay in
the state store indefinitely. Instead, both sides are stored as Parquet partitioned by day, and each
micro-batch is joined only to the partitions it touches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from rootzone.operators.cleaning import union_feeds
from rootzone.operators.joins import attach_all
from rootzone.operators.skew import join_null_safe
from rootzone.plans import oranges
from rootzone.sources.schemas import HALFHOURLY_WEATHER_COLUMNS, PROBE_COLUMNS
from rootzone.sources.upserts import Partitioning, UpsertTable
from rootzone.streaming.job import AVAILABLE_NOW, TriggerConfig, StreamJob
from rootzone.workspace import materialize

_SLOT_JOIN_KEYS = ["field_id", "slot"]
_PROBE_SIDE_COLUMNS = ["probe_id", "tree_id", *_SLOT_JOIN_KEYS, *PROBE_COLUMNS]
_WEATHER_SIDE_COLUMNS = ["weather_id", *_SLOT_JOIN_KEYS, *HALFHOURLY_WEATHER_COLUMNS]
_PAIR_KEYS = ["probe_id", "weather_id"]


def stream_probe_weather_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Left join probe readings to weather on field and slot, producing one row per matching pair.

    An unmatched reading is stored once with null weather; that row is deleted when a match arrives.
    """
    job = StreamJob(spark, data_dir, output_dir, "probe_weather", pace)
    probes_df = oranges.align(
        oranges.filter_valid_probe_rows(job.read("vol_water_content"))
    )
    weather_df = oranges.halfhourly_weather(job.read("halfhourly_meteo"))
    combined_df = union_feeds(
        probes_df.withColumnRenamed("id", "probe_id").select(_PROBE_SIDE_COLUMNS),
        weather_df.withColumnsRenamed({"id": "weather_id", "datetime": "slot"}),
    ).select(
        *dict.fromkeys([*_PAIR_KEYS, *_PROBE_SIDE_COLUMNS, *_WEATHER_SIDE_COLUMNS])
    )
    by_day = Partitioning("slot", "day")
    pairs_table = job.table(combined_df, _PAIR_KEYS, by_day)
    weather_table = job.table(
        combined_df.select(_WEATHER_SIDE_COLUMNS),
        ["weather_id"],
        by_day,
        name="weather",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        new_probes_df = batch_df.filter(isnotnull("probe_id")).select(
            _PROBE_SIDE_COLUMNS
        )
        new_weather_df = batch_df.filter(isnotnull("weather_id")).select(
            _WEATHER_SIDE_COLUMNS
        )
        weather_table.upsert(new_weather_df, batch_id)
        joined_df = attach_all(
            new_probes_df,
            _read_matching_slots(new_probes_df, weather_table),
            _SLOT_JOIN_KEYS,
        )
        existing_df = _read_matching_slots(new_weather_df, pairs_table)
        backfill_df = attach_all(
            existing_df.select(_PROBE_SIDE_COLUMNS).distinct(),
            new_weather_df,
            _SLOT_JOIN_KEYS,
            "inner",
        )
        placeholders_df = existing_df.filter(isnull("weather_id"))
        pairs_table.upsert(
            union_feeds(joined_df, backfill_df), batch_id, deleted=placeholders_df
        )

    job.each_batch(combined_df, process_batch)
    return pairs_table.read()


def _read_matching_slots(incoming_df: DataFrame, table: UpsertTable) -> DataFrame:
    """Return the rows of ``table`` whose field and slot match a row in ``incoming_df``."""
    slots_df = incoming_df.select(_SLOT_JOIN_KEYS).dropna().distinct()
    return materialize(
        join_null_safe(
            table.read(partitions_of=slots_df), slots_df, _SLOT_JOIN_KEYS, "left_semi"
        )
    )
