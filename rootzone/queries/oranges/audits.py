"""Audits of dropped, duplicated and missing data in the orange pipelines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
    zeroifnull,
)

from rootzone.columns import SERIES
from rootzone.functions.logic import all_of, first_match
from rootzone.functions.text import id_suffix
from rootzone.operators.history import with_trailing_aggregates
from rootzone.operators.quality import repeated_keys, report_violations
from rootzone.plans import fusion, oranges
from rootzone.plans.oranges import IRRIGATION_KEYS, LABEL
from rootzone.plans.recipes import load_recipe
from rootzone.sources.catalog import Catalog
from rootzone.sources.schemas import PROBE_COLUMNS, PROBE_DEPTHS


def irrigation_key_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find tree-days that the irrigation join would duplicate. If ``strict``, raise on any."""
    catalog = Catalog.from_parquet(spark, data_dir)
    amount = zeroifnull("irr_mm")
    duplicate_keys = repeated_keys(
        oranges.irrigation(oranges.irrigation_lines(catalog)),
        IRRIGATION_KEYS,
        F.min(amount).alias("min_irr_mm"),
        F.max(amount).alias("max_irr_mm"),
    )
    tree_days = fusion.with_plots(
        fusion.tree_days(oranges.probe_readings(catalog)), catalog
    )
    violations = tree_days.join(duplicate_keys, list(IRRIGATION_KEYS)).select(
        "tree_id", "date", "treatment", "n_rows", "min_irr_mm", "max_irr_mm"
    )
    if strict:
        report_violations(
            violations, "tree-days with several irrigation amounts", strict
        )
    return violations


def label_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hand-measured labels used in or dropped from the daily dataset, by field and reason."""
    catalog = Catalog.from_parquet(spark, data_dir)
    labels = oranges.parse_labels(catalog.table("tree_swp"))
    tree_days = fusion.tree_days(oranges.probe_readings(catalog)).select(
        "tree_id",
        "date",
        col("treatment").alias("probed_as"),
        lit(True).alias("probed"),
    )
    rejection_rules = {
        "bad_key": isnull("date") | isnull("tree_id") | isnull("treatment"),
        "no_value": isnull(LABEL),
        "no_readings": isnull("probed"),
        "treatment_mismatch": ~col("treatment").eqNullSafe(col("probed_as")),
        "outlier": col(LABEL) < oranges.LABEL_FLOOR,
    }
    return (
        labels.groupBy(labels.columns)
        .count()
        .join(tree_days, ["tree_id", "date"], "left")
        .groupBy(
            id_suffix(col("tree_id")).alias("field_id"),
            first_match(rejection_rules, otherwise="used").alias("fate"),
        )
        .agg(count("*").alias("n_labels"), F.sum("count").alias("n_rows"))
    )


def probe_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each tree's database readings by rejection reason, and its invalid values by depth."""
    readings = oranges.with_read_time(
        Catalog.from_parquet(spark, data_dir).table("vol_water_content")
    )
    rejection_rules = oranges.probe_rejection_rules()
    state_counts = [
        count_if(col("state") == s).alias(f"n_{s}") for s in (*rejection_rules, "sound")
    ]
    invalid_counts = [
        count_if(isnull(column) | (col(column) == oranges.SENTINEL)).alias(
            f"bad_{depth}"
        )
        for depth, column in zip(PROBE_DEPTHS, PROBE_COLUMNS, strict=True)
    ]
    return (
        readings.withColumn("state", first_match(rejection_rules, otherwise="sound"))
        .groupBy("tree_id")
        .agg(count("*").alias("n_rows"), *state_counts, *invalid_counts)
    )


def probe_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the CSV and database probe feeds by depth, for each tree present in both.

    A feed's value at a timestamp is the mean of its readings, excluding nulls and sentinel
    values. Timestamps are counted by which feeds have a value, and differences are computed as
    CSV minus database.
    """
    readings = oranges.probe_readings(Catalog.from_parquet(spark, data_dir))
    feed_filters = {feed: col("feed") == feed for feed in ("db", "csv")}
    timestamp_means = readings.groupBy("tree_id", "read_at").agg(
        *(bool_or(in_feed).alias(feed) for feed, in_feed in feed_filters.items()),
        *(
            avg(when(in_feed, nullif(name, lit(oranges.SENTINEL)))).alias(
                f"{feed}_{name}"
            )
            for feed, in_feed in feed_filters.items()
            for name in PROBE_COLUMNS
        ),
    )

    def compare_feeds(depth: int, name: str) -> Column:
        db_value = col(f"db_{name}")
        csv_value = col(f"csv_{name}")
        n_both = count(csv_value - db_value)
        return struct(
            lit(depth).alias("depth_cm"),
            (count(db_value) - n_both).alias("n_db_only"),
            (count(csv_value) - n_both).alias("n_csv_only"),
            n_both.alias("n_both"),
            avg(csv_value - db_value).alias("mean_diff"),
            F.max(F.abs(csv_value - db_value)).alias("max_abs_diff"),
        )

    tree_stats = timestamp_means.groupBy("tree_id").agg(
        (bool_or("db") & bool_or("csv")).alias("in_both"),
        array(*map(compare_feeds, PROBE_DEPTHS, PROBE_COLUMNS)).alias("depths"),
    )
    return tree_stats.filter("in_both").select("tree_id", inline("depths"))


def weather_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily and half-hourly weather sources for each field and day."""
    catalog = Catalog.from_parquet(spark, data_dir)
    halfhourly = (
        oranges.load_latest_weather_revisions(catalog)
        .groupBy("field_id", col("datetime").cast("date").alias("date"))
        .agg(
            count("*").alias("n_halfhourly"),
            avg("avg_temp").alias("halfhourly_temp"),
            F.sum("precipitation").alias("halfhourly_precip"),
        )
    )
    joined = oranges.load_daily_weather(catalog).join(
        halfhourly, ["field_id", "date"], "full"
    )
    return joined.fillna(0, ["n_daily", "n_halfhourly"]).select(
        "field_id",
        "date",
        "n_daily",
        "n_halfhourly",
        col("temp").alias("daily_temp"),
        "halfhourly_temp",
        col("precip_mm").alias("daily_precip"),
        "halfhourly_precip",
    )


def label_history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lookback window coverage for each labelled bin in the four-hourly panel."""
    options = load_recipe("fusion_subdaily_dataset").panel
    panel_df = fusion.build_panel(Catalog.from_parquet(spark, data_dir), options).rows
    has_all_depths = all_of(isnotnull(name) for name in PROBE_COLUMNS)
    keys = [SERIES, "datetime"]
    bins = panel_df.groupBy(*keys).agg(
        bool_or(has_all_depths).alias("is_full"),
        bool_or(isnotnull(LABEL)).alias("is_labelled"),
    )
    labelled_groups = panel_df.filter(isnotnull(LABEL)).groupBy(*keys)
    counts = {"n_history_bins": count("*"), "n_full_bins": count_if("is_full")}
    is_complete = col("n_history_bins") == options.look_back // options.bin_width
    return (
        with_trailing_aggregates(
            bins, [SERIES], "datetime", options.look_back, **counts
        )
        .filter("is_labelled")
        .join(labelled_groups.agg(count_distinct(LABEL).alias("n_labels")), keys)
        .select(col(SERIES).alias("series_id"), "datetime", "n_labels", *counts)
        .withColumn("complete", is_complete)
    )
