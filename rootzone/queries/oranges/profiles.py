"""Profile the volume, distribution and structure of the probe data before building a dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    date_sub,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from rootzone.functions.times import month_start
from rootzone.operators.cleaning import union_feeds
from rootzone.operators.clustering import assign_clusters, fit_centroids
from rootzone.operators.regression import correlation
from rootzone.plans import fusion, oranges
from rootzone.plans.oranges import LABEL
from rootzone.sources.catalog import Catalog
from rootzone.sources.schemas import DAILY_WEATHER_COLUMNS, PROBE_COLUMNS, PROBE_DEPTHS
from rootzone.workspace import literal_table, materialize

# At this accuracy, the quantile sketch's rank error is at most 0.1 percent of the row count.
QUANTILE_ACCURACY = 1_000
# A HyperLogLog sketch of 2**14 registers has a standard error of 0.8 percent.
SKETCH_BITS = 14


def _load_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return oranges.load_database_readings(Catalog.from_parquet(spark, data_dir))


def approx_probe_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate raw water content percentiles by field and depth to find outliers before scaling."""
    probabilities = [percent / 100 for percent in percents]
    sketches = [
        struct(
            lit(depth).alias("depth_cm"),
            percentile_approx(column, probabilities, QUANTILE_ACCURACY).alias(
                "approx_value"
            ),
        )
        for depth, column in zip(PROBE_DEPTHS, PROBE_COLUMNS, strict=True)
    ]
    return (
        _load_valid_readings(spark, data_dir)
        .groupBy("field_id")
        .agg(count("*").alias("n_values"), array(*sketches).alias("depths"))
        .select(
            "field_id", "n_values", lit(list(percents)).alias("pct"), inline("depths")
        )
        .select(
            "field_id",
            "depth_cm",
            "n_values",
            inline(arrays_zip("pct", "approx_value")),
        )
        .select("field_id", "depth_cm", "pct", "n_values", "approx_value")
    )


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trees, tree-days and half-hour slots per month in the database feed."""
    distinct_keys = {
        "approx_trees": ["tree_id"],
        "approx_tree_days": ["tree_id", "date"],
        "approx_tree_slots": ["tree_id", "slot"],
    }
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), SKETCH_BITS)).alias(name)
        for name, columns in distinct_keys.items()
    ]
    return (
        _load_valid_readings(spark, data_dir)
        .groupBy(month_start(col("date")).alias("month_start"))
        .agg(count("*").alias("n_readings"), *estimates)
    )


def approx_chatty_loggers(
    spark: SparkSession, data_dir: str, percent: float = 1.0
) -> DataFrame:
    """Find trees with at least ``percent`` of the database rows, which inflates their rain totals.

    Counting by tree shuffles only one row per tree and task, so it gives exact counts at about the
    cost of a sketch.
    """
    readings = Catalog.from_parquet(spark, data_dir).table("vol_water_content")
    counts = readings.filter(isnotnull("tree_id")).groupBy("tree_id").count()
    total = counts.agg(F.sum("count")).scalar().alias("total_rows")
    counts_with_total = counts.select(
        "tree_id", col("count").alias("approx_rows"), total
    )
    return counts_with_total.filter(
        col("approx_rows") * 100 >= col("total_rows") * percent
    )


def moisture_profile_clusters(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Cluster tree-days by moisture profile, numbering clusters from driest to wettest topsoil."""
    tree_days = fusion.tree_days(
        oranges.probe_readings(Catalog.from_parquet(spark, data_dir))
    )
    profiles = materialize(tree_days.select("tree_id", "date", *PROBE_COLUMNS).dropna())
    clustered = assign_clusters(
        profiles, PROBE_COLUMNS, fit_centroids(profiles, PROBE_COLUMNS, k)
    )
    centroid_columns = {
        f"centre_{depth}": col("centre")[i] for i, depth in enumerate(PROBE_DEPTHS)
    }
    return clustered.withColumns(centroid_columns).drop("centre")


def label_feature_correlation(
    spark: SparkSession, data_dir: str, max_lag: int = 5
) -> DataFrame:
    """Correlate each daily feature with the label at lags of 0 to ``max_lag`` days."""
    catalog = Catalog.from_parquet(spark, data_dir)
    features = [*PROBE_COLUMNS, *DAILY_WEATHER_COLUMNS]
    lags = list(range(max_lag + 1))
    tree_days = materialize(
        fusion.build_daily_table(oranges.probe_readings(catalog), catalog)
    )
    # The irrigation join and trimming never add or remove a label, so the panel is not needed.
    pairs = (
        oranges.labels(catalog)
        .filter(col(LABEL) >= oranges.LABEL_FLOOR)
        .join(tree_days, ["tree_id", "date", "treatment"], "left_semi")
        .withColumn("lag_days", explode(lit(lags)))
        .select(
            "tree_id", date_sub("date", "lag_days").alias("date"), "lag_days", LABEL
        )
        .join(tree_days, ["tree_id", "date"])
        .unpivot(["lag_days", LABEL], features, "feature", "value")
        .filter(isnotnull("value"))
    )
    feature_lags = [(feature, lag) for feature in features for lag in lags]
    return (
        union_feeds(
            literal_table(spark, feature_lags, "feature string, lag_days int"), pairs
        )
        .groupBy("feature", "lag_days")
        .agg(
            count("value").alias("n_pairs"),
            correlation(LABEL, "value").alias("correlation"),
        )
    )
