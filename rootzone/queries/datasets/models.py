"""Baseline models that predict manually measured water potential from each dataset type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, isnotnull

from rootzone.columns import SERIES, SPLIT
from rootzone.operators.cleaning import missing_flag
from rootzone.operators.history import with_trailing_aggregates
from rootzone.plans import fusion, oranges, pooled
from rootzone.plans.models import SavedModel, fit_and_score
from rootzone.plans.oranges import LABEL
from rootzone.plans.recipes import load_recipe
from rootzone.queries.datasets import builds
from rootzone.sources.catalog import Catalog
from rootzone.sources.outputs import OutputFolder
from rootzone.sources.schemas import DAILY_WEATHER_COLUMNS, PROBE_COLUMNS
from rootzone.workspace import materialize, resolve_output_folder

_PEAR_WATER_SUPPLY_COLUMNS = ("eto", "precip_daily", "irrigation_amount")
# Each measure is nearly collinear with its trailing mean, so apply light ridge regularization.
_HISTORY_RIDGE = 0.005


def depth_label_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict pear plot labels after the training cutoff from same-day soil and weather data."""
    output_path = resolve_output_folder(spark, output_dir)
    moisture_columns = ("avg_moist_30", "avg_moist_60", "avg_moist_90")
    features = [
        *moisture_columns,
        *map(missing_flag, moisture_columns),
        "avg_soil_temp_30",
        *_PEAR_WATER_SUPPLY_COLUMNS,
    ]
    df = builds.depth_profile_dataset(spark, data_dir, output_path)
    return fit_and_score(df, "swp_mpa", features, f"{output_path}/depth_label_model")


def fusion_label_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict tree labels after the training cutoff from the noon bin and its trailing means."""
    output_path = resolve_output_folder(spark, output_dir)
    look_back = load_recipe("fusion_subdaily_dataset").panel.look_back
    measures = [*PROBE_COLUMNS, "avg_temp", "radiation", "irr_mm"]
    trailing_aggs = {f"past_{name}": avg(name) for name in measures}
    df = builds.fusion_subdaily_dataset(spark, data_dir, output_path)
    # Group each series across all splits, so that the look-back window can cross the cutoff.
    bins = df.groupBy(SERIES, "datetime").agg(
        *(avg(name).alias(name) for name in measures)
    )
    labelled = df.filter(isnotnull(LABEL))
    history = with_trailing_aggregates(
        bins, [SERIES], "datetime", look_back, at=labelled, **trailing_aggs
    ).select(
        SERIES,
        "datetime",
        *(
            coalesce(mean_col, current_col).alias(mean_col)
            for mean_col, current_col in zip(trailing_aggs, measures, strict=True)
        ),
    )
    labelled = materialize(labelled.join(history, [SERIES, "datetime"]))
    return fit_and_score(
        labelled,
        LABEL,
        [*measures, *trailing_aggs],
        f"{output_path}/fusion_label_model",
        ridge=_HISTORY_RIDGE,
    )


def pooled_label_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict both crops' labels after the training cutoff with a single model."""
    output_path = resolve_output_folder(spark, output_dir)
    missing_flags = map(missing_flag, pooled.MOISTURE_COLUMNS)
    features = [
        *pooled.MOISTURE_COLUMNS,
        *missing_flags,
        *_PEAR_WATER_SUPPLY_COLUMNS,
        pooled.CROP,
    ]
    df = builds.pooled_dataset(spark, data_dir, output_path)
    return fit_and_score(
        df,
        "swp_mpa",
        features,
        f"{output_path}/pooled_label_model",
        report_by=[pooled.CROP, SPLIT],
    )


def holdout_label_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict labels for a field held out from training."""
    output_path = resolve_output_folder(spark, output_dir)
    features = [*PROBE_COLUMNS, *DAILY_WEATHER_COLUMNS, "irr_mm"]
    df = builds.fusion_holdout_dataset(spark, data_dir, output_path)
    scored = fit_and_score(
        df, LABEL, features, f"{output_path}/holdout_label_model", report_by=[]
    )
    return scored.drop(SPLIT)


def tree_stress_estimates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Estimate water potential in MPa for every tree and day with readings, labelled or not.

    Uses the model saved at ``model_dir``. If none is given, trains a model on the daily dataset's
    train split and saves it as ``tree_stress_model`` for later runs.
    """
    output_path = resolve_output_folder(spark, output_dir)
    if model_dir is None:
        model_dir = f"{output_path}/tree_stress_model"
        dataset = builds.build(["fusion_daily_dataset"], spark, data_dir, output_path)
        SavedModel(spark, model_dir).train(
            dataset, LABEL, [*PROBE_COLUMNS, *DAILY_WEATHER_COLUMNS]
        )
    catalog = Catalog.from_parquet(spark, data_dir)
    model = SavedModel(spark, model_dir)
    daily_df = fusion.build_daily_table(oranges.probe_readings(catalog), catalog)
    estimates = model.estimate(daily_df, ["tree_id", "date"])
    output = OutputFolder(spark, f"{output_path}/tree_stress_estimates")
    with output.replacing() as writer:
        writer.parquet(
            "estimates", estimates.withColumnRenamed("estimate", "estimate_mpa")
        )
        writer.notes.update(model=model.location())
    return output.read("estimates")
