"""Baseline models for checking whether a dataset's label is learnable."""

import logging
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    lit,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from rootzone.columns import SERIES, SPLIT, TIME_INDEX, TRAIN
from rootzone.functions.logic import any_of
from rootzone.operators.scaling import scale, unscale
from rootzone.sources.datasets import StoredDataset
from rootzone.sources.outputs import OutputFolder
from rootzone.workspace import compute_aggregates

log = logging.getLogger(__name__)

# Negligible L2 regularization that only prevents a singular fit when features are duplicated.
RIDGE = 1e-6
_NOISE_THRESHOLD = 1e-6
_SCALED_RANGE_LIMIT = 1.000000001


def fit_and_score(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    folder: str,
    report_by: Sequence[str] = (SPLIT,),
    ridge: float = RIDGE,
) -> DataFrame:
    """Fit a linear model on the labelled train rows, and score the labelled val and test rows.

    Missing features are imputed with 0, the midpoint of the scaled range. Only train labels are
    used for fitting. Writes the ``model``, the saved model's ``predictions`` and their ``errors``
    grouped by ``report_by`` to ``folder``, and returns the predictions.
    """
    keys = list(dict.fromkeys([SPLIT, SERIES, TIME_INDEX, *report_by]))
    labelled = df.filter(isnotnull(target)).select(
        struct(*keys).alias("keys"),
        col(target).alias("label"),
        *map(_fill_non_finite, features),
    )
    is_train = col("keys")[SPLIT] == TRAIN
    selected_features = _select_informative_features(
        labelled.filter(is_train), features
    )

    output = OutputFolder(df.sparkSession, folder)
    with output.replacing() as writer:
        if selected_features:
            examples = _assemble_features(labelled, selected_features)
            model_path = f"{writer.folder}/model"
            LinearRegression(regParam=ridge).fit(examples.filter(is_train)).save(
                model_path
            )
            predictions = LinearRegressionModel.load(model_path).transform(examples)
        else:
            predictions = labelled.withColumn("prediction", lit(None).cast("double"))
        holdout_predictions = predictions.filter(~is_train).select(
            "keys.*", "label", "prediction"
        )
        writer.parquet("predictions", holdout_predictions)
        metrics = _compute_error_metrics(holdout_predictions, report_by)
        writer.notes.update(target=target, features=selected_features, errors=metrics)
    log.info("Errors of the %s model: %s", target, metrics)
    return output.read("predictions")


class SavedModel(OutputFolder):
    """A linear model, saved atomically with the scaler used for its training data."""

    def train(
        self, dataset: StoredDataset, target: str, features: Sequence[str]
    ) -> None:
        """Fit on the dataset's labelled train rows, replacing any existing model."""
        labelled = dataset.rows().filter((col(SPLIT) == TRAIN) & isnotnull(target))
        examples = labelled.select(
            col(target).alias("label"), *map(_fill_non_finite, features)
        )
        selected_features = _select_informative_features(examples, features)
        with self.replacing() as writer:
            if selected_features:
                model = LinearRegression(regParam=RIDGE).fit(
                    _assemble_features(examples, selected_features)
                )
                model.save(f"{writer.folder}/model")
            writer.json("scaler", dataset.scaler().coalesce(1))
            writer.notes.update(
                target=target, features=list(features), inputs=selected_features
            )

    def estimate(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Score unscaled rows, returning their ``keys`` and the target ``estimate`` in original units.

        Nothing is refitted. Missing features are imputed with the midpoint of their training range,
        and a row is flagged as ``extrapolated`` if any feature is outside that range. The estimate
        is null if the training data had fewer than two distinct labels.
        """
        metadata = self.notes()
        scaler = self.read("scaler")
        target = metadata["target"]
        features = metadata["features"]
        is_out_of_range = any_of(
            F.abs(zeroifnull(name)) > _SCALED_RANGE_LIMIT for name in features
        )
        scaled = scale(df, scaler, features).select(
            *keys,
            is_out_of_range.alias("extrapolated"),
            *map(_fill_non_finite, features),
        )
        prediction = lit(None).cast("double")
        if metadata["inputs"]:
            model = LinearRegressionModel.load(f"{self.location()}/model")
            terms = zip(metadata["inputs"], model.coefficients.tolist(), strict=True)
            prediction = sum(
                (col(name) * weight for name, weight in terms), model.intercept
            )
        estimates = unscale(scaled.withColumn(target, prediction), scaler, [target])
        return estimates.select(*keys, col(target).alias("estimate"), "extrapolated")


def _fill_non_finite(feature: str) -> Column:
    return (
        when(F.abs(feature) < float("inf"), col(feature)).otherwise(0.0).alias(feature)
    )


def _assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def _select_informative_features(
    train: DataFrame, features: Sequence[str]
) -> list[str]:
    """Return the features to fit on, or an empty list if there are no training rows.

    Near-constant features are dropped because rounding noise would give them extreme coefficients.
    If all are near-constant, the first is kept and the model effectively predicts the mean label.
    """
    ranges = compute_aggregates(
        train, **{name: F.max(name) - F.min(name) for name in features}
    )
    if None in ranges.values():
        return []
    return [name for name in features if ranges[name] > _NOISE_THRESHOLD] or [
        features[0]
    ]


def _compute_error_metrics(
    predictions: DataFrame, group_by: Sequence[str]
) -> list[dict]:
    squared_error = (col("prediction") - col("label")) ** 2
    metrics = predictions.groupBy(*group_by).agg(
        count("*").alias("n_labels"), sqrt(avg(squared_error)).alias("rmse")
    )
    return [row.asDict() for row in sorted(metrics.collect())]
