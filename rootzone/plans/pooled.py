"""Combine the pear and orange datasets so that one model can be trained on both crops."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rootzone.columns import SERIES, SPLIT, TIME_INDEX
from rootzone.errors import SourceError
from rootzone.operators import pooling
from rootzone.operators.cleaning import missing_flag, union_feeds
from rootzone.operators.encoding import decode
from rootzone.operators.scaling import unscale
from rootzone.sources.datasets import RUN_COLUMN, Dataset, StoredDataset

CROP = "croptype"
PEAR, ORANGE = 0, 1

# Maps each orange column to its pear equivalent. Depths are matched by rank, not by centimetres.
RENAMES = {
    "vmc_10": "avg_moist_30",
    "vmc_30": "avg_moist_60",
    "treatment": "irrigation_treatment",
    "eto_mm": "eto",
    "precip_mm": "precip_daily",
    "irr_mm": "irrigation_amount",
    "avg_swp": "swp_mpa",
}
MOISTURE_COLUMNS = ("avg_moist_30", "avg_moist_60")
SHARED_COLUMNS = tuple(
    dict.fromkeys(
        [*MOISTURE_COLUMNS, *map(missing_flag, MOISTURE_COLUMNS), *RENAMES.values()]
    )
)
_KEYS = (SPLIT, SERIES, TIME_INDEX)
_ENCODED_COLUMNS = (SERIES, "irrigation_treatment")
MEASURES = tuple(name for name in RENAMES.values() if name not in _ENCODED_COLUMNS)


def validate_pear_dataset(pears: StoredDataset) -> None:
    """Raise unless ``pears`` is a complete stored dataset with the schema required for pooling."""
    dtypes = dict(pears.rows().dtypes)
    if missing_columns := sorted(set(SHARED_COLUMNS) - set(dtypes)):
        raise SourceError(
            f"{pears.path} cannot be pooled without the columns {missing_columns}"
        )
    if any(dtypes[name] != "bigint" for name in _ENCODED_COLUMNS):
        raise SourceError(
            f"{pears.path} needs encoded series and treatments to be pooled"
        )


def select_shared_columns(pears: StoredDataset) -> DataFrame:
    """Select the key and shared columns from a stored pear dataset."""
    return pears.rows().select(*_KEYS, *SHARED_COLUMNS)


def pool_state(orange_df: DataFrame, pear_df: DataFrame) -> DataFrame:
    """Union both crops' scalers or dictionaries under the pooled names, without merging entries."""
    pooled_df = pooling.union_with_tag(
        CROP, {PEAR: pear_df, ORANGE: pooling.rename_state_columns(orange_df, RENAMES)}
    )
    return pooled_df.select(CROP, *pear_df.columns)


def pool(oranges: Dataset, pears: StoredDataset) -> Dataset:
    """Union both datasets, preserving each row's split and scaling.

    Treatment codes come from two dictionaries, so interpret them together with ``croptype``. Pear
    series codes are offset in both the rows and the dictionary to avoid colliding with orange ones.
    The offset preserves the pear rows' stored order, so they are appended without a shuffle.
    """
    offset = pooling.compute_code_offset(oranges.dictionary)
    pear_df = pears.rows_in_runs().select(*_KEYS, *SHARED_COLUMNS, RUN_COLUMN)
    dfs_by_crop = {
        ORANGE: pooling.harmonize_columns(oranges.rows, RENAMES, MOISTURE_COLUMNS),
        PEAR: pear_df.withColumn(SERIES, col(SERIES) + offset),
    }
    pooled_df = pooling.union_with_tag(CROP, dfs_by_crop)
    pooled_df = pooled_df.select(
        *dict.fromkeys([*_KEYS, CROP, *SHARED_COLUMNS, *pooled_df.columns])
    )
    return replace(
        oranges,
        rows=pooled_df.filter(col(CROP) == ORANGE).drop(RUN_COLUMN),
        appended=pooled_df.filter(col(CROP) == PEAR),
        scaler=pool_state(oranges.scaler, pears.scaler()),
        dictionary=pool_state(
            oranges.dictionary, pooling.offset_dictionary(pears.dictionary(), offset)
        ),
    )


def decode_and_unscale(
    rows: DataFrame, dataset: StoredDataset, scaled_columns: Sequence[str]
) -> DataFrame:
    """Decode the codes in pooled rows and restore ``scaled_columns`` to their original units."""

    def restore_crop(crop: int) -> DataFrame:
        is_crop = col(CROP) == crop
        decoded_df = decode(
            rows.filter(is_crop), dataset.dictionary().filter(is_crop), _ENCODED_COLUMNS
        )
        return unscale(decoded_df, dataset.scaler().filter(is_crop), scaled_columns)

    return union_feeds(restore_crop(PEAR), restore_crop(ORANGE))
