"""Export a stored dataset to fixed paths for training code without Spark or this library."""

import logging
import posixpath
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json

from rootzone import files
from rootzone.columns import SERIES, SPLIT, SPLITS, TIME_INDEX
from rootzone.errors import StorageError
from rootzone.files import ManagedFolder
from rootzone.sources.datasets import StoredDataset
from rootzone.workspace import run_concurrently

log = logging.getLogger(__name__)

SCALER, CODES = "scaler", "codes"


def export_paths(name: str) -> dict[str, str]:
    """Return the path of each artifact of dataset ``name``, relative to the target directory."""
    return {split: f"processed/{name}/{split}.parquet" for split in SPLITS} | {
        SCALER: f"interim/{name}/scaling_params.json",
        CODES: f"interim/{name}/dummy_map.json",
    }


def export_dataset(
    dataset: StoredDataset, name: str, target: str
) -> dict[str, DataFrame]:
    """Publish the current build to its :func:`export_paths` and read each artifact back.

    Each split is a flat directory of Parquet files whose names sort in series and time order. The
    scaler is a single file and the codes are a flat directory, both in JSON Lines format.

    All artifacts are staged before any is published. ``interim/<name>/_export.json`` records the
    build ID once all five are in place. A previous export is archived under ``_replaced``.
    """
    spark = dataset.spark
    df = dataset.rows()
    paths = export_paths(name)
    marker_path = f"{target}/interim/{name}/_export.json"
    existing = [
        artifact
        for artifact, path in paths.items()
        if files.exists(spark, f"{target}/{path}")
    ]
    if existing and not files.exists(spark, marker_path):
        raise StorageError(
            f"{target}/{paths[existing[0]]} exists, but no export wrote it"
        )

    def write_split(split: str) -> None:
        sorted_df = df.filter(col(SPLIT) == split).orderBy(SERIES, TIME_INDEX)
        sorted_df.write.parquet(f"{staging.path}/{split}")

    scaler_df = dataset.scaler()
    codes_df = dataset.dictionary()
    staging = ManagedFolder(spark, target, "_draft")
    try:
        write_codes = partial(
            codes_df.write.json, f"{staging.path}/{CODES}", ignoreNullFields=False
        )
        run_concurrently(
            spark, write_codes, *(partial(write_split, split) for split in SPLITS)
        )
        lines = scaler_df.select(
            to_json(struct("*"), {"ignoreNullFields": "false"})
        ).collect()
        files.write_text(
            spark, f"{staging.path}/{SCALER}", "".join(f"{line}\n" for (line,) in lines)
        )

        files.write_json(spark, marker_path, {"build": None})
        if existing:
            archive = ManagedFolder(spark, f"{target}/_replaced", name)
            for artifact in existing:
                files.move(
                    spark,
                    f"{target}/{paths[artifact]}",
                    f"{archive.path}/{paths[artifact]}",
                )
            log.warning("The older export of %s is kept at %s", name, archive.path)
        for artifact, path in paths.items():
            files.move(spark, f"{staging.path}/{artifact}", f"{target}/{path}")
        files.write_json(spark, marker_path, {"build": dataset.build_id()})
    finally:
        staging.remove()

    def read_artifact(artifact: str) -> DataFrame:
        path = posixpath.join(target, paths[artifact])
        if artifact in SPLITS:
            return spark.read.parquet(path)
        return spark.read.json(
            path,
            (scaler_df if artifact == SCALER else codes_df).schema,
            mode="FAILFAST",
        )

    return {artifact: read_artifact(artifact) for artifact in paths}
