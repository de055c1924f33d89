"""Tests for exporting a stored dataset so it can be read without Spark or this library."""

import json
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from rootzone import files
from rootzone.cli import main
from rootzone.columns import SERIES, SPLITS, TIME_INDEX
from rootzone.errors import StorageError
from rootzone.plans.datasets import DatasetBuilder
from rootzone.plans.recipes import load_recipe
from rootzone.sources.catalog import Catalog
from rootzone.sources.datasets import StoredDataset
from rootzone.sources.exports import export_dataset
from tests.compare import assert_same_rows

pytestmark = pytest.mark.whole_job


@pytest.fixture(scope="module")
def builds(strained, awkward_dir, tmp_path_factory):
    """Build the depth profile dataset, then a second version with all rows in the train split."""
    builder = DatasetBuilder(Catalog.from_parquet(strained, awkward_dir))
    base_recipe = replace(load_recipe("depth_profile_dataset"), name="pears")
    recipes = [base_recipe, replace(base_recipe, train_cutoff="2020")]
    return [
        builder.build(recipe, str(tmp_path_factory.mktemp("built")))
        for recipe in recipes
    ]


def assert_published(export_dir, dataset: StoredDataset) -> None:
    for split in SPLITS:
        exported = pq.read_table(
            export_dir / "processed" / "pears" / f"{split}.parquet"
        )
        assert_same_rows(exported, dataset.rows().filter(f"split = '{split}'"))
        assert exported == exported.sort_by(
            [(SERIES, "ascending"), (TIME_INDEX, "ascending")]
        )
    metadata_dir = export_dir / "interim" / "pears"
    scaling_params = map(
        json.loads, (metadata_dir / "scaling_params.json").read_text().splitlines()
    )
    assert list(scaling_params) == [row.asDict() for row in dataset.scaler().collect()]
    dictionary_json = "".join(
        part.read_text() for part in metadata_dir.glob("dummy_map.json/*.json")
    )
    assert len(dictionary_json.splitlines()) == dataset.dictionary().count()
    assert json.loads((metadata_dir / "_export.json").read_text()) == {
        "build": dataset.build_id()
    }


def test_cli_export_is_readable_with_pyarrow(builds, tmp_path, capsys):
    assert main(["export", builds[0].path, f"--output={tmp_path}"]) == 0
    assert f"val\t{tmp_path}/processed/pears/val.parquet\n" in capsys.readouterr().out
    assert_published(tmp_path, builds[0])


def test_export_replaces_previous_build_even_after_interruption(
    builds, tmp_path, monkeypatch
):
    old_build, new_build = builds
    export_dataset(old_build, "pears", str(tmp_path))
    assert_published(tmp_path, old_build)
    original_move = files.move

    def fail_on_val_split(spark, source, target):
        if target == f"{tmp_path}/processed/pears/val.parquet":
            raise InterruptedError
        original_move(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", fail_on_val_split)
        export_dataset(new_build, "pears", str(tmp_path))
    assert json.loads((tmp_path / "interim/pears/_export.json").read_text()) == {
        "build": None
    }
    export_dataset(new_build, "pears", str(tmp_path))
    assert_published(tmp_path, new_build)
    (backup_path,) = tmp_path.glob("_replaced/*/processed/pears/val.parquet")
    assert pq.read_table(backup_path).num_rows == old_build.counts()["val_rows"] > 0


def test_export_rejects_incomplete_dataset_and_unmanaged_files(spark, builds, tmp_path):
    with pytest.raises(StorageError, match="missing or was not written"):
        export_dataset(StoredDataset(spark, f"{tmp_path}/none"), "pears", str(tmp_path))
    unmanaged_file = tmp_path / "processed" / "pears" / "test.parquet"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("someone's work")
    with pytest.raises(StorageError, match="no export wrote it"):
        export_dataset(builds[0], "pears", str(tmp_path))
    assert unmanaged_file.read_text() == "someone's work"
