"""A directory of tables that are committed atomically and read as a consistent snapshot."""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rootzone import files
from rootzone.errors import StorageError
from rootzone.files import ManagedFolder

log = logging.getLogger(__name__)

MANIFEST = "_manifest.json"
_BUILD, _NUMBER = "build", "number"

# Builds written by this application, keyed by path. Only these are deleted when replaced.
_own_builds: dict[str, ManagedFolder] = {}


class TableWriter:
    """Writes the tables of one build into ``folder``. Its ``notes`` are saved in the manifest."""

    def __init__(self, folder: str):
        self.folder = folder
        self.notes: dict[str, Any] = {}
        self.tables: dict[str, dict[str, Any]] = {}

    def parquet(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Write a table as Parquet."""
        self._write(name, df, "parquet", partition_by)

    def json(self, name: str, df: DataFrame) -> None:
        """Write a table as JSON Lines."""
        self._write(name, df, "json", None)

    def _write(
        self, name: str, df: DataFrame, file_format: str, partition_by: str | None
    ) -> None:
        df.write.save(
            f"{self.folder}/{name}", format=file_format, partitionBy=partition_by
        )
        self.tables[name] = {"format": file_format, "schema": df.schema.jsonValue()}


class OutputFolder:
    """A set of tables that are replaced atomically.

    Each build is written to its own directory and becomes current when the manifest points to it.
    An interrupted job therefore leaves the previous build current, and readers never see a partial
    build. Once this object has read a build, it stays pinned to that build.

    Builds are versioned with optimistic concurrency control. A build commits by claiming its base
    version plus one under ``_commits``, so if two builds overlap, the later commit fails.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._seen: dict[str, Any] = {}

    @contextmanager
    def replacing(self) -> Iterator[TableWriter]:
        """Yield a writer for a new build, which replaces the current one on success."""
        base_manifest = self._rolled_forward(
            files.read_json(self.spark, f"{self.path}/{MANIFEST}")
        )
        build = ManagedFolder(self.spark, self.path, _BUILD)
        writer = TableWriter(build.path)
        try:
            yield writer
        except Exception:
            build.remove()
            raise
        previous_path = f"{self.path}/{base_manifest.get(_BUILD)}"
        version = base_manifest.get(_NUMBER, 0) + 1
        manifest = {_BUILD: build.name, _NUMBER: version}
        manifest |= {"notes": writer.notes, "tables": writer.tables}
        if not files.try_create_exclusive(
            self.spark, self._commit_after(base_manifest), json.dumps(manifest)
        ):
            build.remove()
            raise StorageError(
                f"Another run has replaced {self.path} since this one began"
            )
        files.write_json(self.spark, f"{self.path}/{MANIFEST}", manifest)
        self._seen, _own_builds[build.path] = manifest, build
        if previous_path in _own_builds:
            _own_builds.pop(previous_path).remove()
        if obsolete := self.obsolete_folders():
            log.warning(
                "No reader uses these folders of earlier runs any more: %s", obsolete
            )

    def is_complete(self) -> bool:
        """Return whether any build has completed."""
        return bool(self._seen or self._latest())

    def build_id(self) -> str:
        """Return the build's unique directory name."""
        return self._manifest()[_BUILD]

    def location(self) -> str:
        """Return the directory containing the build's tables, for external readers."""
        return f"{self.path}/{self.build_id()}"

    def notes(self) -> dict[str, Any]:
        """Return the build metadata recorded in the manifest."""
        return self._manifest()["notes"]

    def read(self, name: str) -> DataFrame:
        """Read a table from the build, using the schema it was written with."""
        table = self._manifest()["tables"].get(name)
        if table is None:
            raise StorageError(f"{self.path} holds no table {name}")
        schema = StructType.fromJson(table["schema"])
        df = self.spark.read.load(
            f"{self.location()}/{name}", table["format"], schema, mode="FAILFAST"
        )
        return df.select([f"`{column}`" for column in schema.names])

    def obsolete_folders(self) -> list[str]:
        """List directories left by earlier runs, for a retention job to delete between builds."""
        return files.list_unused_folders(
            self.spark, self.path, _BUILD, [self._latest().get(_BUILD)]
        )

    def _latest(self) -> dict[str, Any]:
        manifest = files.read_json(self.spark, f"{self.path}/{MANIFEST}")
        return manifest and self._rolled_forward(manifest)

    def _rolled_forward(self, manifest: dict[str, Any]) -> dict[str, Any]:
        """Advance to the latest commit, in case a run committed but never updated the manifest."""
        while next_manifest := files.read_json(
            self.spark, self._commit_after(manifest)
        ):
            manifest = next_manifest
        return manifest

    def _commit_after(self, manifest: dict[str, Any]) -> str:
        return f"{self.path}/_commits/{manifest.get(_NUMBER, 0) + 1}/manifest.json"

    def _manifest(self) -> dict[str, Any]:
        self._seen = self._seen or self._latest()
        if not self._seen:
            raise StorageError(f"{self.path} is missing or was not written to its end")
        return self._seen
