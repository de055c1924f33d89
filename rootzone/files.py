"""File utilities for any Spark-supported file system (local, HDFS, object stores)."""

import json
import posixpath
import re
import uuid
from collections.abc import Collection, Sequence
from datetime import UTC, datetime
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from rootzone.errors import StorageError

# File systems that support atomic directory renames.
_ATOMIC_RENAME_SCHEMES = ("file", "hdfs", "viewfs")


def _hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_class(spark, "Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve(base: str, path: str) -> str:
    """Resolve ``path`` against ``base``, leaving absolute paths and URIs unchanged."""
    return path if urlsplit(path).scheme else posixpath.join(base, path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> dict[str, bool]:
    """Expand a path or glob pattern into a ``{full_path: is_directory}`` mapping."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return {status.getPath().toString(): status.isDirectory() for status in statuses}


def without_wildcards(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def strip_scheme_and_host(spark: SparkSession, path: str) -> str:
    """Return ``path`` without its URI scheme and host."""
    return _get_fs_and_path(spark, path)[1].toUri().getPath()


def get_modification_time(spark: SparkSession, path: str) -> datetime:
    """Return the last modification time of ``path`` in UTC."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return datetime.fromtimestamp(
        fs.getFileStatus(hadoop_path).getModificationTime() / 1000, UTC
    )


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and mtime of all files at or under ``paths`` without reading them."""
    existing_paths = [path for path in paths if glob_paths(spark, path)]
    files_df = spark.read.load(existing_paths, "binaryFile", recursiveFileLookup=True)
    file_hash = xxhash64("path", "length", "modificationTime").cast("decimal(38)")
    return str(files_df.agg(F.sum(file_hash)).first()[0])


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    (fs, src_path), (_, dst_path) = _get_fs_and_path(spark, source), _get_fs_and_path(
        spark, target
    )
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise StorageError(f"Cannot move {source} to {target}")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a query or a manifest."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def parquet_schema(spark: SparkSession, path: str) -> pa.Schema | None:
    """Read the schema from a Parquet file's footer without running a Spark job.

    Return None if the file has no plaintext Parquet footer.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    size = fs.getFileStatus(hadoop_path).getLen()
    stream = fs.open(hadoop_path)

    def read_tail(n_bytes: int) -> bytes:
        stream.seek(max(size - n_bytes, 0))
        return bytes(stream.readAllBytes())

    try:
        if not (trailer := read_tail(8)).endswith(b"PAR1"):
            return None
        footer = read_tail(int.from_bytes(trailer[:4], "little") + len(trailer))
        return pq.read_schema(pa.BufferReader(footer))
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a small JSON file, returning an empty dict if it does not exist."""
    return json.loads(read_text(spark, path)) if exists(spark, path) else {}


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write a small JSON file with :func:`write_text`."""
    write_text(spark, path, json.dumps(content, indent=2))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically, so readers never see partial content."""
    fs, target = _get_fs_and_path(spark, path)
    data = text.encode()
    if not fs.getConf().get(f"fs.AbstractFileSystem.{fs.getUri().getScheme()}.impl"):
        # File systems without atomic rename are object stores, where the upload itself is atomic.
        _write_bytes(fs, target, data)
        return
    temp_path = target.suffix(f".{uuid.uuid4().hex}.draft")
    _write_bytes(fs, temp_path, data)
    rename_enum = _hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = _hadoop_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    context.rename(temp_path, target, options)


def try_create_exclusive(spark: SparkSession, path: str, text: str) -> bool:
    """Try to create a small file in a new, dedicated folder. Only one concurrent writer succeeds.

    Each writer must pass a unique ``text``, which is read back to determine success.
    """
    fs, target = _get_fs_and_path(spark, path)
    if fs.exists(target):
        return False
    if fs.getUri().getScheme() in _ATOMIC_RENAME_SCHEMES:
        # Unlike a file, a renamed folder never replaces the target; at worst it is nested under it.
        folder, name = posixpath.split(path)
        temp_dir = ManagedFolder(spark, posixpath.dirname(folder), "_draft")
        _write_bytes(
            fs, _get_fs_and_path(spark, f"{temp_dir.path}/{name}")[1], text.encode()
        )
        if not fs.rename(_get_fs_and_path(spark, temp_dir.path)[1], target.getParent()):
            temp_dir.remove()
    else:
        try:
            _write_bytes(fs, target, text.encode(), overwrite=False)
        except Py4JJavaError:
            if not fs.exists(target):
                raise
    return read_text(spark, path) == text


def _write_bytes(fs, hadoop_path, data: bytes, overwrite: bool = True) -> None:
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(data)
    finally:
        stream.close()


class ManagedFolder:
    """A new folder under ``parent``, with a unique name that starts with ``prefix``.

    The library never overwrites tables, and managed folders are the only paths it deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = posixpath.join(parent, self.name)
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._location)


def list_unused_folders(
    spark: SparkSession, parent: str, prefix: str, in_use: Collection[str | None]
) -> list[str]:
    """List :class:`ManagedFolder` paths, from any run, whose names are not in ``in_use``."""
    names = (
        name for name in list_names(spark, parent) if name.startswith(f"{prefix}-")
    )
    return [f"{parent}/{name}" for name in names if name not in in_use]
