"""Ingestion of uploaded Parquet files, validating each file's schema before reading any rows."""

from collections import defaultdict
from collections.abc import Callable
from functools import partial
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, zeroifnull
from pyspark.sql.types import NullType, StructType

from rootzone import files
from rootzone.errors import SourceError
from rootzone.operators.cleaning import drop_sentinel_rows, union_feeds
from rootzone.plans.oranges import SENTINEL
from rootzone.sources.batch_log import BatchLog
from rootzone.sources.parquet_checks import uri_to_glob, footers, read_file_schemas
from rootzone.sources.schemas import PROBE_COLUMNS, declared_schema, without_nan
from rootzone.streaming.job import AVAILABLE_NOW, TriggerConfig, run_foreach_batch
from rootzone.workspace import literal_table, run_concurrently

ACCEPTED = "accepted"

# For each declared type, the narrower types that can be widened to it without loss.
_WIDENABLE_TYPES = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "float"),
}
_VERDICT_SCHEMA = "upload string, file string, verdict string, bad_column string"
# Set on the streaming query's own session. Without it, Spark infers untyped columns as integers.
_RESPECT_UNKNOWN_TYPE_CONF = (
    "spark.sql.parquet.reader.respectUnknownTypeAnnotation.enabled"
)


def validate_file_schema(
    file_schema: StructType | None, table_name: str
) -> tuple[str, str | None]:
    """Return a file's validation verdict and the first declared column that fails, if any.

    In order of precedence, the verdict is ``unreadable``, ``missing_column``, ``wrong_type`` or
    ``accepted``. Column order and extra columns are ignored. An all-null column counts as present,
    even if it was written without a type.
    """
    if file_schema is None:
        return "unreadable", None
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in file_schema
    }
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in declared_schema(table_name)
    }
    for name in expected_types:
        if name not in actual_types:
            return "missing_column", name
    for name, expected_type in expected_types.items():
        if actual_types[name] not in (
            expected_type,
            "void",
            *_WIDENABLE_TYPES.get(expected_type, ()),
        ):
            return "wrong_type", name
    return ACCEPTED, None


def complete_readings(readings: DataFrame) -> DataFrame:
    """Return the probe readings that have a valid value at every depth."""
    return drop_sentinel_rows(readings, PROBE_COLUMNS, SENTINEL)


class UploadIngestor:
    """Ingests a table's uploads, storing the filtered rows and per-file verdicts under ``folder``.

    An upload is a file or folder directly inside the upload folder. Files must be added atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table_name: str = "vol_water_content",
        row_filter: Callable[[DataFrame], DataFrame] = complete_readings,
    ):
        self._spark = spark
        self._folder = folder
        self._table = table_name
        self._keep = row_filter
        self._log = BatchLog(spark, f"{folder}/table")
        self._no_rows = literal_table(
            spark, [], f"file string, {declared_schema(table_name).toDDL()}"
        )

    def run(
        self, upload_dir: str, strict: bool = False, pace: TriggerConfig = AVAILABLE_NOW
    ) -> None:
        """Ingest files not processed by earlier runs. If ``strict``, a rejected file fails the run.

        In that case nothing from its batch is written, and the next run retries the batch.
        """
        if not (
            matched_paths := files.glob_paths(
                self._spark, files.without_wildcards(upload_dir)
            )
        ):
            raise SourceError(f"There is no upload folder at {upload_dir}")
        root = files.strip_scheme_and_host(self._spark, *matched_paths)
        files_df = self._spark.readStream.load(
            files.without_wildcards(upload_dir),
            "binaryFile",
            self._spark.read.load([], "binaryFile").schema,
            recursiveFileLookup=True,
            pathGlobFilter="*.parquet",
            maxFilesPerTrigger=pace.files_per_batch,
        )
        run_foreach_batch(
            footers(files_df), partial(self._take_in, root, strict), self._folder, pace
        )

    def rows(self) -> DataFrame:
        """Return the ingested rows from all accepted files, each with its source ``file``."""
        return self._log.read("rows", self._keep(self._no_rows).schema)

    def verdicts(self) -> DataFrame:
        """Return the ``upload``, ``file``, ``verdict`` and ``bad_column`` of every file."""
        return self._log.read("verdicts", _VERDICT_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the :meth:`verdicts` for rejected files."""
        return self.verdicts().filter(col("verdict") != ACCEPTED)

    def summary(self) -> DataFrame:
        """Return each upload's stored row count and verdict. Any file's rejection takes precedence."""
        return (
            self.verdicts()
            .join(self.rows().groupBy("file").count(), "file", "left")
            .groupBy("upload")
            .agg(
                F.max(struct("verdict", "bad_column")).alias("worst"),
                F.sum(zeroifnull("count")).alias("n_stored"),
            )
            .select("upload", "worst.*", "n_stored")
        )

    def _take_in(
        self, root: str, strict: bool, batch_df: DataFrame, batch_id: int
    ) -> None:
        if self._log.has(batch_id):
            return
        batch_df.sparkSession.conf.set(_RESPECT_UNKNOWN_TYPE_CONF, "true")
        verdicts = []
        paths_by_untyped_columns = defaultdict(list)
        for uri, file_schema in read_file_schemas(batch_df):
            verdict, bad_column = validate_file_schema(file_schema, self._table)
            verdicts.append((_parse_upload_name(uri, root), uri, verdict, bad_column))
            if verdict == ACCEPTED:
                untyped_columns = frozenset(
                    f.name.lower() for f in file_schema if f.dataType == NullType()
                )
                paths_by_untyped_columns[untyped_columns].append(uri_to_glob(uri))
            elif strict:
                raise SourceError(
                    f"{unquote(uri)} is refused: {verdict} {bad_column or ''}".strip()
                )
        rows_df = union_feeds(
            self._no_rows,
            *(self._read(*group) for group in paths_by_untyped_columns.items()),
        )
        verdicts_df = literal_table(self._spark, verdicts, _VERDICT_SCHEMA).coalesce(1)
        with self._log.appending(batch_id) as writer:
            run_concurrently(
                self._spark,
                partial(writer.parquet, "rows", self._keep(without_nan(rows_df))),
                partial(writer.parquet, "verdicts", verdicts_df),
            )

    def _read(self, untyped_columns: frozenset[str], paths: list[str]) -> DataFrame:
        read_schema = StructType(
            [f for f in declared_schema(self._table) if f.name not in untyped_columns]
        )
        df = self._spark.read.load(
            paths, "parquet", read_schema, recursiveFileLookup=True
        )
        return df.withColumn("file", col("_metadata.file_path"))


def _parse_upload_name(uri: str, root: str) -> str:
    """Return the first path segment under ``root``, without a ``key=`` prefix or ``.parquet`` suffix."""
    relative_path = unquote(urlsplit(uri).path).removeprefix(root).lstrip("/")
    return relative_path.split("/")[0].rpartition("=")[2].removesuffix(".parquet")
