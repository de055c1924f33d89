"""A data source defined by a user-supplied SQL query."""

import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from rootzone import files
from rootzone.errors import RecipeError, SourceError
from rootzone.options import Options
from rootzone.sources.catalog import Catalog

_TRAILING_SEMICOLON = re.compile(r";(?:\s|--[^\n']*+)*\Z")


@dataclass(frozen=True)
class SqlQuery(Options):
    """A single Spark SQL query, from a ``file`` or inline ``text``. The file takes precedence.

    NaN is replaced with null in the input tables. This prevents predicate pushdown on measure
    columns to files or a server, so a query that handles NaN itself should set ``keep_nan``.
    SQLite has no NaN, so it always gets predicate pushdown and column pruning.
    """

    file: str | None = None
    text: str | None = None
    keep_nan: bool = False

    def check(self) -> None:
        """Raise if neither ``file`` nor ``text`` is set."""
        if not self.file and not self.text:
            raise RecipeError("A query needs a file or a text")

    def run(self, catalog: Catalog) -> DataFrame:
        """Run the query with the catalog's tables available by name.

        The tables are bound as CTEs for this statement only, so session views are unaffected.
        """
        return catalog.query(self._plan)

    def _plan(self, catalog: Catalog) -> DataFrame:
        statement = _TRAILING_SEMICOLON.sub("", self.statement(catalog))
        table_names = self.tables(catalog)
        source_dfs = {
            f"source_{name}": catalog.as_stored(name, self.keep_nan)
            for name in table_names
        }
        ctes = ", ".join(
            f"`{name}` AS (SELECT * FROM {{source_{name}}})" for name in table_names
        )
        if table_names:
            escaped_sql = statement.replace("{", "{{").replace("}", "}}")
            statement = f"WITH {ctes} SELECT * FROM ({escaped_sql}\n)"
        try:
            return catalog.spark.sql(statement, **source_dfs)
        except AnalysisException as error:
            raise RecipeError(f"The query cannot run: {error.getMessage()}") from error

    def tables(self, catalog: Catalog) -> list[str]:
        """Return the catalog table names that appear in the query text."""
        tokens = set(re.findall(r"\w+", self.statement(catalog).lower()))
        return [name for name in catalog.names if name.lower() in tokens]

    def statement(self, catalog: Catalog) -> str:
        """Return the query text. If ``file`` is set, it is re-read on every call."""
        if not self.file:
            return self.text
        if not files.exists(catalog.spark, self.file):
            raise SourceError(f"There is no SQL file at {self.file}")
        return files.read_text(catalog.spark, self.file)
