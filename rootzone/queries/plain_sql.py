"""Plain SQL equivalents of the queries, in DuckDB's dialect.

Each ``.sql`` file contains one SELECT, which may reference source tables and other files by name.
"""

import re
from collections.abc import Iterator, Mapping
from importlib import resources
from importlib.resources.abc import Traversable

_PACKAGES = ("rootzone.queries", "rootzone.streaming")


def build_statements(extra_selects: Mapping[str, str] | None = None) -> dict[str, str]:
    """Map each SQL file's name to a complete statement that depends only on the source tables.

    ``extra_selects`` are treated as additional files and override any files with the same name.
    """
    selects = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in _iter_sql_files(resources.files(package))
    } | dict(extra_selects or {})

    def resolve_dependencies(name: str) -> list[str]:
        tokens = set(re.findall(r"\w+", re.sub(r"--.*", "", selects[name]))) - {name}
        deps = [
            dep
            for token in sorted(tokens & selects.keys())
            for dep in resolve_dependencies(token)
        ]
        return list(dict.fromkeys([*deps, name]))

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{selects[cte]})" for cte in resolve_dependencies(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in selects}


def _iter_sql_files(folder: Traversable) -> Iterator[Traversable]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_sql_files(entry)
        elif entry.name.endswith(".sql"):
            yield entry
