"""DuckDB equivalents of the corpus queries that can be expressed in plain SQL."""

from importlib import resources


def load_statements() -> dict[str, str]:
    """Return the statement in each of this package's ``.sql`` files, keyed by query name."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in resources.files(__package__).iterdir()
        if file.name.endswith(".sql")
    }
