"""Read SQLite files in parallel, inferring column types from the stored values."""

from pyspark import cloudpickle

from rootzone.sources.sqlite import shares
from rootzone.sources.sqlite.database import SqliteDatabase

__all__ = ["SqliteDatabase"]

# Pickle the task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(shares)
