"""Exception types raised by rootzone."""


class RootzoneError(Exception):
    """Base class for all errors explicitly raised by this library."""


class RecipeError(RootzoneError, ValueError):
    """A recipe or parameter is mistyped, incomplete or contradictory."""


class SourceError(RootzoneError):
    """An input table, file or database is missing or cannot be read."""


class StorageError(RootzoneError):
    """Stored output is missing or partially written, or its folder is not safe to write to."""


class DataQualityError(RootzoneError):
    """The data violates a quality rule that the job is configured to enforce."""
