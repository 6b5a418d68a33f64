"""Exception types that callers can catch individually."""


class WattsieveError(Exception):
    """Base class for all wattsieve exceptions."""


class NoSharedFolderError(WattsieveError):
    """No shared directory accessible to all executors is configured."""


class UnsafeOutputError(WattsieveError):
    """The write would overwrite the input or a path that is not a table."""


class MissingStageError(WattsieveError):
    """A stage's table or model is missing or incomplete."""


class MissingColumnsError(WattsieveError):
    """A table is missing columns required by the next step."""


class DuplicateMeterError(WattsieveError):
    """A table that must have one row per meter contains duplicate meters."""


class DatasetRejectedError(WattsieveError):
    """A dataset failed validation."""


class SchemaViolationError(WattsieveError):
    """A dataset violates the strict reading schema."""
