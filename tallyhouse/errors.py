"""Custom exceptions raised by the library."""

from pyspark.errors import PySparkException

from tallyhouse.vocabulary import PRICE_RULE_VIOLATION_CODE


class TallyhouseError(Exception):
    """Base class; ``code`` identifies the failure in logs and reports."""

    code: int | str = "TALLYHOUSE_ERROR"


class SchemaMismatchError(TallyhouseError):
    """A declared column is missing from a table or has the wrong data type."""

    code = "SCHEMA_MISMATCH"


class TableNotFoundError(TallyhouseError):
    """The requested table does not exist in the state store."""

    code = "MISSING_TABLE"


class PublishConflictError(TallyhouseError):
    """The table already exists, or a concurrent writer committed first."""

    code = "PUBLISH_CONFLICT"


class MissingSharedStorageError(TallyhouseError):
    """A cluster session is not configured with a directory that all executors can access."""

    code = "NO_SHARED_FOLDER"


class DuplicateKeyError(TallyhouseError):
    """A merge source contains duplicate keys."""

    code = "DUPLICATE_KEY"


class ConstraintViolationError(TallyhouseError):
    """Rows violate a constraint that the job is configured to enforce."""

    code = "CONSTRAINT_VIOLATION"


class LoadRejectedError(TallyhouseError):
    """A warehouse load was rejected at the approval step."""

    code = "LOAD_STOPPED"


class PriceRuleViolationError(TallyhouseError):
    """A sale price would not exceed its purchase price, or would overflow its column type."""

    code = PRICE_RULE_VIOLATION_CODE


def error_code(error: BaseException) -> int | str:
    """Return the most specific code available for an error, falling back to its class name."""
    if isinstance(error, TallyhouseError):
        return error.code
    if isinstance(error, PySparkException) and error.getCondition():
        return error.getCondition()
    return type(error).__name__
