"""Exceptions for user-correctable errors, as opposed to internal Spark or library failures."""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class FloorwiseError(Exception):
    """Base class for all errors this library raises intentionally."""


class SourceError(FloorwiseError):
    """Raised when a table or sheet is missing, unreadable or lacks required columns."""


class UsageError(FloorwiseError):
    """Raised when a job receives an invalid argument or setting."""


class DuplicateCellsError(FloorwiseError):
    """Raised in strict mode when a parameter is stored more than once for the same element."""


class IncompleteCopyError(FloorwiseError):
    """Raised when a copied table's row count does not match its source."""


class ReconciliationError(FloorwiseError):
    """Raised when the components of a reconciliation do not add up to the total."""


class NoPublishedOutputError(FloorwiseError):
    """Raised when an output folder contains no published output."""


@contextmanager
def reading(table: str, location: str) -> Iterator[None]:
    """Re-raise Spark read failures as a `SourceError` that names the table and its location."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        reason = str(getattr(error, "java_exception", error)).splitlines()[0]
        raise SourceError(f"cannot read {table} from {location}: {reason}") from error
