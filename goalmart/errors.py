"""Exceptions that jobs raise so that the caller can stop downstream steps."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class JobError(Exception):
    """Base exception for job failures."""


class MissingTableError(JobError):
    """A required table does not exist in the lake."""


class QualityGateError(JobError):
    """A blocking data quality check failed."""


# Exceptions that a table read or write can raise. Jobs catch these to continue with the remaining tables.
TABLE_FAILURES = (JobError, PySparkException, Py4JJavaError)


def summarize_error(error: Exception) -> str:
    """Return the first line of the error message, without the JVM stack trace."""
    message = (
        str(error.java_exception) if isinstance(error, Py4JJavaError) else str(error)
    )
    return message.strip().partition("\n")[0]
