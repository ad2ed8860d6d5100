"""HTTP status checks and file type detection for response bodies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The initial attempt plus two retries.
MAX_ATTEMPTS = 3

# Magic bytes for non-empty ZIP, empty ZIP and PDF files.
_ZIP_SIGNATURE = b"PK\x03\x04"
_EMPTY_ZIP_SIGNATURE = b"PK\x05\x06"
_PDF_SIGNATURE = b"%PDF-"
_HTML_START = r"(?i)^[ \t\r\n]*+(?:<!doctype html|<html)"


def is_status_ok() -> Column:
    """Check whether ``status`` is 200. The predicate is null-safe and supports pushdown."""
    return F.col("status").eqNullSafe(200)


def is_successful_download() -> Column:
    """Check whether a download has status 200 and a non-null body, which may be empty."""
    return is_status_ok() & F.col("content").isNotNull()


def detect_file_type(content: Column) -> Column:
    """Detect ``empty``, ``zip``, ``pdf`` or ``html`` from the leading bytes; default to ``csv``."""
    return (
        F.when(F.octet_length(content) == 0, "empty")
        .when(F.startswith(content, F.lit(_ZIP_SIGNATURE)), "zip")
        .when(F.startswith(content, F.lit(_EMPTY_ZIP_SIGNATURE)), "zip")
        .when(F.startswith(content, F.lit(_PDF_SIGNATURE)), "pdf")
        .when(content.cast("string").rlike(_HTML_START), "html")
        .otherwise("csv")
    )


def byte_length(content: Column | str) -> Column:
    """Return the size in bytes as a long."""
    return F.octet_length(content).cast("long")


def fingerprint(content: Column | str) -> Column:
    """Build an ``(n_bytes, sha256)`` struct to avoid shuffling the full content."""
    return F.struct(
        byte_length(content).alias("n_bytes"), F.sha2(content, 256).alias("sha256")
    )
