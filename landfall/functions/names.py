"""Helpers for file names, file formats, archive member filters and object keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Publisher identifier used in the ledger and in object keys.
SOURCE = "portal"
KEY_PREFIX = f"bronze/{SOURCE}/"

# Regexes searched in an archive member's full name. They behave the same in Java and Python, so
# column filters and the archive reader can share one definition.
ANY_MEMBER = r"^"
NO_MEMBER = r"(?!)"
DATA_MEMBER = r"(?is)(?:^|\.)(?:csv|txt)(?!.)"
PROTOTYPE_MEMBER = r"(?s)\.csv.*+(?<!/)"

# File system limit per path segment, and a lower limit for folders to leave room for a prefix.
_MAX_SEGMENT_BYTES = 255
_MAX_FOLDER_BYTES = 240


def basename(path: Column | str) -> Column:
    """Return the text after the last ``/``. Backslashes and query strings are not special."""
    return F.substring_index(path, "/", -1)


def extension(member: Column | str) -> Column:
    """Return the text after the last dot, or the whole name if it has no dot, in lowercase."""
    return F.substring_index(F.lower(member), ".", -1)


def host(url: Column | str) -> Column:
    """Extract the host and port between the first ``://`` and the next ``/``; empty if absent."""
    return F.regexp_extract(url, "://([^/]*)", 1)


def file_format(url: Column | str) -> Column:
    """Classify a URL as ``csv``, ``zip`` or ``unsupported`` by substring, checking CSV first."""
    return (
        F.when(F.contains(url, F.lit(".csv")), "csv")
        .when(F.contains(url, F.lit(".zip")), "zip")
        .otherwise("unsupported")
    )


def object_key(datasource: Column | str, filename: Column | str) -> Column:
    """Build a file's object key in the store; null if either argument is null."""
    return F.concat(F.lit(KEY_PREFIX), datasource, F.lit("/"), filename)


def is_well_formed_key(key: Column | str) -> Column:
    """Check whether a key is exactly ``<prefix><datasource>/<filename>`` with no empty segment."""
    return F.regexp_like(key, F.lit(rf"^{KEY_PREFIX}[^/]+/[^/]+\z"))


def extract_datasource(key: Column | str) -> Column:
    """Extract the datasource from a well-formed key."""
    return F.substring_index(F.substring_index(key, "/", -2), "/", 1)


def is_usable_path(key: Column) -> Column:
    """Check whether a key is well formed and its datasource and filename are valid in a path."""
    parts = F.array(extract_datasource(key), basename(key))
    within_limit = F.forall(
        parts, lambda part: F.octet_length(part) <= _MAX_SEGMENT_BYTES
    )
    return is_well_formed_key(key) & within_limit & ~key.rlike(r"\x00|/\.\.?(?:/|\z)")


def safe_folder_name(datasource: Column) -> Column:
    """Return a portable folder name for a datasource. Short lowercase ASCII names are unchanged.

    Some file systems ignore case or encoding differences, so other names are replaced with a hash
    followed by a sanitized suffix of the name.
    """
    suffix = F.right(F.regexp_replace(datasource, "[^A-Za-z0-9._]+", "-"), F.lit(64))
    hashed_name = F.concat_ws("-", F.substring(F.sha2(datasource, 256), 1, 32), suffix)
    is_safe = datasource.rlike(rf"^[a-z0-9][a-z0-9_-]{{0,{_MAX_FOLDER_BYTES - 1}}}\z")
    return F.when(is_safe, datasource).otherwise(hashed_name)
