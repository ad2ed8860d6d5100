"""Versioned Parquet tables with atomic writes.

Spark writes each change to a new folder; a small commit file then lists the folders that make up
the new version. Readers use the latest commit file, so they never see a partial write, and nothing
is ever overwritten or deleted. Only one job may write to a table at a time.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import lru_cache
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.runtime.folders import HadoopFolder
from landfall.sources.tables import empty_dataframe

# Validates written rows before they are committed, and raises to abort the commit.
Audit = Callable[[DataFrame], None]


class ProgressMarker(NamedTuple):
    """A writer's progress, committed with the data so that a replayed step can be skipped.

    ``origin`` identifies the source of the step numbers, for writers whose numbering can restart.
    """

    writer: str
    step: int
    origin: str = ""


class CheckpointMismatchError(RuntimeError):
    """Raised when a writer's checkpoint differs from the one the table was written with."""


@dataclass(frozen=True)
class Commit:
    """One version of a table. Version 0 represents a table that does not exist yet."""

    version: int = 0
    folders: Sequence[str] = ()
    marks: Mapping[str, int] = field(default_factory=dict)
    origins: Mapping[str, str] = field(default_factory=dict)

    def covers(self, mark: ProgressMarker | None) -> bool:
        """Return whether ``mark`` is already committed. Raises if its origin does not match."""
        if mark is None or mark.writer not in self.marks:
            return False
        if self.origins.get(mark.writer, mark.origin) != mark.origin:
            raise CheckpointMismatchError(
                f"this table was written by {mark.writer} {self.origins[mark.writer]}, not by "
                f"{mark.origin}; restore its progress folder or write to a new place"
            )
        return self.marks[mark.writer] >= mark.step


class VersionedTable:
    """A Parquet table in which every version remains readable."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None,
        partition_by: Sequence[str] = (),
        write_options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition_by = list(partition_by)
        self._write_options = dict(write_options or {})
        self._commits = HadoopFolder(spark, f"{path}/_commits")
        # Data folders are immutable, so cache the last read to avoid listing their files again.
        self._read = lru_cache(maxsize=1)(self._list_and_read)

    def commit(self, version: int | None = None) -> Commit:
        """Return the commit for the given version, defaulting to the latest."""
        filename = (
            self._commits.last_match("*.json")
            if version is None
            else _commit_filename(version)
        )
        return (
            Commit(**json.loads(self._commits.read_text(filename)))
            if filename
            else Commit()
        )

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the rows at a commit, defaulting to the latest. A missing table reads as empty."""
        return self._read(*(commit or self.commit()).folders)

    def read_appended(self, after: int) -> DataFrame:
        """Read only the rows appended after the given version, without scanning older folders."""
        commit = self.commit()
        n_older_folders = len(commit.folders) - (commit.version - after)
        if n_older_folders < min(after, 1):
            raise ValueError(f"{self.path} has been rewritten since version {after}")
        return self._read(*commit.folders[n_older_folders:])

    def append(self, df: DataFrame, mark: ProgressMarker | None = None) -> Commit:
        """Append rows, creating the table if needed. No-op if ``mark`` is already committed."""
        base = self.commit()
        if base.covers(mark):
            return base
        return self._publish(base, [*base.folders, self._write(df, base)], mark)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        mark: ProgressMarker | None = None,
        audit: Audit | None = None,
    ) -> Commit:
        """Replace the rows with the result of ``transform``. No-op if ``mark`` is already committed."""
        base = self.commit()
        if base.covers(mark):
            return base
        folder = self._write(transform(self.read(base)), base)
        if audit:
            audit(self._read(folder))
        return self._publish(base, [folder], mark)

    def _list_and_read(self, *folders: str) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema or StructType())
        reader = self.spark.read.option("basePath", self.path)
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders]).drop(
            "write"
        )

    def _write(self, df: DataFrame, base: Commit) -> str:
        folder = f"write=v{base.version + 1}-{uuid4().hex}"
        if self.schema is not None:
            df = df.to(self.schema)
        writer = df.write.options(**self._write_options).partitionBy(self._partition_by)
        writer.parquet(f"{self.path}/{folder}")
        return folder

    def _publish(
        self, base: Commit, folders: Sequence[str], mark: ProgressMarker | None
    ) -> Commit:
        marks = {**base.marks, mark.writer: mark.step} if mark else base.marks
        origins = {**base.origins, mark.writer: mark.origin} if mark else base.origins
        commit = Commit(base.version + 1, folders, marks, origins)
        self._commits.publish_text(
            _commit_filename(commit.version), json.dumps(asdict(commit))
        )
        return commit


def save_table(
    df: DataFrame, path: str, write_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` as the current version of the table at ``path``, and read it back."""
    table = VersionedTable(
        df.sparkSession, path, df.schema, write_options=write_options
    )
    return table.read(table.rewrite(lambda _: df))


def read_saved_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of any table written by a job."""
    return VersionedTable(spark, path, schema=None).read()


def _commit_filename(version: int) -> str:
    return f"{version:012d}.json"
