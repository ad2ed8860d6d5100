"""Storage for rejected rows and their rejection reasons."""

from pyspark.sql import DataFrame, SparkSession

from landfall.storage.versioned import ProgressMarker, VersionedTable


class Quarantine:
    """One table per kind of rejected row, with the original columns and a ``reason``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def add(
        self, kind: str, rejects: DataFrame, mark: ProgressMarker | None = None
    ) -> None:
        """Append rejected rows idempotently, so rerunning a job adds no duplicates.

        With a ``mark``, an already committed step is skipped. Without one, existing rows are
        excluded, which requires a table scan.
        """
        table = self._table(kind)
        if mark is None and table.commit().version:
            rejects = rejects.exceptAll(table.read().select(rejects.columns))
        table.append(rejects, mark)

    def read(self, kind: str) -> DataFrame:
        """Return all rejected rows of the given kind."""
        return self._table(kind).read()

    def _table(self, kind: str) -> VersionedTable:
        return VersionedTable(self._spark, f"{self._path}/{kind}", schema=None)
