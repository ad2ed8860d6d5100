"""A merge-on-read table whose streaming update cost scales with batch size, not table size."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.storage.versioned import Commit, ProgressMarker, VersionedTable


class MergeOnReadTable:
    """A table that appends updates and combines them with ``merge`` at read time.

    ``merge`` takes and returns rows in the table's schema, and must give the same result however
    they are split up and merged in stages. This makes a stream's result independent of arrival
    order and batch boundaries. The table is compacted after ``max_pending`` updates.
    ``view`` is a final read-time transformation for logic that cannot be applied incrementally.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        view: Callable[[DataFrame], DataFrame] = lambda df: df,
        max_pending: int = 16,
    ) -> None:
        self._table = VersionedTable(spark, path, schema)
        self._merge = merge
        self._view = view
        self._max_pending = max_pending

    def update(self, df: DataFrame, mark: ProgressMarker | None = None) -> None:
        """Commit a batch atomically. No-op if ``mark`` is already committed."""
        if len(self._table.append(self._merge(df), mark).folders) > self._max_pending:
            self.compact()

    def commit(self) -> Commit:
        """Return the latest commit."""
        return self._table.commit()

    def read(self) -> DataFrame:
        """Return the current rows, with pending updates merged."""
        commit = self.commit()
        df = self._table.read(commit)
        return self._view(self._merge(df) if len(commit.folders) > 1 else df)

    def compact(self) -> DataFrame:
        """Compact the table so that reads need no merge, and return its rows."""
        if len(self.commit().folders) > 1:
            self._table.rewrite(self._merge)
        return self.read()
