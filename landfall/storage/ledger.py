"""The persistent ledger of landed files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.operators.merge import merge_unique, merge_upsert
from landfall.schemas import LEDGER_SCHEMA, LONG, STRING, schema
from landfall.storage.versioned import Audit, Commit, ProgressMarker, VersionedTable

_IMPORT_WRITER = "adoption"
_IMPORTED_SCHEMA = schema(*LEDGER_SCHEMA, adopted_from=STRING, adoption=LONG)


class Ledger(VersionedTable):
    """A versioned table that tracks downloaded files.

    Until the first write creates the table, reads return the ``inherited`` records of a previous
    ledger, or no rows. That write also persists them, so initialization needs no separate copy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType = LEDGER_SCHEMA,
        inherited: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self._inherited = inherited

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the records at the given commit, defaulting to the latest."""
        commit = commit or self.commit()
        if commit.version or self._inherited is None:
            return super().read(commit)
        return self._inherited

    def append(self, df: DataFrame, mark: ProgressMarker | None = None) -> Commit:
        """Append records without modifying existing ones. No-op if ``mark`` is already committed."""
        if self._inherited is not None and not self.exists():
            super().append(self._inherited)
        return super().append(df, mark)

    def exists(self) -> bool:
        """Return whether the ledger has any commits."""
        return self.commit().version > 0

    def create(self, records: DataFrame) -> Commit:
        """Write the initial records. Raises ``FileExistsError`` if the ledger already exists."""
        if self.exists():
            raise FileExistsError(f"there is a ledger at {self.path} already")
        return self.append(records)

    def adopt(self, records: DataFrame, source: str) -> Commit:
        """Import another ledger's records unchanged, skipping those already imported from ``source``.

        Later merges modify imported rows, so a separate import log retains the originals.
        """
        last_import_id = self.commit().marks.get(_IMPORT_WRITER, 0)
        import_log = VersionedTable(
            self.spark, f"{self.path}/adopted", _IMPORTED_SCHEMA
        )
        lineage_columns = {
            "adopted_from": F.lit(source),
            "adoption": F.lit(last_import_id + 1),
        }

        def add_new_records(log_df: DataFrame) -> DataFrame:
            committed = log_df.where(F.col("adoption") <= last_import_id)
            already_imported = committed.where(F.col("adopted_from") == source).select(
                records.columns
            )
            return committed.unionByName(
                records.exceptAll(already_imported).withColumns(lineage_columns)
            )

        new_records = import_log.read(import_log.rewrite(add_new_records)).where(
            F.col("adoption") > last_import_id
        )
        return self.append(
            new_records, ProgressMarker(_IMPORT_WRITER, last_import_id + 1)
        )

    def records_of(self, url: str) -> DataFrame:
        """Return the records for one URL. The filter is pushed down to the Parquet scan."""
        return self.read().where(F.col("url") == url)

    def upsert(
        self,
        records: DataFrame,
        keys: Sequence[str] = ("url",),
        *,
        unique_keys: bool = False,
        mark: ProgressMarker | None = None,
        audit: Audit | None = None,
    ) -> Commit:
        """Upsert records, at most one per key, in a single commit.

        Set ``unique_keys`` if the ledger has only ever been written by upserts. It then has no
        duplicate keys and can use the cheaper :func:`merge_unique`.
        """

        def merge_records(current_df: DataFrame) -> DataFrame:
            if unique_keys or not current_df.inputFiles():
                return merge_unique(current_df, records, keys)
            # The row index within a file distinguishes exact duplicates and is stable across retries.
            return merge_upsert(
                current_df, records, keys, spread_by=["_metadata.row_index"]
            )

        return self.rewrite(merge_records, mark, audit)
