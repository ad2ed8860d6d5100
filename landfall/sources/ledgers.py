"""Readers for ledgers in the legacy five-column schema or a mix of legacy and current schemas."""

from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.runtime.folders import HadoopFolder
from landfall.schemas import LEDGER_SCHEMA, LEGACY_LEDGER_SCHEMA, STRING, schema
from landfall.sources.tables import empty_dataframe
from landfall.tasks.files import FileOpener

# Maps legacy column names to their current names.
LEGACY_COLUMN_MAPPING = {
    "link": "url",
    "file_name": "filename",
    "database": "datasource",
}

_COMBINED_LEDGER_SCHEMA = schema(
    *LEDGER_SCHEMA, **dict.fromkeys(LEGACY_COLUMN_MAPPING, STRING)
)


def from_legacy(legacy: DataFrame) -> DataFrame:
    """Convert legacy five-column ledger rows to the six-column schema, with a null ``source``."""
    return legacy.withColumnsRenamed(LEGACY_COLUMN_MAPPING).to(LEDGER_SCHEMA)


def read_any_ledger(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read an external ledger, in any format the session supports, into the current schema.

    The path may contain both schemas. Timezone-aware timestamps become wall-clock times in the
    session time zone. A missing or empty folder reads as empty. A file that is unreadable or
    matches neither schema fails the job, since skipping its records would cause repeat downloads.
    """
    folder = HadoopFolder(spark, path)
    if not folder.exists() or folder.is_folder() and not folder.last_match("[!._]*"):
        return empty_dataframe(spark, LEDGER_SCHEMA)
    raw_ledger = spark.read.format(file_format).option("mergeSchema", True).load(path)
    _validate_ledger_schema(path, raw_ledger.columns)
    if file_format == "parquet":
        _validate_file_schemas(raw_ledger)
    merged_columns = {
        new: F.coalesce(new, old) for old, new in LEGACY_COLUMN_MAPPING.items()
    }
    return (
        raw_ledger.to(_COMBINED_LEDGER_SCHEMA)
        .withColumns(merged_columns)
        .select(LEDGER_SCHEMA.names)
    )


def _validate_ledger_schema(path: str, columns: Iterable[str]) -> None:
    names = {name.lower() for name in columns}
    if not any(
        names.issuperset(expected.names)
        for expected in (LEDGER_SCHEMA, LEGACY_LEDGER_SCHEMA)
    ):
        raise ValueError(f"{path} fits neither ledger layout: it has {sorted(names)}")


def _validate_file_schemas(raw_ledger: DataFrame) -> None:
    """Validate each file's schema on the executors, since schema merging hides missing columns."""

    def validate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        opener = FileOpener()
        for batch in batches:
            for path in map(unquote, batch["path"].to_pylist()):
                fs, fs_path = opener.locate(path)
                partition_columns = [
                    part.partition("=")[0] for part in path.split("/") if "=" in part
                ]
                _validate_ledger_schema(
                    path,
                    pq.read_schema(fs_path, filesystem=fs).names + partition_columns,
                )
            yield batch

    files = raw_ledger.sparkSession.createDataFrame(
        pa.table({"path": raw_ledger.inputFiles()})
    )
    files.mapInArrow(validate_partition, files.schema).write.format("noop").mode(
        "append"
    ).save()
