"""Readers for the input tables, always using their declared schemas."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.runtime.folders import HadoopFolder
from landfall.schemas import DOWNLOADS_BY_PATH_SCHEMA, INPUT_TABLE_SCHEMAS

# These tables do not exist before the first run.
_OPTIONAL_TABLES = {"file_ledger", "legacy_ledger", "bronze_objects"}

# Below this much compressed text, task startup costs at least as much as the parsing.
_BYTES_PER_TASK = 128 * 2**10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder.

    A ledger or store that is missing from ``data_dir`` reads as empty. All other errors propagate,
    including a missing ``data_dir``: treating an unreadable ledger as empty would cause everything
    to be downloaded again.
    """
    try:
        return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
            table_path(data_dir, name)
        )
    except AnalysisException as error:
        is_missing = error.getCondition() == "PATH_NOT_FOUND"
        if (
            is_missing
            and name in _OPTIONAL_TABLES
            and HadoopFolder(spark, data_dir).exists()
        ):
            return empty_dataframe(spark, INPUT_TABLE_SCHEMAS[name])
        raise


def read_responses(
    spark: SparkSession, data_dir: str, path_table: str | None
) -> DataFrame:
    """Read the responses to ingest. If ``path_table`` is given, ``content`` holds a file path."""
    if path_table is None:
        return read_table(spark, data_dir, "downloads")
    responses = spark.read.schema(DOWNLOADS_BY_PATH_SCHEMA).parquet(path_table)
    return responses.withColumnRenamed("path", "content")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but with enough partitions to parse the rows in parallel."""
    return ensure_parallelism(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def ensure_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition a DataFrame read from ``path`` if it has too few splits for heavy per-row work.

    Spark sizes splits by compressed bytes, so a table of a few megabytes would run on a single
    core. Such tables are repartitioned by their ID (first) column; larger ones are never shuffled.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_splits = df.rdd.getNumPartitions()
    if not 0 < n_splits <= n_cores // 2:
        return df
    n_tasks = min(n_cores, HadoopFolder(spark, path).n_bytes() // _BYTES_PER_TASK)
    return df.repartition(n_tasks, df.columns[0]) if n_tasks >= 2 * n_splits else df


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).where("false")
