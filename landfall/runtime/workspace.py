"""Working space in the shared folder that ``spark.checkpoint.dir`` names.

Everything a job keeps between its steps goes there, so losing an executor loses nothing.
"""

import re
import tempfile
from contextlib import AbstractContextManager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from landfall.runtime.folders import HadoopFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared root folder, which must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="landfall-"))
    return configured_dir or sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame under the shared root and truncate its lineage."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the shared root."""
    return f"{get_shared_root(spark)}/landfall/{prefix}-{uuid4().hex}"


def staging_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a temporary staging folder under the shared root."""
    return HadoopFolder(
        spark, f"{get_shared_root(spark)}/landfall"
    ).temporary_subfolder("staging")
