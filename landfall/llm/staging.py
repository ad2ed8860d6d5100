"""Shared helpers for multi-step operators: staging intermediate results and identifying documents."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.texts import readable
from landfall.operators.joins import lookup
from landfall.runtime.workspace import staging_folder

IDENTITY_COLUMNS = ["doc", "version"]

SaveFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def identity(id_col: str, text_col: str) -> list[Column]:
    """Build the ``IDENTITY_COLUMNS``, which also serve as the document sort key.

    Rows with the same id and text are the same document. Different texts with the same id are
    ordered by hash, and null ids sort last.
    """
    doc_id = F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1))
    return [doc_id.alias("doc"), F.xxhash64(text_col).alias("version")]


def text_digest(text: Column | str) -> Column:
    """Return a SHA-256 ``digest`` column, used in place of the text to keep rows narrow."""
    return F.unhex(F.sha2(readable(text), 256)).alias("digest")


def join_results(documents: DataFrame, text_col: str, results: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct and join it to ``results`` on the text digest."""
    keyed_documents = documents.select(
        F.struct("*").alias("row"), text_digest(text_col)
    )
    return lookup(
        keyed_documents, results, ["digest"], spread_by=[F.col("row").cast("string")]
    ).drop("digest")


def total_text_bytes(documents: DataFrame, text_col: str) -> int:
    """Return the total text size in bytes, which jobs use to choose a partition count."""
    return documents.select(F.sum(F.octet_length(text_col))).first()[0] or 0


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def saved_steps(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield a function that writes a DataFrame to the shared staging directory and reads it back.

    Materializing each step limits recomputation after an executor loss to one step, lets Spark free
    shuffle files as each step ends, and lets adaptive query execution split skewed joins between
    staged tables. The tables exist only for the duration of the ``with`` block.
    """
    step_ids = count()

    def save(df: DataFrame) -> DataFrame:
        path = f"{staging_dir}/{next(step_ids)}"
        with _enable_shuffle_cleanup(spark):
            df.write.option("parquet.enable.dictionary", "false").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    with staging_folder(spark) as staging_dir:
        yield save


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Only the caller that enabled the setting disables it, so concurrent jobs leave it unchanged.
    """
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true"
    if not was_enabled:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
