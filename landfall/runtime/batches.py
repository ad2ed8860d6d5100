"""Size limit for the Arrow batches exchanged between Spark and Python workers."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Soft limit: a batch includes the row that reaches it. Each core's Python worker holds a few
# batches outside the JVM heap.
BATCH_BYTES = 4 * 2**20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about ``BATCH_BYTES`` within the ``with`` block.

    Only the caller that changed the session config restores it, so concurrent jobs do not leak
    the override.
    """
    previous = spark.conf.get(_ARROW_BATCH_BYTES_KEY, None)
    target = str(BATCH_BYTES)
    if previous != target:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, target)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_ARROW_BATCH_BYTES_KEY)
        elif previous != target:
            spark.conf.set(_ARROW_BATCH_BYTES_KEY, previous)
