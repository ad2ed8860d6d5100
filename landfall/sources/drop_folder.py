"""Read CSV and ZIP files from a drop folder as chunks ready for ingestion.

Spark distributes the file names, and each task opens its own files. The ``binaryFile`` source is
unsuitable: it skips empty files, fails on files over 2 GB, and cannot split a file across tasks.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import reasons
from landfall.operators.archives import EXTRACTED_SCHEMA
from landfall.operators.rejects import accepted
from landfall.runtime.folders import HadoopFolder
from landfall.runtime.sizes import measured_checkpoint
from landfall.schemas import BOOLEAN, INT, LONG, STRING, schema
from landfall.tasks.dropped_files import DropFolder
from landfall.tasks.rows import flat_map

# Target input size per task. Larger files are split across tasks.
SPLIT_BYTES = 128 * 2**20

# Estimated cost of opening a file, expressed as bytes read.
_OPEN_COST_BYTES = 16 * 2**10

# Identifies a dropped file and distinguishes it from earlier versions with the same name.
DROPPED_FILE_SCHEMA = schema(drop_name=STRING, length=LONG, modified_ns=LONG)

_LISTING_SCHEMA = schema(*DROPPED_FILE_SCHEMA, is_folder=BOOLEAN)
_SPLITS_SCHEMA = schema(start=INT, stop=INT)


def list_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively without opening them, with a ``reason`` for each rejected file.

    Only ``.csv`` and ``.zip`` files are accepted (case-insensitive). A name starting with ``.`` or
    ``_`` marks an upload in progress, which the producer renames on completion. Subfolders are
    listed in parallel, so producers with very many files should spread them across subfolders.
    """
    source = DropFolder(HadoopFolder(spark, folder).uri())
    name = F.col("drop_name")
    levels = []
    subfolders = spark.range(1, numPartitions=1).select(F.lit("").alias("drop_name"))
    while not levels or levels[-1].greatest:
        entries = flat_map(subfolders, source.listing, [name], _LISTING_SCHEMA, [])
        levels.append(measured_checkpoint(entries, range_of="is_folder"))
        subfolders = levels[-1].rows.where("is_folder")
        subfolders = subfolders.repartition(spark.sparkContext.defaultParallelism)

    reason = F.when(name.rlike(r"(?:^|/)[._]"), reasons.UNFINISHED_UPLOAD).when(
        ~name.rlike(r"(?i)\.(?:csv|zip)\z"), reasons.UNSUPPORTED_FORMAT
    )
    files = reduce(DataFrame.union, (level.rows for level in levels)).where(
        ~F.col("is_folder")
    )
    return files.select(*DROPPED_FILE_SCHEMA.names, reason.alias("reason"))


def read_drop_folder(
    spark: SparkSession,
    folder: str,
    files: DataFrame | None = None,
    portion_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read CSV files and ZIP data members as chunks, with the ``DROPPED_FILE_SCHEMA`` columns.

    ``files`` selects the files to read and defaults to all accepted files in the folder listing.
    """
    files = accepted(list_drop_folder(spark, folder)) if files is None else files
    listing = measured_checkpoint(files, range_of="length", total_of="length")

    source = DropFolder(HadoopFolder(spark, folder).uri())
    file_columns = DROPPED_FILE_SCHEMA.names
    is_large = F.col("length") > portion_bytes
    cost_bytes = (listing.total or 0) + listing.n_rows * _OPEN_COST_BYTES
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        min(listing.n_rows, cost_bytes // portion_bytes),
    )

    small_files = listing.rows.where(~is_large).repartition(n_tasks)
    chunks = flat_map(
        small_files, source.read, ["drop_name"], EXTRACTED_SCHEMA, file_columns
    )
    if (listing.greatest or 0) <= portion_bytes:
        return chunks

    large_files = listing.rows.where(is_large).repartition(n_tasks)
    split_file = partial(source.divide, portion_bytes=portion_bytes)
    splits = measured_checkpoint(
        flat_map(
            large_files,
            split_file,
            ["drop_name", "length"],
            _SPLITS_SCHEMA,
            file_columns,
        )
    )
    repartitioned = splits.rows.repartition(splits.n_rows)
    split_columns = ["drop_name", *_SPLITS_SCHEMA.names]
    return chunks.union(
        flat_map(
            repartitioned, source.read, split_columns, EXTRACTED_SCHEMA, file_columns
        )
    )
