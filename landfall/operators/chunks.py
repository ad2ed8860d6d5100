"""Store files as bounded-size chunks, so no task has to hold an entire large file in memory.

A file is one or more rows with a zero-based ``chunk_no`` and ``content``. Every chunk has the file's
``n_bytes``; the first also has its ``sha256``. An empty file is stored as one empty chunk.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.responses import byte_length
from landfall.tasks.entries import CHUNK_BYTES

# Parquet's defaults assume small rows. These options limit write buffers and read batches (at most
# one row group) to a few chunks. On delimited text, zstd level 1 is a third smaller than snappy.
CHUNK_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(4 * CHUNK_BYTES),
    "parquet.column.statistics.enabled#content": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
}


def split_into_chunks(files: DataFrame) -> DataFrame:
    """Split each file's ``content`` into one row per chunk."""
    size = F.octet_length("content")
    starts = F.sequence(F.lit(1), F.greatest(size, F.lit(1)), F.lit(CHUNK_BYTES))
    chunks = F.transform(
        starts,
        lambda start, chunk_no: F.struct(
            byte_length("content").alias("n_bytes"),
            F.when(chunk_no == 0, F.sha2("content", 256)).alias("sha256"),
            chunk_no.alias("chunk_no"),
            F.substr("content", start, F.lit(CHUNK_BYTES)).alias("content"),
        ),
    )
    return files.select(
        *[name for name in files.columns if name != "content"], F.inline(chunks)
    )


def describe_files(chunks: DataFrame) -> DataFrame:
    """Return one row per stored file, with its ``n_bytes`` and ``sha256`` but no content.

    Both values are recomputed for single-chunk files. Larger files use the values recorded during
    chunking, because hashing is sequential and would pull all their chunks into one task.
    """
    is_single_chunk = F.col("n_bytes") <= CHUNK_BYTES
    metadata_cols = {
        "n_bytes": F.when(is_single_chunk, byte_length("content")).otherwise(
            F.col("n_bytes")
        ),
        "sha256": F.when(is_single_chunk, F.sha2("content", 256)).otherwise(
            F.col("sha256")
        ),
    }
    return (
        chunks.where(F.col("chunk_no") == 0)
        .withColumns(metadata_cols)
        .drop("chunk_no", "content")
    )


def to_file_metadata(chunks: DataFrame) -> DataFrame:
    """Return one metadata row per file or rejected record in an unpacked table."""
    return chunks.where(F.coalesce("chunk_no", F.lit(0)) == 0).drop(
        "chunk_no", "content"
    )
