"""Profile delimited files and parse them into one row per record.

Quoted fields may contain line breaks, so split points depend on all preceding bytes. A large file
stored in one row is split by one task into *blocks*, which are parsed in parallel. Larger files
are stored as chunks, which are scanned and split in place, so files may be of any size.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from landfall.functions import delimited
from landfall.operators.joins import lookup
from landfall.runtime.workspace import checkpoint
from landfall.schemas import BINARY, LONG, STRING, TIMESTAMP_NTZ, schema
from landfall.tasks.record_blocks import cut_chunks, scan_chunks, settle_starts

_RECORDS_PER_BLOCK = 1000

_BLOCKS_SCHEMA = schema(
    object_key=STRING,
    modified_at=TIMESTAMP_NTZ,
    delimiter=STRING,
    block_no=LONG,
    content=BINARY,
)
_FRAGMENTS_SCHEMA = schema(*_BLOCKS_SCHEMA, chunk_no=LONG, at_edge=BooleanType())
_CHUNK_SCHEMA = schema(object_key=STRING, chunk_no=LONG, delimiter=STRING)
_SCANS_SCHEMA = schema(
    *_CHUNK_SCHEMA, end_states=ArrayType(LONG), n_begun=ArrayType(LONG)
)
_START_STATES_SCHEMA = schema(*_CHUNK_SCHEMA, state=LONG, n_before=LONG)


def split_into_blocks(chunks: DataFrame) -> DataFrame:
    """Split chunked files into checkpointed blocks of whole records, distributed across tasks.

    Each chunk is scanned for every possible initial quote state, and the actual states are resolved
    from one summary row per chunk. Only the block at each chunk boundary is shuffled.
    """
    first_line = F.substring_index(F.col("content").cast("string"), "\n", 1).cast(
        "binary"
    )
    sniffed = delimited.detect_delimiter(F.decode(first_line, "ISO-8859-1"))
    delimiter = F.coalesce(sniffed, F.lit(delimited.DELIMITERS[0])).alias("delimiter")
    delimiters = chunks.where("chunk_no = 0").select("object_key", delimiter)

    chunk_keys = ["object_key", "chunk_no"]
    join_chunks = partial(lookup, chunks, spread_by=["chunk_no"])
    scans = join_chunks(delimiters, ["object_key"]).mapInArrow(
        scan_chunks, _SCANS_SCHEMA
    )
    sorted_scans = scans.repartition("object_key").sortWithinPartitions(*chunk_keys)
    resolved = join_chunks(
        sorted_scans.mapInArrow(settle_starts, _START_STATES_SCHEMA), chunk_keys
    )
    fragments = checkpoint(
        resolved.mapInArrow(partial(cut_chunks, _RECORDS_PER_BLOCK), _FRAGMENTS_SCHEMA)
    )

    parts = F.sort_array(F.collect_list(F.struct("chunk_no", "content")))["content"]
    content = (
        F.array_join(parts.cast("array<string>"), "").cast("binary").alias("content")
    )
    edges = fragments.where("at_edge").groupBy(
        "object_key", "modified_at", "delimiter", "block_no"
    )
    return (
        fragments.where("NOT at_edge")
        .select(_BLOCKS_SCHEMA.names)
        .union(checkpoint(edges.agg(content)))
    )


def describe_texts(objects: DataFrame) -> DataFrame:
    """Replace ``content`` with encoding and line metadata. ``first_line`` is left as raw bytes."""
    content, raw = F.col("content"), F.col("raw")
    metadata_cols = {
        "has_bom": delimited.has_bom(content),
        "first_line": F.substring_index(raw, "\n", 1).cast("binary"),
        "is_utf8": delimited.is_utf8(content),
        "is_binary": delimited.is_binary(content),
        "n_feeds": delimited.occurrences(raw, "\n").cast("long"),
        "ends_open": (raw != "") & ~raw.endswith("\n"),
    }
    undecoded = objects.withColumn("raw", delimited.strip_bom(content).cast("string"))
    return undecoded.withColumns(metadata_cols).drop("content", "raw")


def describe_blocks(blocks: DataFrame) -> DataFrame:
    """Apply :func:`describe_texts` to each block and aggregate the results per file."""
    return (
        describe_texts(blocks)
        .groupBy("object_key", "modified_at")
        .agg(
            F.min_by("has_bom", "block_no").alias("has_bom"),
            F.min_by("first_line", "block_no").alias("first_line"),
            F.bool_and("is_utf8").alias("is_utf8"),
            F.bool_or("is_binary").alias("is_binary"),
            F.sum("n_feeds").alias("n_feeds"),
            F.max_by("ends_open", "block_no").alias("ends_open"),
        )
    )


def read_records(objects: DataFrame, spread: bool = False) -> DataFrame:
    """Parse each object's records into ``fields``, with its lowercased header in ``names``.

    The header is record 0, which exists even for an empty file. ``ragged`` flags records whose
    field count differs from the header's. Nothing is shuffled unless ``spread`` is set.
    """
    sniffed = delimited.detect_delimiter(F.col("first_line"))
    texts = _with_header(
        objects.withColumn("body", delimited.strip_bom(F.col("content")))
        .withColumn("text", delimited.decode_text(F.col("body")))
        .withColumn("first_line", F.substring_index("text", "\n", 1))
        .withColumn("delimiter", F.coalesce(sniffed, F.lit(delimited.DELIMITERS[0])))
    )
    return _parse_records(
        _repartition_into_blocks(texts)
        if spread
        else texts.withColumn("block_no", F.lit(0))
    )


def read_block_records(blocks: DataFrame) -> DataFrame:
    """Parse files stored as blocks like :func:`read_records`, skipping binary files."""
    join_by_file = partial(
        lookup, on=["object_key"], spread_by=["block_no"], how="inner"
    )
    encodings = (
        describe_blocks(blocks)
        .where(~F.col("is_binary"))
        .select("object_key", "is_utf8")
    )
    content = F.col("content")
    is_first = F.col("block_no") == 0
    body = F.when(is_first, delimited.strip_bom(content)).otherwise(content)
    text = delimited.decode_text(body, F.col("is_utf8"))
    texts = join_by_file(blocks, encodings).withColumn("text", text)
    headers = _with_header(texts.where(is_first)).select("object_key", "names", "width")
    return _parse_records(join_by_file(texts, headers))


def _with_header(texts: DataFrame) -> DataFrame:
    delimiter = F.col("delimiter")
    names = F.transform(delimited.split_fields(F.col("header"), delimiter), F.lower)
    return (
        texts.withColumn("header", delimited.first_record(F.col("text"), delimiter))
        .withColumn("names", names)
        .select(
            "object_key",
            "delimiter",
            "names",
            F.array_size("names").alias("width"),
            "text",
        )
    )


def _repartition_into_blocks(texts: DataFrame) -> DataFrame:
    blocks = delimited.split_blocks(
        F.col("text"), F.col("delimiter"), _RECORDS_PER_BLOCK
    )
    numbered = F.posexplode_outer(blocks).alias("block_no", "text")
    exploded = texts.select("object_key", "delimiter", "names", "width", numbered)
    return exploded.repartition("object_key", "block_no")


def _parse_records(blocks: DataFrame) -> DataFrame:
    delimiter = F.col("delimiter")
    # An inner explode would make Spark add a filter that splits every text a second time.
    records = F.posexplode_outer(delimited.split_records(F.col("text"), delimiter))
    record_no = F.col("block_no").cast("long") * _RECORDS_PER_BLOCK + F.col("place")
    return (
        blocks.select("*", records.alias("place", "record"))
        .withColumn("record_no", F.zeroifnull(record_no))
        .withColumn("fields", delimited.split_fields(F.col("record"), delimiter))
        .withColumn("ragged", F.array_size("fields") != F.col("width"))
        .select("object_key", "record_no", "fields", "ragged", "names")
    )
