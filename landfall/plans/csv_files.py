"""Jobs that profile and parse bronze data files with varying encodings, delimiters and schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import reasons
from landfall.functions import delimited
from landfall.functions.names import basename, is_well_formed_key, extract_datasource
from landfall.operators.ordered import RunningSum, with_window_measures
from landfall.operators.records import (
    split_into_blocks,
    describe_blocks,
    describe_texts,
    read_block_records,
    read_records,
)
from landfall.operators.rejects import with_reason
from landfall.plans.outputs import resolve_output_folder, get_quarantine
from landfall.runtime.sizes import measured_checkpoint
from landfall.sources.current import open_current_store
from landfall.storage.bronze import BronzeStore
from landfall.storage.quarantine import Quarantine

LARGE_FILE_BYTES = 4 * 2**20


def bronze_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each csv or txt object: encoding, line ending, delimiter, header and line count.

    The encoding is ``utf-8`` if the whole file is valid UTF-8, and otherwise ``latin-1``. The line
    ending and delimiter are inferred from the first line. ``n_lines`` counts physical lines, not
    records.
    """
    line = F.col("line")
    n_lines = F.col("n_feeds") + F.col("ends_open").cast("long")
    line_ending = F.when(line.endswith("\r"), "crlf").otherwise("lf")
    return (
        _describe_objects(
            open_current_store(spark, data_dir), _key_has_extension("csv|txt")
        )
        .withColumn(
            "line", delimited.decode_text(F.col("first_line"), F.col("is_utf8"))
        )
        .select(
            "object_key",
            "has_bom",
            F.when(F.col("is_utf8"), "utf-8").otherwise("latin-1").alias("encoding"),
            n_lines.alias("n_lines"),
            F.when(n_lines > 0, F.regexp_replace(line, r"\r\z", "")).alias("header"),
            F.when(F.col("n_feeds") > 0, line_ending).alias("line_ending"),
        )
        .withColumn("delimiter", delimited.detect_delimiter(F.col("header")))
    )


def bronze_read_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    large_file_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Parse all csv objects into one DataFrame of records, regardless of encoding or delimiter.

    Records are numbered from 1, excluding the header. Objects with binary content are quarantined.
    """
    quarantine = get_quarantine(spark, resolve_output_folder(spark, out_dir))
    records = read_csv_records(spark, data_dir, quarantine, large_file_bytes)
    return records.where(F.col("record_no") > 0).drop("names")


def read_csv_records(
    spark: SparkSession,
    data_dir: str,
    quarantine: Quarantine,
    large_file_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Apply :func:`read_records` to every csv object in the store, quarantining binary files.

    The scan for binary files also detects whether any file is too large for a single task. Only
    records from those large files are shuffled.
    """
    store = open_current_store(spark, data_dir)
    is_csv = _key_has_extension("csv")
    size = F.octet_length("content")
    is_binary = delimited.is_binary(F.col("content"))
    is_large = size > large_file_bytes
    key_columns = ["object_key", "modified_at"]
    binary_or_large = measured_checkpoint(
        store.whole_objects()
        .where(is_csv & (is_binary | is_large))
        .select(*key_columns, size.alias("n_bytes"), is_binary.alias("is_binary")),
        range_of="n_bytes",
    )
    binary_files = binary_or_large.rows.where("is_binary").select(*key_columns)

    objects = open_current_store(spark, data_dir, for_parsing=True).whole_objects()
    text_files = objects.where(is_csv & ~is_binary)
    records = read_records(text_files.where(~is_large))
    if (binary_or_large.greatest or 0) > large_file_bytes:
        records = records.union(read_records(text_files.where(is_large), spread=True))
    if store.version():
        blocks = split_into_blocks(store.long_files().where(is_csv))
        binary_files = binary_files.union(
            describe_blocks(blocks).where("is_binary").select(*key_columns)
        )
        records = records.union(read_block_records(blocks))
    quarantine.add("objects", with_reason(binary_files, reasons.BINARY_CONTENT))
    return records


def bronze_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by ranking each datasource's csv column layouts, most frequent first.

    A datasource with multiple layouts cannot be read as one table. Files share a layout if their
    headers have the same columns in the same order, regardless of case, encoding or delimiter.
    Binary files and headers without a delimiter are excluded.
    """
    header = F.col("header")
    predicate = _key_has_extension("csv") & is_well_formed_key("object_key")
    headers = (
        _describe_objects(open_current_store(spark, data_dir), predicate)
        .where(~F.col("is_binary"))
        .groupBy(
            extract_datasource("object_key").alias("datasource"),
            delimited.first_line_bytes(F.col("first_line")).alias("header"),
        )
        .agg(
            F.count("*").alias("n_files"),
            F.min(basename("object_key")).alias("filename"),
        )
    )
    layouts = (
        headers.withColumn("header", F.lower(delimited.decode_text(header)))
        .withColumn("delimiter", delimited.detect_delimiter(header))
        .groupBy(
            "datasource",
            delimited.split_plain(header, F.col("delimiter")).alias("names"),
        )
        .agg(
            F.sum("n_files").alias("n_files"),
            F.min("filename").alias("example_filename"),
        )
        .dropna()
    )
    ranked = with_window_measures(
        layouts.withColumn("rarity", -F.col("n_files")),
        ["datasource"],
        ["rarity", "example_filename"],
        layout_no=RunningSum(F.lit(1)),
    )
    return ranked.select(
        "datasource",
        F.col("layout_no").cast("int"),
        F.col("names").alias("column_names"),
        "n_files",
        "example_filename",
    )


def _describe_objects(store: BronzeStore, predicate: Column) -> DataFrame:
    profiles = describe_texts(store.whole_objects().where(predicate))
    if not store.version():
        return profiles
    return profiles.unionByName(
        describe_blocks(split_into_blocks(store.long_files().where(predicate)))
    )


def _key_has_extension(extensions: str) -> Column:
    return F.col("object_key").rlike(rf"(?i)\.(?:{extensions})\z")
