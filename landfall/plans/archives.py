"""Jobs that list, verify, extract and compare the downloaded zip archives.

Each job reads the downloads table, or a ``path_table`` that references each response body by file
path, which allows bodies of any size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import reasons
from landfall.functions.names import DATA_MEMBER, PROTOTYPE_MEMBER, basename, extension
from landfall.functions.responses import byte_length
from landfall.operators.archives import (
    get_archive_rejects,
    filter_downloaded_archives,
    extract_members,
    extract_nested_members,
    filter_intact_members,
    list_members,
    members,
    verify_members,
)
from landfall.operators.bodies import repartition_paths
from landfall.operators.chunks import CHUNK_WRITE_OPTIONS, to_file_metadata
from landfall.operators.editions import change_type, diff_editions
from landfall.operators.rejects import accepted, filter_rejected
from landfall.operators.responses import RESPONSE_ORDER, filter_to_latest_responses
from landfall.plans.outputs import resolve_output_folder, get_quarantine
from landfall.runtime.workspace import checkpoint
from landfall.sources.tables import read_responses
from landfall.storage.versioned import save_table


def archive_members(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    path_table: str | None = None,
) -> DataFrame:
    """List the entries of every archive and quarantine unreadable archives.

    Entries include folders and duplicate names, and ``member_pos`` is their 0-based index. Sizes
    and checksums come from the central directory and are unverified, since nothing is extracted.
    """
    entries = checkpoint(list_members(_read_archives(spark, data_dir, path_table)))
    get_quarantine(spark, resolve_output_folder(spark, out_dir)).add(
        "archives", get_archive_rejects(entries)
    )
    return members(entries).select(
        "response_id",
        "member_pos",
        "member",
        F.col("member").endswith("/").alias("is_folder"),
        "n_bytes",
        "packed_bytes",
        "crc32",
    )


def archive_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    path_table: str | None = None,
) -> DataFrame:
    """Extract all csv and txt members to the ``members`` table and report their integrity.

    A member is ``intact`` if it decompresses and matches its checksum. Only intact members have
    their content stored and their size and hash reported. A corrupt member does not affect the
    rest of its archive.
    """
    chunks = _store_members(
        _read_archives(spark, data_dir, path_table),
        resolve_output_folder(spark, out_dir),
    )
    return members(to_file_metadata(chunks)).select(
        "response_id",
        "member_pos",
        basename("member").alias("filename"),
        F.col("reason").isNull().alias("intact"),
        "n_bytes",
        "sha256",
    )


def archive_member_chunks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    path_table: str | None = None,
) -> DataFrame:
    """Extract all csv and txt members to the ``members`` table and list its 8 MiB chunks.

    Concatenating a member's chunks in ``chunk_no`` order restores its content. An empty member has
    one empty chunk and a corrupt one has none. Sizes and hashes are computed from the stored chunks.
    """
    chunks = _store_members(
        _read_archives(spark, data_dir, path_table),
        resolve_output_folder(spark, out_dir),
    )
    return filter_intact_members(chunks).select(
        "response_id",
        "member_pos",
        "chunk_no",
        byte_length("content").alias("n_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )


def archive_member_rules(
    spark: SparkSession, data_dir: str, path_table: str | None = None
) -> DataFrame:
    """Return the members on which the job's filter and the prototype's filter disagree.

    The job matches the extension case-insensitively, so only it keeps ``x.CSV`` and ``y.txt``. The
    prototype matches ``.csv`` anywhere in the name, so only it keeps ``a.csv.bak``.
    """
    matches_job_rule = F.col("member").rlike(DATA_MEMBER)
    kept_by = F.when(matches_job_rule, "job").otherwise("prototype")
    return (
        list_members(_read_archives(spark, data_dir, path_table))
        .where(matches_job_rule != F.col("member").rlike(PROTOTYPE_MEMBER))
        .select("response_id", "member_pos", "member", kept_by.alias("kept_by"))
    )


def archive_report(
    spark: SparkSession, data_dir: str, path_table: str | None = None
) -> DataFrame:
    """Verify all entries and return each archive's status and intact data files.

    An archive is ``unreadable`` if it has no central directory, ``damaged`` if any entry fails
    verification, ``no_data`` if it has no csv or txt member, and otherwise ``ok``.
    """
    is_valid_data = F.col("reason").isNull() & F.col("member").rlike(DATA_MEMBER)
    # Safe to collect: each group is one archive's directory, which came from a single input row.
    data_members = F.sort_array(
        F.collect_list(F.when(is_valid_data, F.struct("member_pos", "member")))
    )
    archive_stats = (
        verify_members(_read_archives(spark, data_dir, path_table))
        .groupBy("response_id")
        .agg(
            F.every(~F.col("reason").eqNullSafe(reasons.CORRUPT_ARCHIVE)).alias(
                "readable"
            ),
            F.count("member_pos").alias("n_members"),
            F.count("reason").alias("n_damaged"),
            data_members["member"].alias("data_members"),
        )
    )
    verdict = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("n_damaged") > 0, "damaged")
        .when(F.array_size("data_members") == 0, "no_data")
        .otherwise("ok")
    )
    summary_columns = ("n_members", "n_damaged", "data_members")
    return archive_stats.select(
        "response_id",
        verdict.alias("verdict"),
        *[
            F.when(F.col("readable"), F.col(name)).alias(name)
            for name in summary_columns
        ],
        basename(F.get("data_members", 0)).alias("first_filename"),
    )


def archive_yield(
    spark: SparkSession, data_dir: str, path_table: str | None = None
) -> DataFrame:
    """Summarise by extension what the member filter keeps and drops in each URL's latest archive.

    Folders are excluded, and sizes come from the central directories. A large total for an
    extension that is not ``kept`` indicates data that never reaches the store.
    """
    entries = checkpoint(
        list_members(_read_archives(spark, data_dir, path_table, "url", "fetched_at"))
    )
    totals = (
        filter_to_latest_responses(entries)
        .where(~F.col("member").endswith("/"))
        .groupBy(extension("member").alias("extension"))
        .agg(
            F.count("*").alias("n_members"),
            F.count_distinct("response_id").alias("n_archives"),
            F.sum("n_bytes").alias("n_bytes"),
            F.sum("packed_bytes").alias("packed_bytes"),
        )
    )
    is_data_extension = F.col("extension").rlike(DATA_MEMBER).alias("kept")
    return totals.select("extension", is_data_extension, *totals.columns[1:])


def archive_version_diff(
    spark: SparkSession, data_dir: str, path_table: str | None = None
) -> DataFrame:
    """Return the data files added, removed or changed between consecutive archive versions.

    Each readable download of a URL is compared with the previous one. Members are matched by full
    name and compared by checksum and size, so only central directories are read.
    """
    archives = _read_archives(spark, data_dir, path_table, "url", "fetched_at")
    entries = checkpoint(accepted(list_members(archives, DATA_MEMBER)))
    versions = entries.select("url", *RESPONSE_ORDER).distinct()
    files = (
        members(entries)
        .groupBy("response_id", "member")
        .agg(F.max_by(F.struct("crc32", "n_bytes"), "member_pos").alias("value"))
    )
    return diff_editions(versions, files, "url", RESPONSE_ORDER, "member").select(
        "response_id",
        "member",
        F.col("previous_id").alias("previous_response_id"),
        "url",
        change_type("changed").alias("change"),
    )


def nested_archive_expand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_depth: int = 8,
    path_table: str | None = None,
) -> DataFrame:
    """Extract data files from nested archives, which the member filter would otherwise drop.

    Content is written to the ``nested_members`` table. ``member_path`` holds the member position
    at each nesting level, outermost first, e.g. ``3/0``. Entries that are unreadable, corrupt or
    nested deeper than ``max_depth`` are quarantined.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    extracted = extract_nested_members(
        _read_archives(spark, data_dir, path_table), max_depth
    )
    metadata = to_file_metadata(
        save_table(extracted, f"{output_dir}/nested_members", CHUNK_WRITE_OPTIONS)
    )
    get_quarantine(spark, output_dir).add(
        "nested_archives", filter_rejected(metadata).drop("n_bytes", "sha256")
    )
    return accepted(metadata).select(
        "response_id",
        "member_path",
        F.regexp_count("member_path", F.lit("/")).alias("depth"),
        basename("member").alias("filename"),
        "n_bytes",
        "sha256",
    )


def _store_members(archives: DataFrame, output_dir: str) -> DataFrame:
    """Extract directly to the ``members`` table and quarantine corrupt members and archives.

    A corrupt member or unreadable archive is written as a row with a reject reason and no content,
    so response bodies are read once and nothing is staged or shuffled.
    """
    chunks = save_table(
        extract_members(archives), f"{output_dir}/members", CHUNK_WRITE_OPTIONS
    )
    get_quarantine(archives.sparkSession, output_dir).add(
        "archives", get_archive_rejects(chunks)
    )
    return chunks


def _read_archives(
    spark: SparkSession, data_dir: str, path_table: str | None, *columns: str
) -> DataFrame:
    archives = filter_downloaded_archives(read_responses(spark, data_dir, path_table))
    bodies = archives.select("response_id", *columns, "content")
    return repartition_paths(bodies, bodies.count()) if path_table else bodies
