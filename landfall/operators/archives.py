"""Read the response bodies in a ``content`` column without shuffling them.

A binary column holds the bodies inline; a string column holds their file paths.

Every operator preserves the other input columns and returns at least one row per input row. A row
with a null ``member_pos`` represents the whole body: it has a ``reason`` if the body is unreadable,
and none if the body simply has no matching members.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall import reasons
from landfall.functions.names import ANY_MEMBER, DATA_MEMBER, file_format
from landfall.functions.responses import byte_length, is_successful_download
from landfall.operators.rejects import filter_rejected
from landfall.schemas import BINARY, INT, LONG, STRING, schema
from landfall.tasks import entries
from landfall.tasks.entries import Entry, MemberReader
from landfall.tasks.files import FileOpener
from landfall.tasks.rows import flat_map

_MEMBER_FIELDS = {
    "member_pos": INT,
    "member": STRING,
    "n_bytes": LONG,
    "reason": STRING,
}
_LISTED_SCHEMA = schema(**_MEMBER_FIELDS, packed_bytes=LONG, crc32=LONG)
_VERIFIED_SCHEMA = schema(**_MEMBER_FIELDS, sha256=STRING)
EXTRACTED_SCHEMA = schema(**_MEMBER_FIELDS, sha256=STRING, chunk_no=INT, content=BINARY)
_NESTED_SCHEMA = schema(*EXTRACTED_SCHEMA, member_path=STRING)

PLAIN, ARCHIVE = "csv", "zip"

# The columns from :func:`verify_members` that :func:`unpack_verified` requires for each file.
VERIFIED_FILE_COLUMNS = ("member_pos", "member", "n_bytes", "sha256")


def filter_downloaded_archives(downloads: DataFrame) -> DataFrame:
    """Return the successful downloads whose URL is routed to the archive branch."""
    return downloads.where(is_successful_download() & (file_format("url") == ARCHIVE))


def routed_by_url() -> Column:
    """Return a response's ingest route: ``PLAIN``, ``ARCHIVE``, or a rejection reason."""
    url_format = file_format("url")
    return (
        F.when(~is_successful_download(), reasons.BAD_STATUS)
        .when(url_format.isin(PLAIN, ARCHIVE), url_format)
        .otherwise(reasons.UNSUPPORTED_FORMAT)
    )


def list_members(
    bodies: DataFrame, rule: str = ANY_MEMBER, route: Column | None = None
) -> DataFrame:
    """List the members matching ``rule``, using metadata from the ZIP central directory."""
    return _open(bodies, rule, route, entries.describe_member, _LISTED_SCHEMA)


def verify_members(
    bodies: DataFrame, rule: str = ANY_MEMBER, route: Column | None = None
) -> DataFrame:
    """Compute the size and digest of each member matching ``rule``, or flag it as corrupt."""
    return _open(bodies, rule, route, entries.verify_member, _VERIFIED_SCHEMA)


def extract_members(bodies: DataFrame, rule: str = DATA_MEMBER) -> DataFrame:
    """Extract members matching ``rule`` as chunks. A corrupt member yields one row with no content."""
    return _open(bodies, rule, None, entries.extract_member, EXTRACTED_SCHEMA)


def unpack_verified(bodies: DataFrame) -> DataFrame:
    """Extract the verified files in each body's ``files`` array as chunks, decompressing once."""
    opener = FileOpener()

    def read_entries(content: bytes | str, files: list[dict]) -> Iterator[Entry]:
        with opener.open_body(content) as source:
            yield from entries.unpack_verified(
                source, [Entry(**file) for file in files]
            )

    passthrough_cols = _non_content_columns(bodies.drop("files"))
    return flat_map(
        bodies, read_entries, ["content", "files"], EXTRACTED_SCHEMA, passthrough_cols
    ).drop("reason")


def extract_nested_members(
    bodies: DataFrame, max_depth: int, rule: str = DATA_MEMBER
) -> DataFrame:
    """Extract the matching members of nested archives as chunks, each with its ``member_path``.

    Unlike the other operators, this returns no rows for an archive without such members.
    """
    opener = FileOpener()

    def read_entries(content: bytes | str) -> Iterator[Entry]:
        with opener.open_body(content) as source:
            yield from entries.iter_nested_entries(source, rule, max_depth)

    return flat_map(
        bodies, read_entries, ["content"], _NESTED_SCHEMA, _non_content_columns(bodies)
    )


def members(entries_df: DataFrame) -> DataFrame:
    """Return the member rows, excluding archive-level status rows."""
    return entries_df.where(F.col("member_pos").isNotNull())


def filter_intact_members(entries_df: DataFrame) -> DataFrame:
    """Return the rows of members that are not corrupt."""
    return members(entries_df).where(F.col("reason").isNull()).drop("reason")


def get_archive_rejects(
    entries_df: DataFrame, archive_col: str = "response_id"
) -> DataFrame:
    """Return unreadable archives and corrupt members, with ``archive_col`` identifying the archive."""
    return filter_rejected(entries_df).select(
        archive_col, "member_pos", "member", "reason"
    )


def _open(
    bodies: DataFrame,
    rule: str,
    route: Column | None,
    read_member: MemberReader,
    output_schema: StructType,
) -> DataFrame:
    """Open each body according to ``route``, or as an archive by default.

    A ``PLAIN`` body is treated as a single unnamed member. It is processed in the same pass as the
    archives, because a second branch would rescan the content column. Spark computes its size and
    digest natively, so only archive bytes are sent to Python.
    """
    needs_digest = "sha256" in output_schema.names
    opener = FileOpener()

    def read_entries(
        body_route: str, content: bytes | str | None, plain_metadata: dict | None
    ) -> Iterator[Entry]:
        if plain_metadata:
            yield Entry(member_pos=0, **plain_metadata)
        elif body_route not in (PLAIN, ARCHIVE):
            yield Entry(reason=body_route)
        else:
            with opener.open_body(content) as source:
                if body_route == ARCHIVE:
                    yield from entries.iter_archive_entries(source, rule, read_member)
                else:
                    yield entries.plain_file_entry(source, needs_digest)

    body_route = F.lit(ARCHIVE) if route is None else route
    is_inline = F.lit(bodies.schema["content"].dataType == BINARY)
    digest = F.when(F.lit(needs_digest), F.sha2("content", 256))
    metadata = F.struct(byte_length("content").alias("n_bytes"), digest.alias("sha256"))
    content_to_open = F.when(~is_inline | (body_route == ARCHIVE), F.col("content"))
    inputs = [
        body_route,
        content_to_open,
        F.when(is_inline & (body_route == PLAIN), metadata),
    ]
    return flat_map(
        bodies, read_entries, inputs, output_schema, _non_content_columns(bodies)
    )


def _non_content_columns(bodies: DataFrame) -> list[str]:
    return [name for name in bodies.columns if name != "content"]
