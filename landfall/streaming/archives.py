"""Extract archives as they arrive, exposing only the latest edition of each URL."""

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.names import NO_MEMBER
from landfall.operators.archives import (
    EXTRACTED_SCHEMA,
    get_archive_rejects,
    filter_downloaded_archives,
    extract_members,
    filter_intact_members,
    list_members,
)
from landfall.operators.chunks import CHUNK_WRITE_OPTIONS
from landfall.operators.joins import prefilter_by_keys, filter_by_ids
from landfall.operators.keyed import last_per_key
from landfall.operators.rejects import accepted
from landfall.operators.responses import RESPONSE_ORDER
from landfall.runtime.sizes import Measured, measured_checkpoint
from landfall.schemas import LONG, STRING, TIMESTAMP_NTZ, schema
from landfall.storage.merged import MergeOnReadTable
from landfall.storage.quarantine import Quarantine
from landfall.storage.versioned import ProgressMarker, VersionedTable
from landfall.streaming.inbox import process_available_batches, read_inbox

_EDITIONS_SCHEMA = schema(url=STRING, fetched_at=TIMESTAMP_NTZ, response_id=LONG)
_CHUNKS_SCHEMA = schema(*_EDITIONS_SCHEMA, *EXTRACTED_SCHEMA)


class EditionStore:
    """Stores the data files from the latest readable archive of each URL.

    Chunks are append-only. A small table points to each URL's current edition, so one commit to it
    atomically replaces all of a URL's files; :meth:`compact` drops the superseded chunks.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._chunks = VersionedTable(
            spark, f"{path}/chunks", _CHUNKS_SCHEMA, write_options=CHUNK_WRITE_OPTIONS
        )
        self._editions = MergeOnReadTable(
            spark, f"{path}/editions", _EDITIONS_SCHEMA, _get_latest_per_url
        )

    def newest_with(self, listing: Measured) -> DataFrame:
        """Return each URL's latest response ID across stored and newly listed readable archives."""
        stored = prefilter_by_keys(self._editions.read(), listing, ["url"])
        readable = accepted(listing.rows).select(_EDITIONS_SCHEMA.names)
        return _get_latest_per_url(stored.unionByName(readable)).select("response_id")

    def add(self, extracted: DataFrame, mark: ProgressMarker) -> DataFrame:
        """Stage a batch of extracted archives, not yet visible to readers, and return its rows."""
        commit = self._chunks.append(extracted, mark)
        return self._chunks.read_appended(after=commit.version - 1)

    def promote(self, staged: DataFrame, mark: ProgressMarker) -> None:
        """Publish the staged archives, superseding older editions of their URLs."""
        self._editions.update(staged.select(_EDITIONS_SCHEMA.names), mark)

    def has_promoted(self, mark: ProgressMarker) -> bool:
        """Return whether the batch identified by ``mark`` has been fully processed."""
        return self._editions.commit().covers(mark)

    def read(self) -> DataFrame:
        """Return the chunks of the current editions."""
        return self._current(self._chunks.read())

    def compact(self) -> DataFrame:
        """Rewrite the table without superseded editions, and return its rows."""
        if self._chunks.commit().marks != self._editions.commit().marks:
            raise RuntimeError(
                "a batch is unfinished; run the stream again before compacting"
            )
        return self._chunks.read(self._chunks.rewrite(self._current))

    def _current(self, chunks: DataFrame) -> DataFrame:
        return filter_by_ids(
            filter_intact_members(chunks), self._editions.read().select("response_id")
        )


def land_newest_editions(spark: SparkSession, inbox: str, out_dir: str) -> EditionStore:
    """Extract each new archive that is the latest readable one for its URL.

    For all other archives, only the directory is read. Unreadable archives and corrupt members of
    extracted archives are quarantined.
    """
    store = EditionStore(spark, f"{out_dir}/archives")
    quarantine = Quarantine(spark, f"{out_dir}/quarantine")

    def extract_batch(batch_df: DataFrame, mark: ProgressMarker) -> None:
        if store.has_promoted(mark):
            return
        listing = measured_checkpoint(list_members(batch_df, NO_MEMBER))
        staged = store.add(
            extract_members(filter_by_ids(batch_df, store.newest_with(listing))), mark
        )
        rejects = get_archive_rejects(listing.rows).union(get_archive_rejects(staged))
        quarantine.add("archives", rejects, mark)
        store.promote(staged, mark)

    archives = filter_downloaded_archives(read_inbox(spark, inbox, "downloads"))
    process_available_batches(
        archives.select(*_EDITIONS_SCHEMA.names, "content"),
        f"{out_dir}/progress/archives",
        extract_batch,
    )
    return store


def _get_latest_per_url(editions: DataFrame) -> DataFrame:
    return last_per_key(editions, ["url"], RESPONSE_ORDER)
