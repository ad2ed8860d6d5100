"""The bronze store: landed files in a Parquet table partitioned by datasource."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.names import safe_folder_name
from landfall.functions.responses import fingerprint
from landfall.operators.chunks import CHUNK_WRITE_OPTIONS, describe_files
from landfall.operators.joins import hint_build_side
from landfall.operators.keyed import last_per_key
from landfall.operators.merge import merge_unique
from landfall.runtime.sizes import measured_checkpoint
from landfall.schemas import (
    BRONZE_OBJECTS_SCHEMA,
    BINARY,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    schema,
)
from landfall.sources.tables import empty_dataframe
from landfall.storage.versioned import ProgressMarker, VersionedTable
from landfall.tasks.entries import CHUNK_BYTES

# One row per landed file. The columns from ``landed_by`` to ``member`` record its lineage.
LANDINGS_SCHEMA = schema(
    object_key=STRING,
    datasource=STRING,
    filename=STRING,
    modified_at=TIMESTAMP_NTZ,
    version=LONG,
    landed_by=STRING,
    url=STRING,
    display_name=STRING,
    link_id=LONG,
    pos=INT,
    member_pos=INT,
    member=STRING,
    n_bytes=LONG,
    sha256=STRING,
)

# One row per chunk.
BRONZE_SCHEMA = schema(*LANDINGS_SCHEMA, chunk_no=INT, content=BINARY, folder=STRING)

_INVENTORY_WRITER = "store version"


class BronzeStore:
    """A file store keyed by object key. Writing an existing key replaces only that file.

    ``inherited`` holds the objects that predate the store's first write. They count as stored, but
    are read in place and never copied or modified.
    """

    def __init__(
        self, spark: SparkSession, path: str, inherited: DataFrame | None = None
    ) -> None:
        self._table = VersionedTable(
            spark, path, BRONZE_SCHEMA, ["folder"], CHUNK_WRITE_OPTIONS
        )
        self._inventory = VersionedTable(spark, f"{path}/inventory", LANDINGS_SCHEMA)
        self._inherited = (
            empty_dataframe(spark, BRONZE_OBJECTS_SCHEMA)
            if inherited is None
            else inherited
        )

    def version(self) -> int:
        """Return the number of committed writes. Each row records the version that wrote it."""
        return self._table.commit().version

    def write(self, chunks: DataFrame) -> None:
        """Append files in one commit. Each task writes a Parquet file per datasource it holds."""
        storage_columns = {
            "version": F.lit(self.version() + 1),
            "folder": safe_folder_name(F.col("datasource")),
        }
        self._table.append(chunks.withColumns(storage_columns))

    def take_inventory(self) -> None:
        """Append the metadata of files written since the last call to the inventory table.

        Metadata queries can then read that small table instead of opening every data file.
        """
        synced_version = self._inventory.commit().marks.get(_INVENTORY_WRITER, 0)
        version = self.version()
        if synced_version < version:
            new_landings = self.landings(after=synced_version).hint("rebalance")
            self._inventory.append(
                new_landings, ProgressMarker(_INVENTORY_WRITER, version)
            )

    def keys(self) -> DataFrame:
        """Return the existing object keys, including inherited ones, without reading content."""
        return (
            self.landings()
            .select("object_key")
            .union(self._inherited.select("object_key"))
        )

    def landings(self, after: int = 0) -> DataFrame:
        """Return one row per file write after the given version, without reading content."""
        inventory_commit = self._inventory.commit()
        synced_version = inventory_commit.marks.get(_INVENTORY_WRITER, 0)
        chunks = self._table.read_appended(max(after, synced_version))
        new_landings = chunks.where(F.col("chunk_no") == 0).select(
            LANDINGS_SCHEMA.names
        )
        if synced_version <= after:
            return new_landings
        return (
            self._inventory.read(inventory_commit)
            .where(F.col("version") > after)
            .union(new_landings)
        )

    def files(self, after: int = 0) -> DataFrame:
        """Return the latest file per key written after the given version, measured as stored."""
        files = describe_files(self._table.read_appended(after))
        if self.version() <= after + 1:
            return files
        return last_per_key(files, ["object_key"], ["version"])

    def chunks(self, datasource: str | None = None) -> DataFrame:
        """Return the chunks of each written file's latest version.

        Passing ``datasource`` prunes the scan to its partition.
        """
        commit = self._table.commit()
        chunks = self._table.read(commit)
        if datasource is not None:
            chunks = chunks.where(
                F.col("folder") == safe_folder_name(F.lit(datasource))
            )
            chunks = chunks.where(F.col("datasource") == datasource)
        if commit.version <= 1:
            return chunks
        versions = chunks.where(F.col("chunk_no") == 0).select("object_key", "version")
        latest_versions = versions.groupBy("object_key").agg(
            F.max("version").alias("version")
        )
        superseded = measured_checkpoint(
            versions.join(latest_versions, versions.columns, "left_anti")
        )
        return chunks.join(hint_build_side(superseded), versions.columns, "left_anti")

    def whole_objects(self) -> DataFrame:
        """Return the key, ``modified_at`` and ``content`` of every object stored in a single row.

        This covers single-chunk files and inherited objects that have not been replaced.
        """
        if not self.version():
            return self._inherited
        inherited_keys = self._inherited.select("object_key")
        superseded = measured_checkpoint(
            inherited_keys.join(self.landings(), "object_key", "left_semi")
        )
        unchanged = self._inherited.join(
            hint_build_side(superseded), "object_key", "left_anti"
        )
        return unchanged.union(
            self.chunks().where(~_is_multi_chunk()).select(unchanged.columns)
        )

    def long_files(self) -> DataFrame:
        """Return the chunks of multi-chunk files, which :meth:`whole_objects` excludes."""
        return (
            self.chunks()
            .where(_is_multi_chunk())
            .select(*BRONZE_OBJECTS_SCHEMA.names, "chunk_no")
        )

    def objects(self) -> DataFrame:
        """Return all inherited and written objects with ``modified_at``, ``n_bytes`` and ``sha256``.

        Content is read only for inherited objects, and only if their size or digest is used.
        """
        inherited = self._inherited.withColumn("body", fingerprint("content"))
        inherited = inherited.select("object_key", "modified_at", "body.*")
        if not self.version():
            return inherited
        landings = self.landings().select(*inherited.columns, "version")
        written = last_per_key(landings, ["object_key"], ["version"])
        return merge_unique(inherited, written, ["object_key"])

    def changes(self) -> DataFrame:
        """Return every object with its change type: ``added``, ``replaced`` or ``kept``."""
        written = self.files().select(
            "object_key", "url", F.struct("n_bytes", "sha256").alias("written")
        )
        inherited = self._inherited.select(
            "object_key", fingerprint("content").alias("inherited")
        )
        change_type = (
            F.when(F.col("written").isNull(), "kept")
            .when(F.col("inherited").isNull(), "added")
            .otherwise("replaced")
        )
        return (
            written.join(inherited, "object_key", "full")
            .withColumn("stored", F.coalesce("written", "inherited"))
            .select("object_key", change_type.alias("change"), "url", "stored.*")
        )


def _is_multi_chunk() -> Column:
    return F.col("n_bytes") > CHUNK_BYTES
