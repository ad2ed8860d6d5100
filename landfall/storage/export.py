"""Export the store as plain files under stable keys, for tools that cannot read its table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall import reasons
from landfall.functions.names import is_usable_path, extract_datasource
from landfall.operators.joins import hint_build_side
from landfall.operators.merge import merge_unique
from landfall.operators.rejects import with_reason
from landfall.runtime.batches import small_batches
from landfall.runtime.folders import HadoopFolder
from landfall.runtime.sizes import measure
from landfall.runtime.workspace import checkpoint
from landfall.schemas import LONG, STRING, schema
from landfall.storage.lake import Lake
from landfall.storage.versioned import VersionedTable
from landfall.tasks.exported_files import KEPT, ExportFolder
from landfall.tasks.rows import flat_map

_MANIFEST_SCHEMA = schema(
    object_key=STRING, action=STRING, n_bytes=LONG, sha256=STRING, modified_ns=LONG
)


def export_store(lake: Lake, folder: str, datasource: str | None = None) -> DataFrame:
    """Sync all objects, or those of one datasource, to ``<folder>/<object_key>``.

    Only missing or changed files are written. Each file is written atomically, and none is
    deleted. Objects whose key is not a valid path are quarantined. Returns the manifest, stored in
    ``<folder>/_manifest``: each file's size and digest as read from the folder, and whether this
    export ``added``, ``replaced`` or ``kept`` it.
    """
    objects = lake.store.objects().drop("modified_at")
    key = F.col("object_key")
    if datasource is not None:
        objects = objects.where(extract_datasource(key) == datasource)
    objects = checkpoint(objects)
    invalid_objects = objects.where(~is_usable_path(key))
    lake.quarantine.add("export", with_reason(invalid_objects, reasons.MALFORMED_KEY))

    target = ExportFolder(HadoopFolder(objects.sparkSession, folder).uri())
    manifest = VersionedTable(
        objects.sparkSession, f"{folder}/_manifest", _MANIFEST_SCHEMA
    )
    previous_manifest = manifest.read().withColumn("action", F.lit(KEPT))
    previous_entries = previous_manifest.select(key, F.struct("*").alias("noted"))
    valid_objects = objects.where(is_usable_path(key)).join(
        previous_entries, "object_key", "left"
    )
    files = checkpoint(
        flat_map(
            valid_objects,
            target.inspect,
            [key, "sha256", "noted"],
            _MANIFEST_SCHEMA,
            [],
        )
    )

    is_unchanged = F.col("action") == KEPT
    changed_files = measure(files.where(~is_unchanged).select(key, "action"))
    if changed_files.n_rows:
        written_files = _read_export_chunks(
            lake, hint_build_side(changed_files)
        ).mapInArrow(target.write, _MANIFEST_SCHEMA)
        with small_batches(objects.sparkSession):
            files = files.where(is_unchanged).union(checkpoint(written_files))
    commit = manifest.rewrite(
        lambda _: merge_unique(previous_manifest, files, ["object_key"])
    )
    return manifest.read(commit).drop("modified_ns")


def _read_export_chunks(lake: Lake, changed_files: DataFrame) -> DataFrame:
    """Return chunks to export, co-located and sorted per file. Only large files are repartitioned."""
    whole_objects = lake.store.whole_objects().join(changed_files, "object_key")
    chunks = (
        lake.store.long_files()
        .join(changed_files, "object_key")
        .repartition("object_key")
    )
    return whole_objects.union(
        chunks.sortWithinPartitions("object_key", "chunk_no").select(
            whole_objects.columns
        )
    )
