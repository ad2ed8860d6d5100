"""Tests for Python worker memory usage when processing files. All test data is synthetic."""

import tracemalloc

import pyarrow as pa
import pytest

from landfall.operators.archives import extract_members
from landfall.storage.export import export_store
from landfall.storage.lake import Lake, Locations
from landfall.tasks.exported_files import ExportFolder
from tests.brute_force.common import compute_size_and_hash
from tests.support import (
    assert_same_rows,
    reassemble_chunks,
    settings,
    make_object_row,
    build_zip,
)

MIB = 2**20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def files():
    return {f"bronze/portal/census/{n}.csv": bytes([n]) * MIB for n in range(24)}


@pytest.mark.parametrize("own_setting", [{}, {ARROW_BATCH_BYTES_KEY: "256m"}])
def test_export_limits_arrow_batch_size(
    spark, tables, out, monkeypatch, files, own_setting
):
    write = ExportFolder.write
    total_bytes = spark.sparkContext.accumulator(0)
    n_oversized_batches = spark.sparkContext.accumulator(0)

    def track_size(batch):
        total_bytes.add(batch.nbytes)
        n_oversized_batches.add(int(batch.nbytes > 6 * MIB))
        return batch

    monkeypatch.setattr(
        ExportFolder,
        "write",
        lambda self, batches: write(self, map(track_size, batches)),
    )
    data_dir = tables(bronze_objects=[make_object_row(*file) for file in files.items()])
    lake = Lake.open(spark, Locations.below(out), inherit_from=data_dir)
    with settings(spark, own_setting):
        manifest_df = export_store(lake, f"{out}/files")
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) == own_setting.get(
            ARROW_BATCH_BYTES_KEY
        )
    expected = [
        {"object_key": key, "action": "added", **compute_size_and_hash(files[key])}
        for key in files
    ]
    assert_same_rows(manifest_df, expected)
    assert total_bytes.value // MIB == len(files)
    assert n_oversized_batches.value == 0


def test_export_writes_files_without_copying_the_batch(tmp_path, files):
    rows = [
        {"object_key": key, "action": "added", "content": files[key]} for key in files
    ]
    batch = pa.RecordBatch.from_pylist(rows)
    tracemalloc.start()
    try:
        list(ExportFolder(str(tmp_path)).write(iter([batch])))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert {key: (tmp_path / key).read_bytes() for key in files} == files
    assert peak_bytes < 4 * MIB


def test_archive_extraction_limits_arrow_batch_size(spark, monkeypatch, files):
    archives_df = spark.createDataFrame(
        [(build_zip(*files.items()),)], "content binary"
    )
    map_in_arrow = type(archives_df).mapInArrow
    n_oversized_batches = spark.sparkContext.accumulator(0)

    def track_size(batch):
        n_oversized_batches.add(int(batch.nbytes > 6 * MIB))
        return batch

    def map_with_size_tracking(df, func, schema):
        return map_in_arrow(df, lambda batches: map(track_size, func(batches)), schema)

    monkeypatch.setattr(type(archives_df), "mapInArrow", map_with_size_tracking)
    assert reassemble_chunks(extract_members(archives_df), "member") == files
    assert n_oversized_batches.value == 0
