"""Tests for reports run on an input directory that also contains a lake."""

from datetime import datetime

import pytest

from landfall.plans import catalog, csv_files, downloads, queue, store, typed_tables
from landfall.plans.ingest import OVERWRITE_EXISTING_KEYS, run_ingest
from landfall.storage.lake import Locations
from landfall.tasks.entries import CHUNK_BYTES
from tests.expected import assert_exact
from tests.support import reassemble_chunks, link, load_tables, response, write_tables

RUN_TIME = datetime(2024, 5, 1)

# A two-chunk CSV with newlines in quoted fields. Only the last byte identifies it as Latin-1.
LARGE_CSV_URL = "https://x.example/long.csv"
LARGE_CSV_CONTENT = (
    b"n;note\n"
    + (b'1;"' + b"line \n" * 500 + b'"\n') * (CHUNK_BYTES // 2900)
    + b"2;\xe9"
)


@pytest.fixture(scope="module")
def folders(spark, awkward_dir, tmp_path_factory):
    """Return a directory containing a lake and a snapshot of its state as plain input tables."""
    tables = load_tables(awkward_dir)
    tables = tables | {
        "link_queue": [*tables["link_queue"], link(10**6, LARGE_CSV_URL)],
        "downloads": [
            *tables["downloads"],
            response(10**6, LARGE_CSV_URL, LARGE_CSV_CONTENT),
        ],
    }
    lake_dir = write_tables(tmp_path_factory.mktemp("live"), **tables)
    for _ in range(2):
        lake = run_ingest(
            spark,
            lake_dir,
            Locations.below(lake_dir),
            RUN_TIME,
            OVERWRITE_EXISTING_KEYS,
        )

    objects_by_key = {row["object_key"]: row for row in tables["bronze_objects"]}
    for key, content in reassemble_chunks(lake.store.chunks()).items():
        objects_by_key[key] = {
            "object_key": key,
            "modified_at": RUN_TIME,
            "content": content,
        }
    snapshot = {
        "file_ledger": [row.asDict() for row in lake.ledger.read().collect()],
        "bronze_objects": list(objects_by_key.values()),
    }
    return lake_dir, write_tables(tmp_path_factory.mktemp("plain"), **tables | snapshot)


@pytest.mark.parametrize(
    "job",
    [
        queue.new_links,
        catalog.datasource_coverage,
        downloads.dead_links,
        store.ledger_store_reconcile,
        store.bronze_monthly_growth,
        store.bronze_duplicate_files,
        store.bronze_verify_bytes,
        store.key_collisions,
        csv_files.bronze_file_profile,
        csv_files.bronze_read_records,
        csv_files.bronze_header_drift,
        typed_tables.datasource_tables,
    ],
)
def test_report_reflects_ingested_data(spark, folders, job):
    lake_dir, snapshot_dir = folders
    assert_exact(job, spark, lake_dir, expected_from=snapshot_dir)
