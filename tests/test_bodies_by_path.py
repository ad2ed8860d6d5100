"""Tests for ingesting from a downloads table that stores file paths instead of inline content."""

import shutil
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from landfall.operators.archives import (
    VERIFIED_FILE_COLUMNS,
    unpack_verified,
    verify_members,
)
from landfall.operators.bodies import get_bodies_to_unpack
from landfall.operators.landing import LandingRules
from landfall.plans import archives, dry_run, relanding
from landfall.plans.ingest import LANDED_COLUMNS, run_ingest
from landfall.runtime.sizes import measured_checkpoint
from landfall.storage.lake import Locations
from tests.brute_force import landing as brute_landing
from tests.expected import assert_matches_reference
from tests.support import (
    assert_same_rows,
    reassemble_chunks,
    link,
    load_tables,
    response,
    build_zip,
)

RUN_TIME = datetime(2024, 5, 1)


def write_bodies_as_files(data_dir, target_dir):
    shutil.copytree(data_dir, target_dir)
    downloads = pq.read_table(target_dir / "downloads.parquet")
    paths = []
    for index, content in enumerate(downloads["content"].to_pylist()):
        file = target_dir / f"body 100%20#{index}"
        file.write_bytes(content or b"")
        paths.append(
            None if content is None else ("", "file:", "file://")[index % 3] + str(file)
        )
    path_table = downloads.drop_columns("content").append_column(
        "path", pa.array(paths, pa.string())
    )
    pq.write_table(path_table, target_dir / "downloads.parquet")
    return str(target_dir)


def run_ingest_by_path(spark, data_dir, out):
    rules = LandingRules(path_table=f"{data_dir}/downloads.parquet")
    return run_ingest(spark, data_dir, Locations.below(out), RUN_TIME, rules)


def test_ingest_by_path_matches_reference(spark, awkward_dir, tmp_path, out):
    data_dir = write_bodies_as_files(awkward_dir, tmp_path / "copy")
    lake = run_ingest_by_path(spark, data_dir, out)
    expected = brute_landing.ingest_links(load_tables(awkward_dir))
    assert_same_rows(lake.store.files().select(*LANDED_COLUMNS), expected)


@pytest.mark.parametrize(
    "job",
    [
        archives.archive_extract,
        archives.nested_archive_expand,
        dry_run.ingest_link_outcomes,
        relanding.repair_partial_landings,
    ],
)
def test_jobs_with_path_table_match_reference(spark, awkward_dir, tmp_path, job):
    data_dir = write_bodies_as_files(awkward_dir, tmp_path / "copy")
    actual_df = job(spark, data_dir, path_table=f"{data_dir}/downloads.parquet")
    assert_matches_reference(job, actual_df, awkward_dir)


def test_missing_file_fails_run_instead_of_rejecting_link(spark, tables, tmp_path, out):
    url = "https://x.example/a.zip"
    inline_dir = tables(
        link_queue=[link(1, url)], downloads=[response(1, url, build_zip())]
    )
    data_dir = write_bodies_as_files(inline_dir, tmp_path / "copy")
    next(tmp_path.glob("copy/body*")).unlink()
    with pytest.raises(Exception, match="FileNotFoundError"):
        run_ingest_by_path(spark, data_dir, out)


def test_skipped_link_body_is_not_opened(spark, tables, tmp_path, out):
    url = "https://x.example/a.zip"
    rows = {
        "link_queue": [link(1, url)],
        "file_ledger": [{"url": url, "display_name": "name"}],
    }
    inline_dir = tables(downloads=[response(1, url, build_zip())], **rows)
    data_dir = write_bodies_as_files(inline_dir, tmp_path / "copy")
    next(tmp_path.glob("copy/body*")).unlink()
    assert run_ingest_by_path(spark, data_dir, out).quarantine.read("ingest").isEmpty()


def test_large_archive_is_extracted_by_multiple_tasks(spark, tmp_path):
    members = {f"m{n}.csv": bytes([n]) * 1000 for n in range(12)}
    (tmp_path / "a.zip").write_bytes(build_zip(*members.items()))
    responses_df = spark.createDataFrame(
        [(1, str(tmp_path / "a.zip"))], ["response_id", "content"]
    )
    manifest_df = (
        verify_members(responses_df)
        .groupBy("response_id", F.lit("census").alias("datasource"))
        .agg(
            F.collect_list(F.struct(*VERIFIED_FILE_COLUMNS)).alias("files"),
            F.sum("n_bytes").alias("n"),
        )
    )
    manifest_checkpoint = measured_checkpoint(
        manifest_df, range_of="response_id", total_of="n"
    )
    chunks_df = unpack_verified(
        get_bodies_to_unpack(responses_df, manifest_checkpoint, task_bytes=2500)
    )
    assert reassemble_chunks(chunks_df, "member") == members
    assert len(set(chunks_df.selectExpr("spark_partition_id()").collect())) > 1
