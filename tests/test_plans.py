"""Tests for the physical plan properties that job performance depends on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from landfall.functions.names import DATA_MEMBER
from landfall.operators.archives import PLAIN, verify_members
from landfall.operators.joins import lookup, filter_by_ids
from landfall.operators.responses import get_latest_response_ids
from landfall.plans import (
    archives,
    csv_files,
    discovery,
    downloads,
    ledger_reports,
    queue,
)
from landfall.sources.current import read_current_objects
from landfall.sources.tables import read_table
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    "job",
    [
        discovery.page_anchors,
        downloads.payload_type_mismatch,
        csv_files.bronze_file_profile,
        csv_files.bronze_read_records,
    ],
)
def test_parsing_uses_no_python_udf_or_shuffle(spark, sample_dir, job):
    # "Arrow" alone would also match the names of HTML entities in the plan's literals.
    forbidden_operators = "Exchange|Python|Pandas|InArrow|Arrow(Eval|Aggregate|Window)"
    assert not re.search(forbidden_operators, get_physical_plan(job(spark, sample_dir)))


def test_archives_are_opened_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(archives.archive_member_rules(spark, sample_dir))
    assert "Exchange" not in plan and "EqualNullSafe(status,200)" in plan


def test_plain_files_are_hashed_without_python_udf(spark, sample_dir):
    payloads = read_table(spark, sample_dir, "downloads").select(
        "url", "status", "content"
    )
    upstream_plan = get_physical_plan(
        verify_members(payloads, DATA_MEMBER, F.lit(PLAIN))
    ).split("MapInArrow")[1]
    assert "sha2(content" in upstream_plan and "null AS _1" in upstream_plan


def test_new_links_scans_two_ledger_columns_once(spark, sample_dir):
    plan = get_physical_plan(queue.new_links(spark, sample_dir))
    assert plan.count("FileScan") == 2
    assert "ReadSchema: struct<url:string,display_name:string>" in plan


def test_selecting_latest_response_ids_prunes_content_column(spark, sample_dir):
    assert "content" not in get_physical_plan(
        get_latest_response_ids(read_table(spark, sample_dir, "downloads"))
    )


def test_filter_by_ids_pushes_down_id_range_without_shuffle(spark, sample_dir):
    ids = spark.range(100, 200).toDF("response_id")
    plan = get_physical_plan(
        filter_by_ids(read_table(spark, sample_dir, "downloads"), ids)
    )
    assert (
        "GreaterThanOrEqual(response_id,100)" in plan and "hashpartitioning" not in plan
    )


def test_selecting_object_keys_prunes_content_column(spark, sample_dir):
    assert "content" not in get_physical_plan(
        read_current_objects(spark, sample_dir).select("object_key")
    )


def test_ledger_preview_avoids_global_sort(spark, sample_dir):
    plan = get_physical_plan(ledger_reports.ledger_preview(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_discover_links_uses_partition_pruning(spark, sample_dir):
    plan = get_physical_plan(discovery.discover_links(spark, sample_dir))
    assert plan.count("FileScan") == 1 and "PartitionFilters: [isnull(reason" in plan


def test_recorded_names_are_aggregated_only_for_urls_with_new_links(
    spark, sample_dir, monkeypatch
):
    captured_tables = []

    def lookup_spy(df, table, *args, **kwargs):
        captured_tables.append(table)
        return lookup(df, table, *args, **kwargs)

    monkeypatch.setattr(queue, "lookup", lookup_spy)
    renamed_links = queue.renamed_links(spark, sample_dir)
    [names_by_url] = captured_tables
    assert get_physical_plan(names_by_url).count("FileScan") == 1
    assert names_by_url.count() == renamed_links.select("url").distinct().count()
