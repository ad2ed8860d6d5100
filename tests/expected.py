"""Reference implementations (SQL or brute force) for validating jobs with exact results."""

from landfall.equivalent_sql import get_equivalent_sql
from landfall.plans import (
    archives,
    catalog,
    csv_files,
    discovery,
    downloads,
    dry_run,
    exports,
    handover,
    ingest,
    ledger_reports,
    monthly,
    queue,
    redirects,
    relanding,
    store,
    typed_tables,
)
from landfall.streaming import jobs as streams
from tests.brute_force import archives as brute_archives
from tests.brute_force import landing as brute_landing
from tests.brute_force import pages as brute_pages
from tests.brute_force import store as brute_store
from tests.support import assert_same_rows, load_tables, run_sql

SQL_CHECKED_JOBS = [
    queue.new_links,
    queue.seen_links,
    queue.new_links_by_url,
    queue.renamed_links,
    queue.link_dispatch,
    queue.cross_listed_urls,
    downloads.download_retry_outcomes,
    downloads.dead_links,
    downloads.republished_files,
    downloads.payload_type_mismatch,
    relanding.land_plain_files,
    ledger_reports.ledger_preview,
    ledger_reports.ledger_merge_changes,
    ledger_reports.ledger_history,
    ledger_reports.ingest_lag,
    store.bronze_table_write,
    store.ledger_store_reconcile,
    store.bronze_monthly_growth,
    store.bronze_duplicate_files,
    redirects.resolve_redirects,
    redirects.redirected_to_recorded,
    streams.stream_new_links,
    streams.stream_ledger_upsert,
    streams.stream_download_health,
    streams.stream_link_fulfilment,
    streams.stream_retry_bursts,
]

BRUTE_FORCE_BY_JOB = {
    discovery.page_anchors: brute_pages.page_anchors,
    discovery.discover_links: brute_pages.discover_links,
    discovery.discover_links_strict: brute_pages.discover_links_strict,
    discovery.discovery_rejects: brute_pages.discovery_rejects,
    discovery.discovery_counts: brute_pages.discovery_counts,
    discovery.page_link_lists: brute_pages.page_link_lists,
    catalog.catalog_changes: brute_pages.catalog_changes,
    catalog.link_lifetimes: brute_pages.link_lifetimes,
    catalog.withdrawn_files: brute_pages.withdrawn_files,
    catalog.datasource_coverage: brute_pages.datasource_coverage,
    streams.stream_link_catalog: brute_pages.stream_link_catalog,
    archives.archive_members: brute_archives.archive_members,
    archives.archive_extract: brute_archives.archive_extract,
    archives.archive_member_chunks: brute_archives.archive_member_chunks,
    archives.archive_member_rules: brute_archives.archive_member_rules,
    archives.archive_report: brute_archives.archive_report,
    archives.archive_yield: brute_archives.archive_yield,
    archives.archive_version_diff: brute_archives.archive_version_diff,
    archives.nested_archive_expand: brute_archives.nested_archive_expand,
    streams.stream_archive_landing: brute_archives.stream_archive_landing,
    ingest.ingest_links: brute_landing.ingest_links,
    ingest.ingest_rejects: brute_landing.ingest_rejects,
    ingest.first_load: brute_landing.first_load,
    ingest.ingest_resume: brute_landing.ingest_resume,
    ingest.ingest_overwrite: brute_landing.ingest_overwrite,
    exports.ingest_to_files: brute_landing.ingest_to_files,
    exports.export_incremental: brute_landing.export_incremental,
    handover.ingest_stored_links: brute_landing.ingest_stored_links,
    dry_run.ingest_link_outcomes: brute_landing.ingest_link_outcomes,
    monthly.monthly_bronze_run: brute_landing.monthly_bronze_run,
    monthly.monthly_run_report: brute_landing.monthly_run_report,
    relanding.prototype_ingest: brute_landing.prototype_ingest,
    relanding.repair_partial_landings: brute_landing.repair_partial_landings,
    relanding.refresh_republished_files: brute_landing.refresh_republished_files,
    queue.replay_monthly_runs: brute_landing.replay_monthly_runs,
    streams.stream_ingest: brute_landing.stream_ingest,
    csv_files.bronze_file_profile: brute_store.bronze_file_profile,
    csv_files.bronze_read_records: brute_store.bronze_read_records,
    csv_files.bronze_header_drift: brute_store.bronze_header_drift,
    typed_tables.datasource_tables: brute_store.datasource_tables,
    store.key_collisions: brute_store.key_collisions,
    store.bronze_verify_bytes: brute_store.bronze_verify_bytes,
    redirects.url_alias_groups: brute_store.url_alias_groups,
}

EXACT_JOBS = [*SQL_CHECKED_JOBS, *BRUTE_FORCE_BY_JOB]


def assert_exact(job, spark, data_dir, expected_from=None):
    assert_matches_reference(job, job(spark, data_dir), expected_from or data_dir)


def assert_matches_reference(job, actual_df, data_dir):
    if job in BRUTE_FORCE_BY_JOB:
        assert_same_rows(actual_df, BRUTE_FORCE_BY_JOB[job](load_tables(data_dir)))
    else:
        expected = run_sql(get_equivalent_sql(job), data_dir)
        assert actual_df.columns == expected.column_names
        assert_same_rows(actual_df, expected.to_pylist())
