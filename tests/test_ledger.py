"""Tests for ledger writes, merges and versioning."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from landfall.operators.merge import merge_upsert, deduplicate_updates
from landfall.plans.handover import import_ledger
from landfall.schemas import LEDGER_SCHEMA, LEDGER_UPDATES_SCHEMA, LEGACY_LEDGER_SCHEMA
from landfall.sources.ledgers import read_any_ledger
from landfall.sources.tables import read_table
from landfall.storage.ledger import Ledger
from landfall.storage.versioned import ProgressMarker
from tests.support import (
    START_TIME,
    assert_same_rows,
    crash_at_commit,
    link,
    get_physical_plan,
    response,
    values,
    write_rows,
)


def record(url, filename=None, **overrides):
    return dict.fromkeys(LEDGER_SCHEMA.names) | {
        "url": url,
        "filename": filename,
        **overrides,
    }


def records(spark, *pairs):
    return spark.createDataFrame([record(*pair) for pair in pairs], LEDGER_SCHEMA)


def held(df):
    return values(df, "url", "filename")


def test_missing_ledger_reads_as_empty_and_upsert_creates_it(spark, out):
    ledger = Ledger(spark, out)
    assert not ledger.exists() and ledger.read().isEmpty()
    ledger.upsert(records(spark, ("u", "a")))
    assert held(ledger.read()) == [("u", "a")]
    assert spark.read.parquet(*ledger.read().inputFiles()).schema == LEDGER_SCHEMA


def test_create_raises_if_ledger_exists(spark, out):
    Ledger(spark, out).create(records(spark))
    with pytest.raises(FileExistsError):
        Ledger(spark, out).create(records(spark, ("u", "a")))


def test_append_preserves_existing_files_and_skips_replayed_batch(spark, out):
    ledger = Ledger(spark, out)
    initial_files = ledger.read(ledger.append(records(spark, ("u", "a")))).inputFiles()
    for _ in range(2):
        ledger.append(records(spark, ("u", "b")), ProgressMarker("loader", 0))
    assert set(initial_files) < set(ledger.read().inputFiles())
    assert held(ledger.read()) == [("u", "a"), ("u", "b")]
    assert held(ledger.read_appended(after=1)) == [("u", "b")]


def test_old_versions_stay_readable_and_failed_commit_is_not_visible(spark, out):
    ledger = Ledger(spark, out)
    ledger.create(records(spark, ("u", "a")))
    with crash_at_commit(1):
        ledger.upsert(records(spark, ("u", "lost")))
    assert held(Ledger(spark, out).read()) == [("u", "a")]

    assert ledger.upsert(records(spark, ("u", "b"))).version == 2
    assert [held(ledger.read(ledger.commit(n))) for n in (1, 2)] == [
        [("u", "a")],
        [("u", "b")],
    ]
    with pytest.raises(ValueError, match="rewritten"):
        ledger.read_appended(after=1)


def test_commit_on_stale_version_is_rejected(spark, out):
    def simulate_concurrent_write(_):
        Ledger(spark, out).append(records(spark, ("u", "theirs")))

    with pytest.raises(FileExistsError):
        Ledger(spark, out).upsert(
            records(spark, ("u", "mine")), audit=simulate_concurrent_write
        )
    assert held(Ledger(spark, out).read()) == [("u", "theirs")]


def test_url_lookup_uses_predicate_pushdown(spark, out):
    ledger = Ledger(spark, out)
    ledger.create(records(spark, ("u", "a"), ("U", "b"), (None, "c")))
    assert held(ledger.records_of("u")) == [("u", "a")]
    assert "EqualTo(url,u)" in get_physical_plan(ledger.records_of("u"))


@pytest.mark.parametrize("keys", [["url"], ["url", "filename"]])
def test_merge_matches_sequential_upserts(spark, as_if_large, keys):
    rng = random.Random(3)

    def make_random_record(display_name):
        url = rng.choice(["hot"] * 5 + [None, "", *"abcdefghijklmno"])
        return record(url, rng.choice([None, "x", "y"]), display_name=display_name)

    rows = [make_random_record("old") for _ in range(40)]
    updates = [make_random_record(f"update {n}") for n in range(40)]
    batch = [update | {"update_id": n} for n, update in enumerate(updates)]
    source = deduplicate_updates(
        spark.createDataFrame(batch + batch[:9], LEDGER_UPDATES_SCHEMA), keys
    )
    actual = merge_upsert(spark.createDataFrame(rows, LEDGER_SCHEMA), source, keys)

    for update in updates:
        matches = [
            all(row[k] == update[k] and row[k] is not None for k in keys)
            for row in rows
        ]
        rows = [update if is_match else row for row, is_match in zip(rows, matches)]
        rows += [] if any(matches) else [update]
    assert_same_rows(actual, rows)


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_reads_current_and_legacy_schemas_from_one_path(spark, out, file_format):
    timestamp_ltz = F.lit(START_TIME.isoformat()).cast("timestamp")
    legacy_df = spark.createDataFrame(
        [("v", None, None, "b", "schools")], LEGACY_LEDGER_SCHEMA
    )
    for df in (records(spark, ("u", "a")), legacy_df):
        df.withColumn("downloaded_at", timestamp_ltz).write.save(
            out, file_format, "append"
        )
    expected = [record("u", "a"), record("v", "b", datasource="schools")]
    assert_same_rows(
        read_any_ledger(spark, out, file_format),
        [r | {"downloaded_at": START_TIME} for r in expected],
    )


def test_merge_uses_one_full_scan_and_one_key_only_scan(spark, sample_dir):
    ledger = read_table(spark, sample_dir, "file_ledger")
    plan = get_physical_plan(merge_upsert(ledger, records(spark, ("u", "a")), ["url"]))
    assert (
        plan.count("FileScan") == 2
        and plan.count("ReadSchema: struct<url:string>") == 1
    )
    assert plan.count("LeftOuter") == 1


def test_ledger_import_is_incremental(spark, tmp_path, out):
    source_dir = tmp_path / "foreign 1%20"
    ledger = Ledger(spark, out)
    import_ledger(ledger, str(source_dir))
    assert ledger.read().isEmpty()

    write_rows(
        source_dir / "1.parquet", "file_ledger", [record("u", "a"), record(None)] * 2
    )
    with crash_at_commit(2):
        import_ledger(ledger, str(source_dir))
    import_ledger(ledger, str(source_dir))
    ledger.upsert(records(spark, ("u", "merged")))
    write_rows(
        source_dir / "2.parquet", "legacy_ledger", [{"link": "v", "file_name": "b"}]
    )
    for _ in range(2):
        import_ledger(ledger, str(source_dir))
    assert (
        held(ledger.read()) == [("u", "merged")] * 2 + [("v", "b")] + [(None, None)] * 2
    )
    assert sorted(file.name for file in source_dir.iterdir()) == [
        "1.parquet",
        "2.parquet",
    ]


@pytest.mark.parametrize("table", ["link_queue", None])
def test_ledger_import_fails_on_wrong_schema_or_corrupt_file(
    spark, tmp_path, out, table
):
    write_rows(tmp_path / "foreign/good.parquet", "file_ledger", [record("u")])
    if table:
        write_rows(tmp_path / "foreign/odd.parquet", table, [link(1, "u")])
    else:
        Path(tmp_path, "foreign/odd.parquet").write_bytes(
            b"not Parquet, made up for the test"
        )
    with pytest.raises(Exception, match="odd.parquet"):
        import_ledger(Ledger(spark, out), str(tmp_path / "foreign"))
    assert not Ledger(spark, out).exists()
