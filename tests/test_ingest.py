"""Tests for ingest writes to the bronze store, ledger and quarantine. All data is synthetic."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from landfall.operators.bodies import BODIES_PER_SPLIT, TARGET_FILE_BYTES
from landfall.operators.joins import BROADCAST_LIMIT_KEY
from landfall.operators.landing import LandingRules, plan_landing
from landfall.operators.rejects import RejectedInputError
from landfall.operators.skip import queued_links, find_unrecorded_links
from landfall.plans.ingest import ingest, ingest_queue, run_ingest
from landfall.plans.monthly import run_monthly
from landfall.plans.outputs import get_quarantine
from landfall.plans.relanding import (
    prototype_ingest,
    refresh_republished_files,
    repair_partial_landings,
)
from landfall.sources.tables import read_table
from landfall.storage.bronze import BronzeStore
from landfall.storage.lake import Lake, Locations
from landfall.tasks.entries import CHUNK_BYTES
from tests.support import (
    anchor,
    at,
    reassemble_chunks,
    crash_at_commit,
    link,
    page,
    get_physical_plan,
    response,
    settings,
    find_shuffles_with_column,
    make_object_row,
    values,
    build_zip,
)

MAY = datetime(2024, 5, 1)
JUNE = datetime(2024, 6, 1)
CSV, ZIP, OLD, DEAD = (
    f"https://x.example/{name}" for name in ("a.csv", "b.zip", "o.csv", "d.csv")
)
CENSUS_PREFIX = "bronze/portal/census/"
ZIP_MEMBERS = {f"m{n}.csv": bytes([n]) * n for n in range(8)}

INPUT_ROWS = {
    "link_queue": [link(1, CSV), link(2, ZIP), link(3, OLD), link(4, DEAD)],
    "downloads": [
        response(1, CSV, b"plain"),
        response(2, ZIP, build_zip(*ZIP_MEMBERS.items(), ("d/o.csv", b"rival"))),
        response(3, OLD, b"newer"),
        response(4, DEAD, b"gone", status=404),
    ],
    "file_ledger": [{"url": OLD, "display_name": "name", "filename": "o.csv"}],
    "bronze_objects": [make_object_row(f"{CENSUS_PREFIX}o.csv", b"old")],
}
EXPECTED_LANDED_FILES = {
    CENSUS_PREFIX + name: data
    for name, data in {**ZIP_MEMBERS, "a.csv": b"plain"}.items()
}


def assert_run_is_complete(lake):
    assert reassemble_chunks(lake.store.chunks()) == EXPECTED_LANDED_FILES
    assert lake.store.landings().count() == len(EXPECTED_LANDED_FILES)
    ledger_rows = values(lake.ledger.read(), "url", "filename")
    assert ledger_rows == [(CSV, "a.csv"), (ZIP, "m7.csv"), (OLD, "o.csv")]
    assert values(lake.quarantine.read("ingest"), "link_id", "member", "reason") == [
        (2, "d/o.csv", "key_exists"),
        (4, None, "bad_status"),
    ]


def test_ingest_is_idempotent(spark, tables, out):
    data_dir = tables(**INPUT_ROWS)
    for _ in range(2):
        assert_run_is_complete(run_ingest(spark, data_dir, Locations.below(out), MAY))


@pytest.mark.parametrize(
    "commit", [1, 2, 3, 4], ids=["quarantine", "wave 1", "wave 2", "ledger"]
)
def test_rerun_recovers_from_crash_at_any_commit(spark, tables, out, commit):
    data_dir = tables(**INPUT_ROWS)
    locations = Locations.below(out)
    with crash_at_commit(commit):
        run_ingest(spark, data_dir, locations, MAY, LandingRules(waves=2))

    crashed_lake = Lake.open(spark, locations, inherit_from=data_dir)
    committed = reassemble_chunks(crashed_lake.store.chunks())
    assert values(crashed_lake.ledger.read(), "url") == [(OLD,)]
    assert committed.items() <= EXPECTED_LANDED_FILES.items()
    assert (bool(committed), committed == EXPECTED_LANDED_FILES) == (
        commit > 2,
        commit > 3,
    )

    assert_run_is_complete(run_ingest(spark, data_dir, locations, MAY))


def test_next_run_records_files_landed_by_crashed_run(spark, tables, out):
    with crash_at_commit(3):
        run_ingest(spark, tables(**INPUT_ROWS), Locations.below(out), MAY)
    lake = run_ingest(
        spark, tables(**INPUT_ROWS | {"link_queue": []}), Locations.below(out), JUNE
    )
    assert values(lake.ledger.records_of(ZIP), "filename", "downloaded_at") == [
        ("m7.csv", MAY)
    ]


def test_resumed_run_does_not_reprocess_landed_downloads(spark, tables, out):
    with crash_at_commit(3):
        run_ingest(spark, tables(**INPUT_ROWS), Locations.below(out), MAY)
    corrupt_rows = [
        row | {"content": b"spoiled on purpose"} for row in INPUT_ROWS["downloads"]
    ]
    data_dir = tables(**INPUT_ROWS | {"downloads": corrupt_rows})
    assert_run_is_complete(run_ingest(spark, data_dir, Locations.below(out), MAY))


def test_resumed_overwrite_counts_each_file_once(spark, tables, out):
    data_dir = tables(**INPUT_ROWS)
    rules = LandingRules(overwrite=True)
    lake = Lake.open(spark, Locations.below(out), inherit_from=data_dir)
    with crash_at_commit(3):
        ingest_queue(spark, data_dir, lake, MAY, rules)
    recorded_keys = values(
        ingest_queue(spark, data_dir, lake, MAY, rules), "object_key"
    )
    assert recorded_keys == [
        (key,) for key in sorted([*EXPECTED_LANDED_FILES, f"{CENSUS_PREFIX}o.csv"])
    ]


def test_task_retries_do_not_lose_or_duplicate_data(spark, tables, out):
    @F.udf("boolean")
    def fail_first_attempt(_):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")
        return True

    data_dir = tables(**INPUT_ROWS)
    queue, downloads = (
        read_table(spark, data_dir, name).where(fail_first_attempt("url"))
        for name in ("link_queue", "downloads")
    )
    lake = Lake.open(spark, Locations.below(out), inherit_from=data_dir)
    ingest(
        find_unrecorded_links(queued_links(queue), lake.ledger.read()),
        downloads,
        lake,
        MAY,
    )
    assert_run_is_complete(lake)


def build_landing_chunks(spark, tables, sizes):
    urls = [f"https://x.example/{size}.zip" for size in sizes]
    archives = [build_zip((f"{size}.csv", b"x" * size)) for size in sizes]
    data_dir = tables(
        link_queue=[link(n, url) for n, url in enumerate(urls)],
        downloads=[response(n, url, archives[n]) for n, url in enumerate(urls)],
    )
    queue, downloads, objects = (
        read_table(spark, data_dir, name)
        for name in ("link_queue", "downloads", "bronze_objects")
    )
    plan = plan_landing(queued_links(queue), downloads, objects, LandingRules())
    [chunks] = plan.waves(downloads, 1)
    return chunks


@pytest.mark.parametrize(
    "sizes", [[1], [TARGET_FILE_BYTES], [1, 2, 3, TARGET_FILE_BYTES]]
)
def test_shuffle_is_limited_to_small_payloads_before_extraction(spark, tables, sizes):
    chunks = build_landing_chunks(spark, tables, sizes)
    assert "Exchange" not in get_physical_plan(chunks).split("MapInArrow")[0]
    shuffles = find_shuffles_with_column(chunks, "content")
    n_small = len(set(sizes) - {TARGET_FILE_BYTES})
    assert len(shuffles) == bool(n_small)
    assert all(f" <= {n_small - 1})" in shuffle for shuffle in shuffles)
    assert values(chunks.where("chunk_no = 0"), "n_bytes") == [
        (size,) for size in sizes
    ]


def test_payloads_are_shuffled_once_when_broadcast_is_disabled(
    spark, tables, as_if_large
):
    chunks = build_landing_chunks(spark, tables, [1, 2, 3])
    assert len(
        find_shuffles_with_column(chunks, "content")
    ) == 1 and "Broadcast" not in get_physical_plan(chunks)
    assert reassemble_chunks(chunks, "member") == {
        f"{size}.csv": b"x" * size for size in (1, 2, 3)
    }


def test_payloads_are_shuffled_once_when_only_routes_can_be_broadcast(
    spark, tables, as_if_large
):
    with settings(spark, {BROADCAST_LIMIT_KEY: "100"}):
        chunks = build_landing_chunks(spark, tables, [1, 2, 3])
    [shuffle] = find_shuffles_with_column(chunks, "content")
    assert shuffle.startswith("Exchange hashpartitioning(route")
    assert reassemble_chunks(chunks, "member") == {
        f"{size}.csv": b"x" * size for size in (1, 2, 3)
    }


def test_only_skewed_datasource_is_written_by_multiple_tasks(
    spark, tables, out, as_if_large
):
    urls = {n: f"https://x.example/{n}.csv" for n in range(8 * BODIES_PER_SPLIT)}
    data_dir = tables(
        link_queue=[
            link(n, urls[n], datasource="hot" if n % 20 else "rare") for n in urls
        ],
        downloads=[response(n, urls[n], b"") for n in urls],
    )
    # This broadcast threshold fits the routing table but no wider table.
    with settings(spark, {BROADCAST_LIMIT_KEY: str(32 * len(urls))}):
        lake = run_ingest(spark, data_dir, Locations.below(out), MAY)
    assert lake.store.keys().count() == len(urls)
    file_counts = Counter(
        file.parent.name for file in Path(out, "bronze").rglob("*.parquet")
    )
    assert file_counts["folder=hot"] >= 4 and file_counts["folder=rare"] == 1


def test_composite_ledger_key_keeps_one_record_per_file(spark, tables, out):
    rules = LandingRules(ledger_keys=("url", "filename"))
    lake = run_ingest(spark, tables(**INPUT_ROWS), Locations.below(out), MAY, rules)
    assert values(lake.ledger.records_of(ZIP), "filename") == [
        (name,) for name in ZIP_MEMBERS
    ]


def test_missing_ledger_and_store_are_treated_as_empty(spark, tables, out):
    data_dir = tables(**INPUT_ROWS)
    Path(data_dir, "file_ledger.parquet").unlink()
    Path(data_dir, "bronze_objects.parquet").unlink()
    lake = run_ingest(spark, data_dir, Locations.below(out), MAY)
    assert reassemble_chunks(lake.store.chunks()) == EXPECTED_LANDED_FILES | {
        f"{CENSUS_PREFIX}o.csv": b"rival"
    }


def test_corrupt_ledger_fails_the_run(spark, tables, out):
    data_dir = tables(**INPUT_ROWS)
    Path(data_dir, "file_ledger.parquet").write_bytes(
        b"not Parquet, made up for the test"
    )
    with pytest.raises(Exception, match="file_ledger"):
        run_ingest(spark, data_dir, Locations.below(out), MAY)
    assert Lake.open(spark, Locations.below(out)).store.version() == 0


def test_strict_mode_fails_on_rejected_input_before_landing(spark, tables, out):
    with pytest.raises(RejectedInputError, match="bad_status"):
        run_ingest(
            spark,
            tables(**INPUT_ROWS),
            Locations.below(out),
            MAY,
            LandingRules(strict=True),
        )
    assert Lake.open(spark, Locations.below(out)).store.version() == 0


def test_overwrite_replaces_all_chunks_of_target_file_only(spark, tables, out):
    locations = Locations.below(out)
    large_response = response(5, CSV, b"x" * (CHUNK_BYTES + 1))
    data_dir = tables(
        **INPUT_ROWS | {"downloads": [*INPUT_ROWS["downloads"], large_response]}
    )
    lake = run_ingest(spark, data_dir, locations, MAY)
    assert (
        reassemble_chunks(lake.store.chunks())[f"{CENSUS_PREFIX}a.csv"]
        == large_response["content"]
    )

    overrides = {
        "link_queue": [link(9, CSV, "new")],
        "downloads": [response(9, CSV, b"short")],
    }
    data_dir = tables(**INPUT_ROWS | overrides)
    lake = run_ingest(spark, data_dir, locations, JUNE, LandingRules(overwrite=True))
    assert reassemble_chunks(lake.store.chunks()) == EXPECTED_LANDED_FILES | {
        f"{CENSUS_PREFIX}a.csv": b"short"
    }
    assert values(lake.ledger.records_of(CSV), "display_name", "downloaded_at") == [
        ("new", JUNE)
    ]


def test_republished_file_is_reingested_once(spark, tables, out):
    record = {
        "url": CSV,
        "display_name": "name",
        "datasource": "census",
        "downloaded_at": at(1),
    }
    responses = [
        response(1, CSV, b"old"),
        response(2, CSV, b"new"),
        response(3, CSV, None, 503),
    ]
    data_dir = tables(downloads=responses, file_ledger=[record])
    for expected_count in (1, 0):
        assert (
            refresh_republished_files(spark, data_dir, out, MAY).count()
            == expected_count
        )
    lake = Lake.open(spark, Locations.below(out))
    assert reassemble_chunks(lake.store.chunks()) == {f"{CENSUS_PREFIX}a.csv": b"new"}
    assert values(lake.ledger.read(), "display_name", "downloaded_at") == [
        ("name", MAY)
    ]


def test_refresh_does_not_overwrite_file_from_another_url(spark, tables, out):
    other_url = "https://x.example/other.zip"
    common_fields = {"datasource": "census", "downloaded_at": at(1)}
    new_zip = build_zip(
        *[(name, b"new") for name in ("own.csv", "README.txt", "added.csv")]
    )
    data_dir = tables(
        downloads=[
            response(1, ZIP, build_zip(("own.csv", b"old"))),
            response(2, ZIP, new_zip),
        ],
        file_ledger=[
            {"url": ZIP, "filename": "own.csv", **common_fields},
            {"url": other_url, "filename": "README.txt", **common_fields},
        ],
        bronze_objects=[
            make_object_row(CENSUS_PREFIX + name, b"old")
            for name in ("own.csv", "README.txt")
        ],
    )
    landed_files = refresh_republished_files(spark, data_dir, out, MAY)
    assert values(landed_files, "filename") == [("added.csv",), ("own.csv",)]
    rejects = get_quarantine(spark, out).read("republished")
    assert values(rejects, "member", "reason") == [("README.txt", "key_exists")]


def test_each_refresh_updates_all_datasources_sharing_a_url(spark, tables, out):
    datasources = ("census", "schools")
    names = ("a.csv", "b.csv")
    records = [
        {"url": ZIP, "datasource": name, "downloaded_at": at(1)} for name in datasources
    ]
    responses = [response(1, ZIP, build_zip())]
    for response_id, fetched_at, run_time in [
        (2, at(2), MAY),
        (3, datetime(2024, 5, 9), JUNE),
    ]:
        new_zip = build_zip(*[(name, b"%d" % response_id) for name in names])
        responses.append(response(response_id, ZIP, new_zip, fetched_at=fetched_at))
        data_dir = tables(downloads=responses, file_ledger=records)
        refresh_republished_files(spark, data_dir, out, run_time)
    lake = Lake.open(spark, Locations.below(out))
    keys = [
        f"bronze/portal/{datasource}/{name}"
        for datasource in datasources
        for name in names
    ]
    assert reassemble_chunks(lake.store.chunks()) == dict.fromkeys(keys, b"3")
    assert values(lake.ledger.read(), "datasource", "downloaded_at") == [
        (datasource, JUNE) for datasource in datasources
    ]


def test_monthly_run_continues_on_error_and_counts_all_failures(spark, tables, out):
    names = ["census", "dead", "down", "quiet", "other"]
    pages = [
        page(1, anchor(CSV) + anchor(OLD) + anchor(ZIP, "\nnameless") + anchor(ZIP)),
        page(2, None, datasource="down", status=None),
        page(3, anchor(ZIP), datasource="other"),
        page(
            4, anchor(DEAD) + anchor("https://x.example/never.csv"), datasource="dead"
        ),
    ]
    datasource_rows = [{"datasource": name, "active": False} for name in names]
    data_dir = tables(**INPUT_ROWS, datasources=datasource_rows, catalog_pages=pages)
    report = values(run_monthly(spark, data_dir, Locations.below(out), MAY, names[:4]))
    assert report == [
        ("census", 3, 0, 1, 1, 9, 33),
        ("dead", 2, 0, 2, 0, 0, 0),
        ("down", 0, 1, 0, 0, 0, 0),
        ("quiet", 0, 0, 0, 0, 0, 0),
    ]
    discovery_rejects, ingest_rejects = map(
        get_quarantine(spark, out).read, ("discovery", "ingest")
    )
    assert values(discovery_rejects, "fetch_id", "reason") == [
        (1, "no_display_name"),
        (2, "bad_status"),
    ]
    assert (
        sum(sum(row[2:5]) for row in report)
        == discovery_rejects.count() + ingest_rejects.count()
    )


def test_repair_lands_only_missing_files(spark, tables, out):
    data_dir = tables(
        downloads=INPUT_ROWS["downloads"],
        file_ledger=[{"url": ZIP, "datasource": "census"}],
        bronze_objects=[
            make_object_row(CENSUS_PREFIX + name, b"kept") for name in ZIP_MEMBERS
        ],
    )
    assert values(repair_partial_landings(spark, data_dir, out), "member") == [
        ("d/o.csv",)
    ]
    assert repair_partial_landings(spark, data_dir, out).isEmpty()
    written_chunks = BronzeStore(spark, Locations.below(out).store).chunks()
    assert reassemble_chunks(written_chunks) == {f"{CENSUS_PREFIX}o.csv": b"rival"}


def test_prototype_keeps_last_file_on_key_collision(spark, tables, out):
    content = build_zip(
        ("a/x.csv", b"first"), ("y.txt", b"dropped"), ("b/x.csv", b"second")
    )
    data_dir = tables(
        catalog_pages=[
            page(1, anchor(CSV) + anchor(ZIP)),
            page(2, anchor(ZIP) + anchor(CSV)),
        ],
        downloads=[
            response(1, ZIP, content, status=206),
            response(2, CSV, b"no archive"),
        ],
    )
    Path(data_dir, "legacy_ledger.parquet").unlink()
    assert values(prototype_ingest(spark, data_dir, out), "link", "file_name") == [
        (ZIP, "x.csv")
    ]
    written_chunks = BronzeStore(spark, Locations.below(out).store).chunks()
    assert reassemble_chunks(written_chunks) == {f"{CENSUS_PREFIX}x.csv": b"second"}
    rejects = get_quarantine(spark, out).read("prototype")
    assert values(rejects, "url", "reason") == [
        (CSV, "corrupt_archive"),
        (ZIP, "overwritten"),
    ]
