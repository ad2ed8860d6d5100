"""Tests for writing, reading and exporting the bronze store. All test data is synthetic."""

import random
from pathlib import Path

import pytest

from landfall.operators import records
from landfall.plans import csv_files
from landfall.plans.outputs import get_quarantine
from landfall.plans.store import bronze_table_write
from landfall.plans.typed_tables import datasource_tables
from landfall.schemas import BRONZE_OBJECTS_SCHEMA, INT, schema
from landfall.storage.bronze import BronzeStore
from landfall.storage.export import export_store
from landfall.storage.lake import Lake, Locations
from landfall.storage.versioned import read_saved_table
from landfall.tasks.entries import CHUNK_BYTES
from tests.brute_force import store as brute_store
from tests.brute_force.common import compute_size_and_hash
from tests.support import (
    assert_same_rows,
    at,
    reassemble_chunks,
    make_object_row,
    values,
)

DATASOURCES = [
    "census",
    "Census",
    "007",
    "..",
    "a=b%2F",
    " ",
    "saúde",
    "x" * 300,
    "null",
]
FILENAMES = ["a.csv", "..", "_a", "a:b", "a\\b", "é 1%20.csv", "y" * 300]
FILES = {
    f"bronze/portal/{d}/{f}": f"{d}/{f}".encode()
    for d in DATASOURCES
    for f in FILENAMES
} | {
    "bronze/portal/census/empty": b"",
    "bronze/portal/census/large": bytes(range(256)) * (CHUNK_BYTES // 200),
}


def objects(files):
    return [make_object_row(key, content) for key, content in files.items()]


@pytest.fixture
def packed(spark, tables, out):
    bronze_table_write(
        spark, tables(bronze_objects=objects(FILES | {"stray": b""})), out
    )
    return BronzeStore(spark, f"{out}/bronze")


def test_round_trip_preserves_file_names_and_contents(packed):
    assert reassemble_chunks(packed.chunks()) == FILES
    assert_same_rows(
        packed.files().select("datasource", "filename", "n_bytes", "sha256"),
        [
            {
                "datasource": key.split("/")[2],
                "filename": key.split("/")[3],
                **compute_size_and_hash(content),
            }
            for key, content in FILES.items()
        ],
    )


def test_datasource_read_prunes_other_partitions(packed, out):
    for file in Path(out, "bronze").rglob("*.parquet"):
        if file.parent.name != "folder=census":
            file.write_bytes(b"unreadable on purpose")
    expected = {key: content for key, content in FILES.items() if "/census/" in key}
    assert reassemble_chunks(packed.chunks("census")) == expected


def test_inventory_lists_keys_without_reading_data_files(packed, out):
    for _ in range(2):
        packed.take_inventory()
    for file in Path(out, "bronze").glob("write=*/*/*.parquet"):
        file.write_bytes(b"unreadable on purpose")
    assert sorted(key for (key,) in values(packed.keys())) == sorted(FILES)


def test_incremental_write_ingests_only_changed_files(spark, packed, tables, out):
    key = "bronze/portal/census/a.csv"
    rows = [row for row in objects(FILES | {"stray": b""}) if row["object_key"] != key]
    rows.append(make_object_row(key, b"changed") | {"modified_at": at(1)})
    assert bronze_table_write(spark, tables(bronze_objects=rows), out).count() == len(
        FILES
    )
    assert values(packed.landings(after=1), "object_key") == [(key,)]
    assert reassemble_chunks(packed.chunks()) == FILES | {key: b"changed"}
    rejected_df = get_quarantine(spark, out).read("objects")
    assert values(rejected_df, "object_key", "reason") == [("stray", "malformed_key")]


def list_exported_files(export_dir):
    return {
        str(file.relative_to(export_dir)): file
        for file in export_dir.glob("bronze/*/*/*")
    }


def test_export_preserves_keys_and_writes_only_changes(
    spark, packed, tables, tmp_path, out
):
    lake = Lake.open(spark, Locations.below(out))
    target = tmp_path / "export 100%20"
    exportable = {
        key: data for key, data in FILES.items() if ".." not in key and len(key) < 300
    }
    assert set(values(export_store(lake, str(target)), "action")) == {("added",)}
    assert {
        key: file.read_bytes() for key, file in list_exported_files(target).items()
    } == exportable
    quarantined_keys = {
        key for (key,) in values(lake.quarantine.read("export"), "object_key")
    }
    assert quarantined_keys == FILES.keys() - exportable.keys()

    def get_mtimes():
        return {
            key: file.stat().st_mtime_ns
            for key, file in list_exported_files(target).items()
        }

    before = get_mtimes()
    assert set(values(export_store(lake, str(target)), "action")) == {("kept",)}
    assert get_mtimes() == before

    names = "a.csv", "_a", "n", "large"
    changed, unchanged, new, corrupted = (
        f"bronze/portal/census/{name}" for name in names
    )
    incoming_files = {changed: b"changed", unchanged: FILES[unchanged], new: b""}
    incoming_rows = [row | {"modified_at": at(1)} for row in objects(incoming_files)]
    bronze_table_write(spark, tables(bronze_objects=incoming_rows), out)
    (target / corrupted).write_bytes(b"spoiled on purpose")
    actions = dict(
        values(export_store(lake, str(target), "census"), "object_key", "action")
    )
    written = {changed: "replaced", new: "added", corrupted: "replaced"}
    assert actions == dict.fromkeys(exportable, "kept") | written
    assert {
        key for key, mtime in get_mtimes().items() if mtime != before.get(key)
    } == written.keys()
    on_disk = {
        key: file.read_bytes() for key, file in list_exported_files(target).items()
    }
    assert on_disk == exportable | incoming_files


def test_datasource_table_merges_columns_by_name_and_infers_types(spark, tables, out):
    files = {
        "2022.csv": "Ano;Nota Média;_origin\n2022;7,5;x\nragged\n;-1;\n".encode(
            "latin-1"
        ),
        "2023.csv": '"a.b`c",nota média,ANO\n007,8.25,2023\n'.encode(),
        "twice.csv": b"a;A\n1;2",
        "empty.csv": b"",
        "deep/er.csv": b"a;b\n1;2",
    }
    data_dir = tables(
        bronze_objects=objects(
            {f"bronze/portal/census/{name}": files[name] for name in files}
        )
    )
    for _ in range(2):
        datasource_tables(spark, data_dir, out)
    census_df = read_saved_table(spark, f"{out}/tables/census")
    assert census_df.dtypes[:-1] == [
        ("_origin", "string"),
        ("a.b`c", "bigint"),
        ("ano", "bigint"),
        ("nota média", "double"),
    ]
    assert set(census_df.collect()) == {
        ("x", None, 2022, 7.5, ("bronze/portal/census/2022.csv", 1)),
        (None, None, None, -1.0, ("bronze/portal/census/2022.csv", 3)),
        (None, 7, 2023, 8.25, ("bronze/portal/census/2023.csv", 1)),
    }
    assert values(
        get_quarantine(spark, out).read("records"), "record_no", "reason"
    ) == [
        (0, "bad_header"),
        (0, "bad_header"),
        (0, "malformed_key"),
        (2, "ragged_record"),
    ]


def test_binary_objects_are_quarantined(spark, tables, out):
    data_dir = tables(bronze_objects=objects({"a.csv": b"h\n1", "b.csv": b"h\n\x00"}))
    assert values(
        csv_files.bronze_read_records(spark, data_dir, out), "object_key"
    ) == [("a.csv",)]
    rejected_df = get_quarantine(spark, out).read("objects")
    assert values(rejected_df, "object_key", "reason") == [("b.csv", "binary_content")]


def generate_random_objects():
    rng = random.Random(7)
    tokens = [bytes([byte]) for byte in b'aB ;;,|\t"""\r\n\n'] + [
        "ÉΣİ\x85\U0001f4c1".encode()
    ]
    rare_tokens = [
        b"\xef\xbb\xbf",
        b"\xe9",
        b"\xf0",
        b"\xed\xa0\x80",
        b"\xc0\xaf",
        b"\xf4\x90\x80\x80",
    ]
    lengths = [*(rng.randrange(30) for _ in range(4000)), 90_000, 90_000]
    contents = [
        b"".join(rng.choices(tokens * 9 + rare_tokens, k=length)) for length in lengths
    ]
    contents += [b'h\n"' + b'x""\n' * 200_000, b"h\n" + b'"x";' * 200_000]
    return objects(
        {f"bronze/portal/d{n % 3}/{n}.csv": c for n, c in enumerate(contents)}
    )


@pytest.mark.parametrize(
    "job", ["bronze_file_profile", "bronze_read_records", "bronze_header_drift"]
)
def test_csv_jobs_match_python_reference_on_random_bytes(spark, tables, job):
    rows = {"bronze_objects": generate_random_objects()}
    actual_df = getattr(csv_files, job)(spark, tables(**rows))
    assert_same_rows(actual_df, getattr(brute_store, job)(rows))


def test_block_splitting_preserves_records(spark, tables):
    rows = {"bronze_objects": generate_random_objects()}
    actual_df = csv_files.bronze_read_records(
        spark, tables(**rows), large_file_bytes=10
    )
    assert_same_rows(actual_df, brute_store.bronze_read_records(rows))


def test_large_file_is_parsed_across_multiple_partitions(spark, tables, as_if_large):
    line = b"a;" + b"b" * 97 + b"\n"
    data_dir = tables(
        bronze_objects=objects({"a.csv": line * (csv_files.LARGE_FILE_BYTES // 99)})
    )
    parsed_df = csv_files.bronze_read_records(spark, data_dir)
    assert parsed_df.selectExpr("spark_partition_id()").distinct().count() > 4


def test_block_splitting_keeps_most_blocks_in_their_source_partition(
    spark, monkeypatch
):
    monkeypatch.setattr(records, "_RECORDS_PER_BLOCK", 2)
    block, chunk_size = b'a;"b\n""c"\r\n' * 2, 221
    [file] = objects({"a.csv": block * 120})
    chunks = [
        file
        | {
            "chunk_no": n,
            "content": file["content"][n * chunk_size : (n + 1) * chunk_size],
        }
        for n in range(12)
    ]
    chunks_rdd = spark.sparkContext.parallelize(chunks, len(chunks))
    chunks_df = spark.createDataFrame(
        chunks_rdd, schema(*BRONZE_OBJECTS_SCHEMA, chunk_no=INT)
    )
    blocks_df = records.split_into_blocks(chunks_df)
    rows = sorted(
        blocks_df.selectExpr("block_no", "content", "spark_partition_id()").collect()
    )
    assert [row[:2] for row in rows] == [(n, block) for n in range(120)]
    moved_blocks = [
        n for n, _, partition_id in rows if partition_id != n * len(block) // chunk_size
    ]
    assert len(moved_blocks) <= len(chunks) + 1


def test_chunked_read_matches_whole_file_read(spark, monkeypatch):
    monkeypatch.setattr(records, "_RECORDS_PER_BLOCK", 2)
    prefixes = [b"a;b\n", b'\xef\xbb\xbf"a\n",b\r\n', b"\n\na|b"]
    samples = enumerate(generate_random_objects()[:400])
    whole_files = [
        row | {"content": prefixes[n % 3] + row["content"] * 3} for n, row in samples
    ]
    chunks = [
        row | {"chunk_no": offset // 8, "content": row["content"][offset : offset + 8]}
        for row in whole_files
        for offset in range(0, len(row["content"]), 8)
    ]
    chunks_df = spark.createDataFrame(
        chunks, schema(*BRONZE_OBJECTS_SCHEMA, chunk_no=INT)
    )
    blocks_df = records.split_into_blocks(chunks_df)
    records_df = (
        records.read_block_records(blocks_df).where("record_no > 0").drop("names")
    )
    assert_same_rows(
        records_df, brute_store.bronze_read_records({"bronze_objects": whole_files})
    )
    expected_df = records.describe_texts(
        spark.createDataFrame(whole_files, BRONZE_OBJECTS_SCHEMA)
    )
    assert values(records.describe_blocks(blocks_df)) == values(expected_df)
