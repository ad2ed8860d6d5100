"""Tests for archive extraction, using synthetic archives that include deliberately corrupt ones."""

import hashlib
import io
import random
import zipfile
from pathlib import Path

import pytest

from landfall.functions.names import DATA_MEMBER
from landfall.operators.archives import extract_members, list_members
from landfall.plans import archives
from landfall.plans.drop_folder import ingest_folder
from landfall.plans.outputs import get_quarantine
from landfall.sources.drop_folder import read_drop_folder
from landfall.storage.versioned import read_saved_table
from landfall.tasks import entries
from landfall.tasks.entries import CHUNK_BYTES
from tests.support import reassemble_chunks, response, values, build_zip

URL = "https://x.example/a.zip"
LARGE_CONTENT = random.Random(0).randbytes(1000) * (2 * CHUNK_BYTES // 1000 + 1)


def create_bodies_df(spark, *contents):
    return spark.createDataFrame(list(enumerate(contents)), "id int, content binary")


def digest(content):
    return hashlib.sha256(content).hexdigest()


def nested(depth):
    inner_members = [("in.zip", nested(depth - 1))] if depth else []
    return build_zip(("a.csv", b"a"), *inner_members)


def test_chunks_reassemble_into_original_members(spark):
    files = {
        "large.csv": LARGE_CONTENT,
        "exact.csv": LARGE_CONTENT[:CHUNK_BYTES],
        "empty.csv": b"",
    }
    chunks_df = extract_members(create_bodies_df(spark, build_zip(*files.items())))
    assert reassemble_chunks(chunks_df, "member") == files
    assert values(chunks_df, "member", "chunk_no", "sha256") == [
        ("empty.csv", 0, digest(b"")),
        ("exact.csv", 0, digest(files["exact.csv"])),
        ("large.csv", 0, digest(LARGE_CONTENT)),
        ("large.csv", 1, None),
        ("large.csv", 2, None),
    ]


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_corrupt_member_does_not_affect_other_members(spark, method):
    content = build_zip(
        ("bad.csv", LARGE_CONTENT[:5000]),
        ("good.csv", b"ok"),
        damage=[0],
        method=method,
    )
    assert values(
        extract_members(create_bodies_df(spark, content)), "member", "content", "reason"
    ) == [
        ("bad.csv", None, "damaged_member"),
        ("good.csv", b"ok", None),
    ]


def test_names_without_utf8_flag_are_decoded_as_cp437(spark):
    content = build_zip(("a#o.csv", b""), ("ação.csv", b"")).replace(
        b"a#o", "aço".encode("cp437")
    )
    members_df = list_members(create_bodies_df(spark, content))
    assert values(members_df, "member_pos", "member") == [
        (0, "aço.csv"),
        (1, "ação.csv"),
    ]


def test_corrupt_member_content_is_not_stored(spark, tables, out, tmp_path):
    members = ("large.csv", LARGE_CONTENT), ("../../escape.csv", b"ok")
    content = build_zip(*members, damage=[0], method=zipfile.ZIP_STORED)
    data_dir = tables(
        downloads=[response(1, URL, content), response(2, URL, b"no archive")]
    )
    archives.archive_extract(spark, data_dir, out)

    stored_df = read_saved_table(spark, f"{out}/members").dropna(subset="content")
    assert values(stored_df, "member", "content") == [("../../escape.csv", b"ok")]
    assert not list(tmp_path.rglob("escape.csv"))
    assert values(get_quarantine(spark, out).read("archives")) == [
        (1, 0, "large.csv", "damaged_member"),
        (2, None, None, "corrupt_archive"),
    ]


def test_inventory_quarantines_unreadable_archives(spark, tables, out):
    data_dir = tables(downloads=[response(1, URL, b""), response(2, URL, build_zip())])
    assert archives.archive_members(spark, data_dir, out).isEmpty()
    rejects_df = get_quarantine(spark, out).read("archives")
    assert values(rejects_df, "response_id", "reason") == [(1, "corrupt_archive")]


def test_nested_extraction_stops_at_depth_eight(spark, tables, out):
    rows = [
        response(1, URL, nested(10)),
        response(2, URL, build_zip(("in.zip", b"no archive"))),
    ]
    members_df = archives.nested_archive_expand(spark, tables(downloads=rows), out)
    assert values(members_df, "depth", "member_path") == [
        (n, "1/" * n + "0") for n in range(1, 9)
    ]
    assert values(
        get_quarantine(spark, out).read("nested_archives"), "member_path", "reason"
    ) == [
        ("0", "corrupt_archive"),
        ("/".join("1" * 9), "nested_too_deep"),
    ]


def test_nested_files_are_stored_intact(spark, tables, out):
    files = {"large.csv": LARGE_CONTENT, "empty.txt": b""}
    inner_zip = build_zip(
        *files.items(), ("bad.csv", b"bad"), damage=[2], method=zipfile.ZIP_STORED
    )
    data_dir = tables(
        downloads=[
            response(1, URL, build_zip(("top.csv", b"top"), ("in.zip", inner_zip)))
        ]
    )
    members_df = archives.nested_archive_expand(spark, data_dir, out)
    assert values(members_df, "member_path", "sha256") == [
        ("1/0", digest(LARGE_CONTENT)),
        ("1/1", digest(b"")),
    ]
    stored_df = read_saved_table(spark, f"{out}/nested_members").dropna(
        subset="content"
    )
    assert reassemble_chunks(stored_df, "member") == files


class ByteCountingStream(io.BytesIO):
    n_read = 0

    def read(self, size=-1):
        data = super().read(size)
        self.n_read += len(data)
        return data


@pytest.mark.parametrize("depth", [1, 2])
def test_bytes_read_scale_linearly_with_nested_archive_size(monkeypatch, depth):
    monkeypatch.setattr(entries, "CHUNK_BYTES", 20_000)

    def measure_read_amplification(n_members):
        files = {
            f"{n}.csv": random.Random(n).randbytes(50_000) for n in range(n_members)
        }
        content = build_zip(*files.items())
        for _ in range(depth):
            content = build_zip(("in.zip", content))
        source = ByteCountingStream(content)
        extracted = dict.fromkeys(files, b"")
        for entry in entries.iter_nested_entries(source, DATA_MEMBER, max_depth=8):
            extracted[entry.member] += entry.content
        assert extracted == files
        return source.n_read / len(content)

    assert all(
        measure_read_amplification(n_members) < 2.1 + 2 * depth
        for n_members in (10, 40, 160)
    )


@pytest.fixture
def drop(tmp_path):
    def create_drop_folder(files):
        folder = tmp_path / "drop box"
        folder.mkdir()
        for name, content in files.items():
            (folder / name).parent.mkdir(parents=True, exist_ok=True)
            (folder / name).write_bytes(content)
        return str(folder)

    return create_drop_folder


def test_drop_folder_ingests_valid_files_and_quarantines_rejects(spark, drop, out):
    folder = drop(
        {
            "a 100%20.csv": b"a",
            "empty.csv": b"",
            "b.zip": build_zip(
                ("d/x.csv", b"x"), ("y.pdf", b"y"), ("z.txt", b"zzzz"), damage=[2]
            ),
            "empty.zip": b"",
            "B.CSV": b"B",
            "2023/05/c.csv": b"c",
            "other.bin": b"neither format",
            ".uploading.csv": b"",
            "_uploading.csv": b"half",
        }
    )
    assert values(ingest_folder(spark, folder, out)) == [
        ("2023/05/c.csv", 0, "c.csv", 1, digest(b"c")),
        ("B.CSV", 0, "B.CSV", 1, digest(b"B")),
        ("a 100%20.csv", 0, "a 100%20.csv", 1, digest(b"a")),
        ("b.zip", 0, "x.csv", 1, digest(b"x")),
        ("empty.csv", 0, "empty.csv", 0, digest(b"")),
    ]
    assert values(
        get_quarantine(spark, out).read("archives"), "drop_name", "reason"
    ) == [
        ("b.zip", "damaged_member"),
        ("empty.zip", "corrupt_archive"),
    ]
    assert values(
        get_quarantine(spark, out).read("dropped_files"), "drop_name", "reason"
    ) == [
        (".uploading.csv", "unfinished_upload"),
        ("_uploading.csv", "unfinished_upload"),
        ("other.bin", "unsupported_format"),
    ]


def test_rerun_ingests_only_new_and_modified_files(spark, drop, out):
    initial_files = {
        "a.csv": b"a",
        "same.csv": b"s",
        "mended.zip": b"cut",
        "broken.zip": b"cut",
    }
    folder = drop(initial_files | {"spoiled.zip": build_zip(("d.csv", b"dddd"))})
    ingest_folder(spark, folder, out)
    updates = {
        "a.csv": b"dropped again",
        "b.csv": b"bb",
        "mended.zip": build_zip(("c.csv", b"ccc")),
    }
    for name, content in (updates | {"spoiled.zip": b"cut"}).items():
        Path(folder, name).write_bytes(content)
    ingested = values(ingest_folder(spark, folder, out), "filename", "n_bytes")
    assert ingested == [
        ("a.csv", 13),
        ("b.csv", 2),
        ("c.csv", 3),
        ("d.csv", 4),
        ("same.csv", 1),
    ]
    processed = values(
        read_saved_table(spark, f"{out}/members").where("run = 1"), "drop_name"
    )
    assert processed == [("a.csv",), ("b.csv",), ("mended.zip",), ("spoiled.zip",)]
    rejects = values(get_quarantine(spark, out).read("archives"), "drop_name")
    assert rejects == [("broken.zip",), ("mended.zip",), ("spoiled.zip",)]


def test_empty_drop_folder(spark, drop):
    assert ingest_folder(spark, drop({})).isEmpty()


def test_large_drop_folder_files_are_split_across_tasks(spark, drop):
    members = {f"m{n}.csv": LARGE_CONTENT[n : n + 900] for n in range(12)}
    files = {
        "plain.csv": LARGE_CONTENT,
        "many.zip": build_zip(*members.items()),
        "cut.zip": LARGE_CONTENT[:5000],
    }
    chunks_df = read_drop_folder(spark, drop(files), portion_bytes=2000)

    csv_df = chunks_df.where("drop_name = 'plain.csv'")
    assert reassemble_chunks(csv_df, "drop_name") == {"plain.csv": LARGE_CONTENT}
    assert values(csv_df.where("chunk_no = 0"), "n_bytes", "sha256") == [
        (len(LARGE_CONTENT), digest(LARGE_CONTENT))
    ]
    assert values(chunks_df.where("drop_name = 'cut.zip'"), "reason") == [
        ("corrupt_archive",)
    ]
    extracted_df = chunks_df.where("drop_name = 'many.zip'")
    assert reassemble_chunks(extracted_df, "member") == members
    assert len(set(extracted_df.selectExpr("spark_partition_id()").collect())) > 1


def test_drop_folder_archive_larger_than_one_read_request(spark, drop):
    members = {"a.csv": LARGE_CONTENT, "b.csv": b"b"}
    folder = drop(
        {"stored.zip": build_zip(*members.items(), method=zipfile.ZIP_STORED)}
    )
    assert reassemble_chunks(read_drop_folder(spark, folder), "member") == members
