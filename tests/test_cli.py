"""End-to-end CLI tests, from the initial ledger import to file export."""

from pathlib import Path

import pytest

from landfall.cli import get_jobs, main
from tests.support import anchor, link, page, response, values, write_rows

A, B, C = (f"https://x.example/{name}.csv" for name in "abc")


@pytest.fixture
def input_dir(spark, tables):
    return tables(
        datasources=[{"datasource": "census", "active": True}],
        catalog_pages=[page(1, anchor(A, "pr&eacute;via") + anchor(B))],
        link_queue=[link(1, B), link(2, C)],
        downloads=[response(n, url, url.encode()) for n, url in enumerate((A, B, C))],
        legacy_ledger=[{"link": A, "display_name": "prévia"}],
    )


def test_end_to_end_from_ledger_import_to_export(input_dir, out, tmp_path, capsys):
    main(["import-ledger", f"{input_dir}/legacy_ledger.parquet", "--lake", out])
    main(["monthly", "--input", input_dir, "--lake", out, "--repair-html"])
    main(["ingest", "--input", input_dir, "--lake", out, "--run-time", "2031-02-03"])
    main(["lookup", C, "--lake", out])
    assert "2031-02-03 00:00:00|c.csv" in capsys.readouterr().out

    main(["export", str(tmp_path / "files"), "--lake", out])
    exported = Path(tmp_path, "files/bronze/portal/census").iterdir()
    assert {file.name: file.read_text() for file in exported} == {
        "b.csv": B,
        "c.csv": C,
    }


def test_run_executes_job_by_name(spark, input_dir, out):
    assert {"new_links", "archive_extract", "stream_ingest"} <= get_jobs().keys()
    assert "current_ledger" not in get_jobs()
    main(["run", "new_links", "--input", input_dir, "--save", out])
    assert values(spark.read.parquet(out), "url") == [(B,), (C,)]


def test_run_uses_given_run_time(input_dir, out, capsys):
    main(
        [
            "run",
            "first_load",
            "--input",
            input_dir,
            "--out",
            out,
            "--run-time",
            "2031-02-03",
        ]
    )
    assert "2031-02-03 00:00:00|c.csv" in capsys.readouterr().out


def test_stream_prints_stored_result(input_dir, out, tmp_path, capsys):
    write_rows(
        tmp_path / "inbox/link_queue.parquet/1.parquet", "link_queue", [link(1, C)]
    )
    args = ["stream", "work-list", "--inbox", str(tmp_path / "inbox"), "--out", out]
    with pytest.raises(SystemExit, match="needs --input"):
        main(args)
    main([*args, "--input", input_dir])
    assert C in capsys.readouterr().out


def test_ingest_reads_links_stored_by_discovery(input_dir, out, capsys):
    main(["run", "discover_links", "--input", input_dir, "--out", out])
    Path(input_dir, "catalog_pages.parquet").unlink()
    main(["ingest", "--input", input_dir, "--lake", out, "--links", f"{out}/links"])
    main(["lookup", A, "--lake", out])
    assert "|a.csv" in capsys.readouterr().out
