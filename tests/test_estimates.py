"""Tests that compare approximate results with exact counts."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from landfall.operators.bloom import probe_filter
from landfall.plans import estimates
from landfall.storage.versioned import read_saved_table
from tests.brute_force.common import good, group_by, infer_file_kind, month
from tests.brute_force.landing import pair, get_queued_links
from tests.support import link, load_tables, response, values, write_tables

pytestmark = pytest.mark.parametrize(
    "data_dir", ["sample", "awkward", "empty", "crowded"], indirect=True
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write input tables with cardinality high enough that no sketch stays exact."""
    urls = (
        [f"u{n}" for n in range(120_000)] + ["flood"] * 30_000 + ["one percent"] * 1530
    )
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        link_queue=[link(n, url) for n, url in enumerate(urls + ["too rare"] * 750)],
        file_ledger=[{"url": url, "display_name": "name"} for url in urls[:60_000]],
        downloads=[response(n, "a.csv", bytes(n * n % 1009)) for n in range(60_000)],
    )


def test_distinct_url_counts_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list, {("all", None, None): []})
    for row in load_tables(data_dir)["link_queue"]:
        datasource = row["datasource"]
        run_month = month(row["queued_at"])
        groups["both", datasource, run_month].append(row["url"])
        groups["datasource", datasource, None].append(row["url"])
        groups["month", None, run_month].append(row["url"])
        groups["all", None, None].append(row["url"])

    rows = estimates.approx_distinct_urls(spark, data_dir).collect()
    assert Counter(row[:3] for row in rows) == Counter(groups.keys())
    for row in rows:
        n_urls = len(set(groups[row[:3]]))
        assert row["n_rows"] == len(groups[row[:3]])
        assert abs(row["approx_urls"] - n_urls) <= max(2, 0.05 * n_urls)


def test_size_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    downloads_by_format = group_by(
        filter(good, load_tables(data_dir)["downloads"]),
        lambda r: infer_file_kind(r["url"]),
    )
    rows = estimates.approx_download_sizes(spark, data_dir).collect()
    assert sorted(row["file_format"] for row in rows) == sorted(downloads_by_format)
    for row in rows:
        sizes = sorted(
            len(download["content"])
            for download in downloads_by_format[row["file_format"]]
        )
        n, tolerance = len(sizes), 0.005 * len(sizes) + 1
        assert (row["n_responses"], row["max_bytes"]) == (n, sizes[-1])
        for quantile, size in zip((0.5, 0.9, 0.99), row[3:]):
            first_rank = bisect_left(sizes, size) + 1
            last_rank = bisect_right(sizes, size)
            assert first_rank <= last_rank
            assert first_rank - tolerance <= quantile * n <= last_rank + tolerance


def test_frequent_urls_include_all_heavy_hitters_and_exclude_rare_urls(spark, data_dir):
    counts = Counter(row["url"] for row in load_tables(data_dir)["link_queue"])
    n = counts.total()
    approx_counts = dict(values(estimates.approx_frequent_urls(spark, data_dir)))
    assert {
        url for url, count in counts.items() if count >= 0.01 * n
    } <= approx_counts.keys()
    for url, estimate in approx_counts.items():
        assert counts[url] >= 0.005 * n
        assert abs(estimate - counts[url]) <= math.ceil(0.005 * n)


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark, data_dir, out):
    tables = load_tables(data_dir)
    ledger_keys = [pair(row) for row in tables["file_ledger"] if row["url"] is not None]
    first_ids = {
        pair(row): row["link_id"] for row in reversed(get_queued_links(tables))
    }

    probed_df = estimates.approx_seen_filter(spark, data_dir, out)
    rows = probed_df.collect()
    positive_keys = {pair(row) for row in rows if row["maybe_seen"]}
    new_keys = first_ids.keys() - ledger_keys
    assert {pair(row): row["link_id"] for row in rows} == first_ids
    assert first_ids.keys() & ledger_keys <= positive_keys
    assert len(positive_keys & new_keys) <= 0.02 * len(new_keys) + 5

    files = [file for file in Path(out, "seen_filter").rglob("*") if file.is_file()]
    assert (
        sum(file.stat().st_size for file in files) <= 4 * len(ledger_keys) + 64 * 1024
    )
    bloom_filter_df = read_saved_table(spark, f"{out}/seen_filter")
    reprobed_df = probe_filter(
        probed_df, ["url", "display_name"], bloom_filter_df, into="again"
    )
    assert reprobed_df.where("again != maybe_seen").isEmpty()
