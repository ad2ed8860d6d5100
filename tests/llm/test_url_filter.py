import random
from dataclasses import astuple

import duckdb
import pytest

from landfall.llm.queries import URL_RULES, URL_RULES_SQL, url_report
from landfall.llm.url_filter import UrlRule, compute_host_reputations, classify_urls
from tests.llm.support import (
    collect_by_id,
    keeps_clashing_columns,
    with_conflicting_columns,
)

URL_VERDICT_CASES = {
    "https://A.Example.NET/en/1?q=/de/#top": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "http://example.net?next=/en/": ("example.net", "", None, "allow"),
    "http://example.com/de/x": ("example.com", "/de/x", "example.com/de/", "block"),
    "http://Ünet/\n/x://y.net/": ("Ünet", "/\n/x://y.net/", None, "allow"),
    "://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
    "example.net/x": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://a.net/" + "x" * 500_000: ("a.net", "/" + "x" * 500_000, "net/", "block"),
}


def pages(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def compute_host_outcomes(spark, counts):
    """Build a DataFrame of page outcomes from a mapping of host to (bad, total) page counts."""
    rows = [
        (f"://{h}/{n}", n < bad)
        for h, (bad, total) in counts.items()
        for n in range(total)
    ]
    return spark.createDataFrame([*rows, (None, None)], "url string, is_bad boolean")


def create_rules_df(spark, rows):
    return spark.createDataFrame(rows, "verdict string, host string, path string")


@pytest.mark.parametrize("as_table", [False, True])
def test_longest_matching_rule_takes_precedence(spark, as_table):
    rules = (
        create_rules_df(spark, list(map(astuple, URL_RULES))) if as_table else URL_RULES
    )
    pages_df = with_conflicting_columns(
        pages(spark, [*URL_VERDICT_CASES] * 2), "judgement", "rule"
    )
    rows = classify_urls(pages_df, compute_host_outcomes(spark, {}), rules).collect()
    assert len(rows) == 2 * len(URL_VERDICT_CASES) and all(
        map(keeps_clashing_columns, rows)
    )
    assert all(row.judgement[:4] == URL_VERDICT_CASES[row.url] for row in rows)


def test_large_blocklist_with_skewed_host_and_malformed_rules(spark, as_if_large):
    rules = [("block", "blogs.example", f"/user{n}/") for n in range(0, 4000, 2)]
    rules += [
        rules[0],
        ("allow", "blogs.example", "/user0/"),
        ("block", "all.example", None),
    ]
    rules += [("block", None, "/"), ("block", "", None), (None, "example", "/")]
    expected = {
        f"://a.blogs.example/user{n}/x": ("block", "allow")[n % 2] for n in range(4000)
    }
    expected |= {"://" + "a." * 100_000 + "all.example": "block", None: "allow"}
    classified_df = classify_urls(
        pages(spark, expected),
        compute_host_outcomes(spark, {}),
        create_rules_df(spark, rules),
    )
    assert {
        row.url: row.judgement.verdict for row in classified_df.collect()
    } == expected


@pytest.mark.parametrize(
    "outliers, expected",
    [
        (
            {},
            {
                "new.spam.example/": "block",
                "new.site2.example/": "allow",
                "new.test/": "allow",
            },
        ),
        (
            {"rotten.site2.example": (180, 200), "reformed.spam.example": (5, 300)},
            {
                "rotten.site2.example/": "block",
                "rotten.site2.example/docs/1": "allow",
                "reformed.spam.example/": "allow",
            },
        ),
    ],
    ids=["by relatives", "by own pages"],
)
def test_hosts_are_classified_by_reputation(spark, as_if_large, outliers, expected):
    counts = {f"h{n}.site{n % 10}.example": (n % 4, 20) for n in range(60)}
    counts |= {f"h{n}.spam.example": (19, 20) for n in range(8)}
    counts |= {"unlucky.site1.example": (2, 2), **outliers}
    expected = {
        "h1.spam.example/": "block",
        "unlucky.site1.example/": "allow",
        **expected,
    }
    pages_df = pages(spark, [f"://{address}" for address in expected])
    rules = [UrlRule("allow", "site2.example", "/docs/")]
    classified_df = classify_urls(pages_df, compute_host_outcomes(spark, counts), rules)
    assert {
        row.url[3:]: row.judgement.verdict for row in classified_df.collect()
    } == expected


def test_shrinkage_reduces_error_and_lower_bound_holds(spark):
    rng = random.Random(1)
    true_rates = {f"h{n}.site.example": rng.betavariate(4, 12) for n in range(400)}
    counts = {
        host: (rng.binomialvariate(10, rate), 10) for host, rate in true_rates.items()
    }
    host_parts = {
        "a.b.co.uk:80": ("b.co.uk", "co.uk"),
        "u@b.uk.": ("b.uk", "uk"),
        "10.0.0.1": ("10.0.0.1", ""),
    }
    rows = compute_host_reputations(
        compute_host_outcomes(spark, counts | dict.fromkeys(host_parts, (0, 1)))
    ).collect()
    assert {
        row.host: (row.domain, row.suffix) for row in rows if row.host in host_parts
    } == host_parts

    scored = [(row, true_rates[row.host]) for row in rows if row.host in true_rates]
    shrinkage_error = sum((row.bad_share - rate) ** 2 for row, rate in scored)
    assert shrinkage_error < 0.5 * sum(
        (row.n_bad / row.n - rate) ** 2 for row, rate in scored
    )
    assert sum(row.least_bad_share <= rate for row, rate in scored) >= 0.9 * len(scored)


def test_empty_tables(spark):
    assert (
        classify_urls(
            pages(spark, []), compute_host_outcomes(spark, {}).limit(0), URL_RULES
        ).collect()
        == []
    )
    unmatched_df = classify_urls(
        pages(spark, ["://a.net/"]),
        compute_host_outcomes(spark, {}),
        create_rules_df(spark, []),
    )
    assert [row.judgement[2:4] for row in unmatched_df.collect()] == [(None, "allow")]


def test_url_report_matches_sql_reference(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
    expected = {row[0]: row[1:] for row in connection.sql(URL_RULES_SQL).fetchall()}
    report = collect_by_id(url_report(spark, sample_dir))
    assert report.keys() == expected.keys()
    assert all(report[page_id][:3] == row[:3] for page_id, row in expected.items())
    assert all(
        report[page_id][3] == (row[3] or "allow") for page_id, row in expected.items()
    )
