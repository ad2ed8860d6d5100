import re
from html.parser import HTMLParser
from itertools import accumulate, groupby, pairwise

from tests.brute_force.common import group_by, infer_file_kind, month, select_columns


class _AnchorParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.html = html
        self.line_starts = [0, *accumulate(len(line) + 1 for line in html.split("\n"))]
        self.opened = None
        self.found = []

    def here(self):
        line, column = self.getpos()
        return self.line_starts[line - 1] + column

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            href = next((value or "" for name, value in attrs if name == "href"), None)
            self.opened = href, self.here() + len(self.get_starttag_text())

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        if tag == "a" and self.opened:
            href, start = self.opened
            self.found.append((href, self.html[start : self.here()]))
            self.opened = None


def anchors(html):
    parser = _AnchorParser(html or "")
    parser.feed(html or "")
    return parser.found


def matches(page):
    """Return the page's ZIP and CSV links as (pos, url, name), with None for a missing name."""
    results = []
    for pos, (href, inner) in enumerate(
        anchors(page["html"]) if page["status"] == 200 else []
    ):
        if match := re.search(r"https.*.zip|https.*.csv", href or ""):
            _, bracket, rest = inner.rpartition("\n")[2].partition(">")
            results.append(
                (
                    pos,
                    match[0],
                    inner if "\n" not in inner else rest if bracket else None,
                )
            )
    return results


def links(page):
    return [link for link in matches(page) if link[2] is not None]


def extract_link_records(pages):
    return [
        {
            "fetch_id": page["fetch_id"],
            "pos": pos,
            "datasource": page["datasource"],
            "url": url,
            "display_name": name,
        }
        for page in sorted(pages, key=lambda page: page["fetch_id"])
        for pos, url, name in links(page)
    ]


def get_display_names_by_url(page):
    return {url: name for _, url, name in reversed(links(page))}


def group_pages_by_url(pages):
    sorted_pages = sorted(
        pages, key=lambda page: (page["fetched_at"], page["fetch_id"])
    )
    return group_by(sorted_pages, lambda page: page["page_url"]).values()


def get_snapshot_histories(t):
    return group_pages_by_url(
        p for p in t["catalog_pages"] if p["status"] == 200 and p["html"] is not None
    )


def filter_by_active_datasource(t, pages):
    active = {row["datasource"] for row in t["datasources"] if row["active"]}
    return [page for page in pages if page["datasource"] in active]


def current(t):
    return [history[-1] for history in group_pages_by_url(t["catalog_pages"])]


def page_anchors(t):
    for page in t["catalog_pages"]:
        for pos, (href, inner) in enumerate(anchors(page["html"])):
            yield {
                "fetch_id": page["fetch_id"],
                "pos": pos,
                "href": href,
                "inner_html": inner,
            }


def discover_links(t):
    return extract_link_records(t["catalog_pages"])


def discover_links_strict(t):
    for page in t["catalog_pages"]:
        failed_pos = next((pos for pos, _, name in matches(page) if name is None), None)
        verdict = "ok" if failed_pos is None else "no_display_name"
        yield {
            "fetch_id": page["fetch_id"],
            "verdict": verdict if page["status"] == 200 else "bad_status",
            "failed_pos": failed_pos,
            "n_released": len(links(page)) if failed_pos is None else 0,
        }


def discovery_rejects(t):
    for page in t["catalog_pages"]:
        rejects = [] if page["status"] == 200 else [(-1, None, "bad_status")]
        for pos, url, name in matches(page):
            if name is None:
                rejects.append((pos, url, "no_display_name"))
            elif infer_file_kind(url) == "unsupported":
                rejects.append((pos, url, "unsupported_format"))
        for pos, url, reason in rejects:
            yield {
                "fetch_id": page["fetch_id"],
                "pos": pos,
                "datasource": page["datasource"],
                "url": url,
                "reason": reason,
            }


def discovery_counts(t):
    pages_by_run = group_by(
        t["catalog_pages"], lambda p: (p["datasource"], month(p["fetched_at"]))
    )
    for (datasource, run_month), pages in pages_by_run.items():
        urls = [link["url"] for link in extract_link_records(pages)]
        yield {
            "datasource": datasource,
            "run_month": run_month,
            "n_pages": len(pages),
            "n_failed": sum(page["status"] != 200 for page in pages),
            "n_empty": sum(page["status"] == 200 and not links(page) for page in pages),
            "n_links": len(urls),
            "n_urls": len(set(urls)),
        }


def page_link_lists(t):
    for page in filter_by_active_datasource(t, current(t)):
        if page["status"] == 200:
            page_links = links(page)
            _, url, name = page_links[1] if len(page_links) > 1 else (None, None, None)
            yield {
                **select_columns(page, "page_url", "fetch_id", "datasource"),
                "n_links": len(page_links),
                "urls": [link[1] for link in page_links],
                "picked_url": url,
                "picked_name": name,
            }


def catalog_changes(t):
    for history in get_snapshot_histories(t):
        for old_page, new_page in pairwise(history):
            old_names = get_display_names_by_url(old_page)
            new_names = get_display_names_by_url(new_page)
            for url in old_names.keys() | new_names.keys():
                if old_names.get(url) != new_names.get(url):
                    change_type = "renamed" if url in new_names else "removed"
                    yield {
                        "fetch_id": new_page["fetch_id"],
                        "url": url,
                        "page_url": new_page["page_url"],
                        "change": change_type if url in old_names else "added",
                        "old_name": old_names.get(url),
                        "new_name": new_names.get(url),
                    }


def link_lifetimes(t):
    for history in get_snapshot_histories(t):
        snapshots = [get_display_names_by_url(page) for page in history]
        times = [page["fetched_at"] for page in history] + [None]
        for url in set().union(*snapshots):
            flags = enumerate(url in names for names in snapshots)
            for is_listed, run in groupby(flags, key=lambda flag: flag[1]):
                indices = [i for i, _ in run]
                if is_listed:
                    yield {
                        "page_url": history[0]["page_url"],
                        "url": url,
                        "first_fetch_id": history[indices[0]]["fetch_id"],
                        "listed_from": times[indices[0]],
                        "listed_until": times[indices[-1] + 1],
                        "n_snapshots": len(indices),
                    }


def withdrawn_files(t):
    occurrences = [
        (url, page["fetched_at"], page is history[-1])
        for history in get_snapshot_histories(t)
        for page in history
        for url in get_display_names_by_url(page)
    ]
    records = group_by(t["file_ledger"], lambda row: row["url"])
    for url, group in group_by(occurrences, lambda occurrence: occurrence[0]).items():
        if url in records and not any(is_current for _, _, is_current in group):
            times = [
                row["downloaded_at"] for row in records[url] if row["downloaded_at"]
            ]
            yield {
                "url": url,
                "last_listed_at": max(fetched_at for _, fetched_at, _ in group),
                "last_downloaded_at": max(times, default=None),
            }


def datasource_coverage(t):
    recorded = {row["url"] for row in t["file_ledger"]}
    recorded |= {row["link"] for row in t["legacy_ledger"]}
    pages = group_by(
        (history[-1] for history in get_snapshot_histories(t)),
        lambda p: p["datasource"],
    )
    for row in t["datasources"]:
        urls = {link["url"] for link in extract_link_records(pages[row["datasource"]])}
        yield {
            **select_columns(row, "datasource", "active"),
            "n_pages": len(pages[row["datasource"]]),
            "n_listed": len(urls),
            "n_recorded": len(urls & recorded),
            "n_pending": len(urls - recorded),
            "coverage": len(urls & recorded) / len(urls) if urls else None,
        }


def stream_link_catalog(t):
    occurrences = [
        (page["datasource"], url, page["fetched_at"], page["fetch_id"], name)
        for page in t["catalog_pages"]
        for url, name in get_display_names_by_url(page).items()
    ]
    for (datasource, url), group in group_by(
        sorted(occurrences), lambda x: x[:2]
    ).items():
        yield {
            "datasource": datasource,
            "url": url,
            "display_name": group[-1][4],
            "first_seen_at": group[0][2],
            "last_seen_at": group[-1][2],
            "n_fetches": len(group),
        }
