from collections import Counter

from tests.brute_force import pages
from tests.brute_force.common import (
    RUN_TIME,
    basename,
    good,
    group_by,
    intact,
    build_object_key,
    infer_file_kind,
    get_latest_responses,
    compute_size_and_hash,
    month,
    offered,
    select_columns,
    group_responses_by_url,
    unzip,
)


def get_queued_links(t):
    return sorted(
        {row["link_id"]: row for row in t["link_queue"]}.values(), key=link_id
    )


def link_id(link):
    return link["link_id"]


def pair(row):
    return row["url"], row["display_name"]


def run(t, links, overwrite=False, should_skip=lambda key, url: False):
    """Ingest links sequentially. Return landed files by object key and ledger records by URL."""
    seen = {pair(row) for row in t["file_ledger"]}
    existing_keys = {row["object_key"] for row in t["bronze_objects"]}
    latest = get_latest_responses(t["downloads"])
    files, records = {}, {}
    for link in links:
        if pair(link) in seen:
            continue
        seen.add(pair(link))
        for member in intact(offered(latest.get(link["url"]))):
            key = build_object_key(link["datasource"], member.name)
            if key in existing_keys and not overwrite or should_skip(key, link["url"]):
                continue
            existing_keys.add(key)
            files[key] = {
                "object_key": key,
                "datasource": link["datasource"],
                "filename": basename(member.name),
                "url": link["url"],
                **compute_size_and_hash(member.data),
            }
            records[link["url"]] = {
                **select_columns(link, "url", "display_name"),
                "source": "portal",
                "downloaded_at": RUN_TIME,
                **select_columns(files[key], "filename", "datasource"),
            }
    return files, records


def merged(ledger, records, merge_key):
    existing_keys = {row[merge_key] for row in ledger}
    inserted = [
        record for value, record in records.items() if value not in existing_keys
    ]
    return [records.get(row[merge_key], row) for row in ledger] + inserted


def ingest_links(t):
    return run(t, get_queued_links(t))[0].values()


def first_load(t):
    return run({**t, "file_ledger": [], "bronze_objects": []}, get_queued_links(t))[
        1
    ].values()


def ingest_resume(t):
    files, records = run(t, get_queued_links(t))
    for file in files.values():
        yield {
            **select_columns(file, "object_key", "url", "n_bytes", "sha256"),
            "ledger_filename": records[file["url"]]["filename"],
            "recorded_at": RUN_TIME,
        }


def ingest_rejects(t):
    outcomes = {row["link_id"]: row["outcome"] for row in ingest_link_outcomes(t)}
    existing_keys = {row["object_key"] for row in t["bronze_objects"]}
    seen = set()
    latest = get_latest_responses(t["downloads"])
    for link in get_queued_links(t):
        outcome = outcomes[link["link_id"]]
        files = offered(latest.get(link["url"]))
        reject = {
            **select_columns(link, "link_id", "url"),
            "member_pos": None,
            "object_key": None,
        }
        if outcome in ("seen", "repeat"):
            continue
        if (link["url"], link["datasource"]) in seen:
            yield {**reject, "reason": "duplicate_link"}
            continue
        seen.add((link["url"], link["datasource"]))
        if not files:
            yield {**reject, "reason": outcome}
        for member in files:
            key = build_object_key(link["datasource"], member.name)
            if member.data is None or key in existing_keys:
                reason = "damaged_member" if member.data is None else "key_exists"
                yield {
                    **reject,
                    "member_pos": member.pos,
                    "object_key": key,
                    "reason": reason,
                }
            else:
                existing_keys.add(key)


def ingest_overwrite(t):
    store = {
        row["object_key"]: {
            "change": "kept",
            "url": None,
            **compute_size_and_hash(row["content"]),
        }
        for row in t["bronze_objects"]
    }
    for key, file in run(t, get_queued_links(t), overwrite=True)[0].items():
        change = "replaced" if key in store else "added"
        store[key] = {
            "change": change,
            **select_columns(file, "url", "n_bytes", "sha256"),
        }
    return [{"object_key": key, **state} for key, state in store.items()]


def get_object_metadata(t):
    return {
        row["object_key"]: compute_size_and_hash(row["content"])
        for row in t["bronze_objects"]
    }


def exported(before, t, landed_files):
    after = get_object_metadata(t) | {
        key: select_columns(f, "n_bytes", "sha256") for key, f in landed_files.items()
    }
    for key, file in after.items():
        parts = key.split("/")
        valid_parts = [
            p for p in parts if 0 < len(p.encode()) < 256 and p not in (".", "..")
        ]
        if (
            key.startswith("bronze/portal/")
            and len(parts) == len(valid_parts) == 4
            and "\0" not in key
        ):
            action = (
                "added"
                if key not in before
                else "kept" if before[key] == file else "replaced"
            )
            yield {"object_key": key, "action": action, **file}


def ingest_to_files(t):
    return exported({}, t, run(t, get_queued_links(t))[0])


def export_incremental(t):
    return exported(
        get_object_metadata(t), t, run(t, get_queued_links(t), overwrite=True)[0]
    )


def ingest_stored_links(t):
    recorded = set(map(pair, t["file_ledger"]))
    links_by_pair = group_by(pages.extract_link_records(t["catalog_pages"]), pair)
    links = [group[0] for key, group in links_by_pair.items() if key not in recorded]
    source_links = group_by(links, lambda link: (link["url"], link["datasource"]))
    for key, file in run(t, links)[0].items():
        yield {
            "object_key": key,
            **select_columns(
                source_links[file["url"], file["datasource"]][0], "fetch_id", "pos"
            ),
            **select_columns(
                file, "datasource", "url", "filename", "n_bytes", "sha256"
            ),
        }


def ledger_takeover(t):
    migrated_ledger = t["file_ledger"] + [
        {
            "url": row["link"],
            "display_name": row["display_name"],
            "source": None,
            "downloaded_at": row["downloaded_at"],
            "filename": row["file_name"],
            "datasource": row["database"],
        }
        for row in t["legacy_ledger"]
    ]
    return merged(
        migrated_ledger,
        run({**t, "file_ledger": migrated_ledger}, get_queued_links(t))[1],
        "url",
    )


def monthly_bronze_run(t):
    links = pages.extract_link_records(
        pages.filter_by_active_datasource(t, pages.current(t))
    )
    return merged(t["file_ledger"], run(t, links)[1], "url")


def monthly_run_report(t):
    current_pages = pages.filter_by_active_datasource(t, pages.current(t))
    links = [
        link | {"link_id": i}
        for i, link in enumerate(pages.extract_link_records(current_pages))
    ]
    files = group_by(run(t, links)[0].values(), lambda f: f["datasource"])
    reject_counts = Counter(
        (
            links[reject["link_id"]]["datasource"],
            "link" if reject["member_pos"] is None else "file",
        )
        for reject in ingest_rejects({**t, "link_queue": links})
    )
    for name in (row["datasource"] for row in t["datasources"] if row["active"]):
        datasource_pages = [
            page for page in current_pages if page["datasource"] == name
        ]
        n_links = len(pages.extract_link_records(datasource_pages))
        n_missing_names = (
            sum(len(pages.matches(page)) for page in datasource_pages) - n_links
        )
        yield {
            "datasource": name,
            "n_links": n_links,
            "n_failed_pages": sum(page["status"] != 200 for page in datasource_pages),
            "n_rejected_links": n_missing_names + reject_counts[name, "link"],
            "n_refused_files": reject_counts[name, "file"],
            "n_files": len(files[name]),
            "n_bytes": sum(file["n_bytes"] for file in files[name]),
        }


def stream_ingest(t):
    return run(
        t,
        pages.extract_link_records(
            pages.filter_by_active_datasource(t, t["catalog_pages"])
        ),
    )[0].values()


def ingest_link_outcomes(t):
    recorded = {pair(row) for row in t["file_ledger"]}
    processed = set()
    latest = get_latest_responses(t["downloads"])
    for link in get_queued_links(t):
        response, files = latest.get(link["url"]), []
        if pair(link) in recorded:
            outcome = "seen"
        elif pair(link) in processed:
            outcome = "repeat"
        elif response is None:
            outcome = "no_response"
        elif not good(response):
            outcome = "bad_status"
        elif infer_file_kind(link["url"]) == "unsupported":
            outcome = "unsupported_format"
        elif (
            infer_file_kind(link["url"]) == "zip" and unzip(response["content"]) is None
        ):
            outcome = "corrupt_archive"
        else:
            files = offered(response)
            outcome = "accepted" if intact(files) else "no_data"
        processed.add(pair(link))
        yield {
            **select_columns(link, "link_id", "url"),
            "outcome": outcome,
            "n_files": len(intact(files)),
            "n_damaged": len(files) - len(intact(files)),
        }


def prototype_ingest(t):
    latest = get_latest_responses(t["downloads"])
    records = {}
    for page in sorted(pages.current(t), key=lambda page: page["fetch_id"]):
        for _, url, name in pages.links(page)[1:2]:
            members = intact(unzip(latest[url]["content"])) if url in latest else []
            csv_names = [
                m.name for m in members if ".csv" in m.name and not m.name.endswith("/")
            ]
            if csv_names:
                records[url] = {
                    "link": url,
                    "display_name": name,
                    "downloaded_at": RUN_TIME,
                    "file_name": basename(csv_names[0]),
                    "database": page["datasource"],
                }
    return merged(t["legacy_ledger"], records, "link")


def repair_partial_landings(t):
    latest = get_latest_responses(filter(good, t["downloads"]))
    existing_keys = {row["object_key"] for row in t["bronze_objects"]}
    recorded = {(row["url"], row["datasource"]) for row in t["file_ledger"]}
    for url, datasource in sorted(
        r for r in recorded if all(r) and infer_file_kind(r[0]) == "zip"
    ):
        for member in intact(offered(latest.get(url))):
            if (key := build_object_key(datasource, member.name)) not in existing_keys:
                existing_keys.add(key)
                file = {"object_key": key, "url": url, "member": member.name}
                yield file | compute_size_and_hash(member.data)


def refresh_republished_files(t):
    responses = group_responses_by_url(filter(good, t["downloads"]))
    links = []
    republished = []
    for url, records in group_by(t["file_ledger"], lambda row: row["url"]).items():
        times = [row["downloaded_at"] for row in records if row["downloaded_at"]]
        previous = [
            row for row in responses[url] if times and row["fetched_at"] <= max(times)
        ]
        if (
            previous
            and previous[-1]["content"] != (latest := responses[url][-1])["content"]
        ):
            republished.append(latest)
            for name in {row["datasource"] for row in records if row["datasource"]}:
                link = {"url": url, "display_name": name, "datasource": name}
                links.append({"link_id": latest["response_id"], **link})
    refresh_tables = {**t, "file_ledger": [], "downloads": republished}
    complete_rows = [
        row
        for row in t["file_ledger"]
        if None not in (row["datasource"], row["filename"])
    ]
    key_url_pairs = {
        (f"bronze/portal/{row['datasource']}/{row['filename']}", row["url"])
        for row in complete_rows
    }
    stored = get_object_metadata(t)

    def has_key_conflict(key, url):
        return key in stored and (key, url) not in key_url_pairs

    return run(refresh_tables, sorted(links, key=link_id), True, has_key_conflict)[
        0
    ].values()


def replay_monthly_runs(t):
    downloaded = {
        (row["url"], month(row["fetched_at"])) for row in t["downloads"] if good(row)
    }
    ledger = {}
    for run_month, links in sorted(
        group_by(get_queued_links(t), lambda row: month(row["queued_at"])).items()
    ):
        ledger_snapshot = dict(ledger)
        counts = Counter(n_skipped=0, n_failed=0, n_new=0, n_again=0)
        for url, name in dict.fromkeys(map(pair, links)):
            if (url, name) in ledger_snapshot.items():
                counts["n_skipped"] += 1
            elif (
                infer_file_kind(url) == "unsupported"
                or (url, run_month) not in downloaded
            ):
                counts["n_failed"] += 1
            else:
                counts["n_again" if url in ledger_snapshot else "n_new"] += 1
                ledger[url] = name
        yield {"run_month": run_month, **counts, "n_ledger": len(ledger)}
