import codecs
import csv
import io
import re
from collections import defaultdict
from fractions import Fraction

from tests.brute_force.common import (
    basename,
    good,
    group_by,
    intact,
    build_object_key,
    get_latest_responses,
    offered,
    select_columns,
    group_responses_by_url,
    unzip,
)
from tests.brute_force.landing import get_queued_links

csv.field_size_limit(2**30)


def decoded(content):
    try:
        return content.decode("utf-8"), "utf-8"
    except UnicodeDecodeError:
        return content.decode("latin-1"), "latin-1"


def detect_delimiter(line):
    delimiter = max(";,|\t", key=line.count)
    return delimiter if delimiter in line else None


def iter_text_files(t):
    for row in t["bronze_objects"]:
        if row["object_key"].lower().endswith(".csv") and b"\0" not in row["content"]:
            yield row["object_key"], row["content"].removeprefix(codecs.BOM_UTF8)


def bronze_file_profile(t):
    for row in t["bronze_objects"]:
        if row["object_key"].lower().endswith((".csv", ".txt")):
            text, encoding = decoded(row["content"].removeprefix(codecs.BOM_UTF8))
            line, newline, _ = text.partition("\n")
            yield {
                "object_key": row["object_key"],
                "has_bom": row["content"].startswith(codecs.BOM_UTF8),
                "encoding": encoding,
                "n_lines": len(io.StringIO(text, newline="\n").readlines()),
                "header": line.removesuffix("\r") if text else None,
                "line_ending": (
                    ("crlf" if line.endswith("\r") else "lf") if newline else None
                ),
                "delimiter": detect_delimiter(line),
            }


def parse_csv_files(t):
    for key, content in iter_text_files(t):
        text, _ = decoded(content)
        delimiter = detect_delimiter(text.partition("\n")[0]) or ";"
        records = csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
        yield key, list(filter(None, records))


def bronze_read_records(t):
    for key, records in parse_csv_files(t):
        for record_no, fields in enumerate(records[1:], 1):
            ragged = len(fields) != len(records[0])
            yield {
                "object_key": key,
                "record_no": record_no,
                "fields": fields,
                "ragged": ragged,
            }


def datasource_tables(t):
    tables = defaultdict(list)
    for key, records in parse_csv_files(t):
        names = [name.lower() for name in records[0]] if records else []
        match = re.fullmatch("bronze/portal/([^/]+)/[^/]+", key)
        if match and len(set(names) - {""}) == len(names) >= 2:
            tables[match[1]] += [
                dict(zip(names, f)) for f in records[1:] if len(f) == len(names)
            ]
    for datasource, rows in tables.items():
        for name in set().union(*rows):
            values = [row[name] for row in rows if row.get(name)]
            data_type, total = "string", None
            if values and all(
                re.fullmatch(r"-?[0-9]{1,18}([.,][0-9]+)?", v) for v in values
            ):
                data_type = "double" if re.search("[.,]", "".join(values)) else "bigint"
                total = float(
                    sum(Fraction(value.replace(",", ".")) for value in values)
                )
            column = {
                "datasource": datasource,
                "column_name": name,
                "data_type": data_type,
            }
            yield {
                **column,
                "n_rows": len(rows),
                "n_values": len(values),
                "total": total,
            }


def bronze_header_drift(t):
    files = []
    for key, content in iter_text_files(t):
        header, _ = decoded(re.split(rb"[\r\n]", content)[0])
        match = re.fullmatch("bronze/portal/([^/]+)/([^/]+)", key)
        if match and detect_delimiter(header):
            files.append(
                (*match.groups(), tuple(header.lower().split(detect_delimiter(header))))
            )
    for datasource, datasource_files in group_by(
        sorted(files), lambda file: file[0]
    ).items():
        layouts = group_by(datasource_files, lambda file: file[2]).values()
        for layout_no, group in enumerate(
            sorted(layouts, key=lambda g: (-len(g), g[0][1])), 1
        ):
            yield {
                "datasource": datasource,
                "layout_no": layout_no,
                "column_names": list(group[0][2]),
                "n_files": len(group),
                "example_filename": group[0][1],
            }


def key_collisions(t):
    latest = get_latest_responses(t["downloads"])
    existing_keys = {row["object_key"] for row in t["bronze_objects"]}
    candidates = [
        (build_object_key(datasource, member.name), url)
        for datasource, url in {
            (row["datasource"], row["url"]) for row in t["link_queue"]
        }
        for member in offered(latest.get(url))
    ]
    for key, group in group_by(candidates, lambda candidate: candidate[0]).items():
        if len(group) > 1 or key in existing_keys:
            yield {
                "object_key": key,
                "n_files": len(group),
                "n_urls": len(set(group)),
                "first_url": min(group)[1],
                "in_store": key in existing_keys,
            }


def ledger_rebuild(t):
    latest = get_latest_responses(filter(good, t["downloads"]))
    unmatched_objects = {
        row["object_key"]: row["modified_at"] for row in t["bronze_objects"]
    }
    for link in get_queued_links(t):
        for member in offered(latest.get(link["url"])):
            if (
                key := build_object_key(link["datasource"], member.name)
            ) in unmatched_objects:
                yield {
                    "object_key": key,
                    **select_columns(link, "url", "display_name"),
                    "source": "portal",
                    "downloaded_at": unmatched_objects.pop(key),
                    "filename": basename(member.name),
                    "datasource": link["datasource"],
                }


def bronze_verify_bytes(t):
    stored = {row["object_key"]: row["content"] for row in t["bronze_objects"]}
    responses = group_responses_by_url(filter(good, t["downloads"]))
    records = {
        (
            f"bronze/portal/{row['datasource']}/{row['filename']}",
            row["url"],
            row["filename"],
        )
        for row in t["file_ledger"]
        if None not in (row["url"], row["datasource"], row["filename"])
    }
    for key, url, filename in (record for record in records if record[0] in stored):
        ids = [
            row["response_id"]
            for row in responses[url]
            if response_contains_file(row, filename, stored[key])
        ]
        if not responses[url]:
            verdict = "unverifiable"
        elif not ids:
            verdict = "mismatch"
        else:
            verdict = (
                "current"
                if ids[-1] == responses[url][-1]["response_id"]
                else "outdated"
            )
        latest_match_id = ids[-1] if ids else None
        yield {
            "object_key": key,
            "url": url,
            "verdict": verdict,
            "response_id": latest_match_id,
        }


def response_contains_file(response, filename, content):
    if ".csv" in response["url"]:
        return response["content"] == content
    members = intact(unzip(response["content"]))
    return any(
        basename(member.name) == filename and member.data == content
        for member in members
    )


def url_alias_groups(t):
    groups = {}
    for row in t["redirects"]:
        if row["status"] in (301, 308) and row["target_url"] is not None:
            edge = (row["url"], row["target_url"])
            component = set().union(*[groups.get(node, {node}) for node in edge])
            groups |= dict.fromkeys(component, component)
    recorded = {row["url"] for row in t["file_ledger"]}
    for url, group in groups.items():
        yield {
            "url": url,
            "group_url": min(group),
            "group_size": len(group),
            "n_recorded": len(group & recorded),
        }
