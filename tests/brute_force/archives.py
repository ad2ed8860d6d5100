from itertools import pairwise

from tests.brute_force.common import (
    basename,
    good,
    group_by,
    intact,
    is_data_file,
    infer_file_kind,
    get_latest_responses,
    compute_size_and_hash,
    offered,
    group_responses_by_url,
    unzip,
)

CHUNK_BYTES = 8_388_608


def archives(t):
    return [
        row
        for row in t["downloads"]
        if good(row) and infer_file_kind(row["url"]) == "zip"
    ]


def readable(t):
    return [row for row in archives(t) if unzip(row["content"]) is not None]


def iter_archive_members(responses):
    for row in responses:
        for member in unzip(row["content"]) or []:
            yield {"response_id": row["response_id"], "member_pos": member.pos}, member


def archive_members(t):
    for key, member in iter_archive_members(archives(t)):
        yield {
            **key,
            "member": member.name,
            "is_folder": member.name.endswith("/"),
            "n_bytes": member.info.file_size,
            "packed_bytes": member.info.compress_size,
            "crc32": member.info.CRC,
        }


def archive_extract(t):
    for key, member in iter_archive_members(archives(t)):
        if is_data_file(member.name):
            metadata = {
                "filename": basename(member.name),
                "intact": member.data is not None,
            }
            yield {**key, **metadata, **compute_size_and_hash(member.data)}


def archive_member_chunks(t):
    for key, member in iter_archive_members(archives(t)):
        if is_data_file(member.name) and member.data is not None:
            for chunk_no, start in enumerate(
                range(0, len(member.data) or 1, CHUNK_BYTES)
            ):
                yield {
                    **key,
                    "chunk_no": chunk_no,
                    **compute_size_and_hash(member.data[start : start + CHUNK_BYTES]),
                }


def archive_member_rules(t):
    for key, member in iter_archive_members(archives(t)):
        if not member.name.endswith("/") and is_data_file(member.name) != (
            ".csv" in member.name
        ):
            kept_by = "job" if is_data_file(member.name) else "prototype"
            yield {**key, "member": member.name, "kept_by": kept_by}


def archive_report(t):
    for row in archives(t):
        report = {"response_id": row["response_id"], "verdict": "unreadable"}
        report |= dict.fromkeys(
            ["n_members", "n_damaged", "data_members", "first_filename"]
        )
        if (members := unzip(row["content"])) is not None:
            names = [member.name for member in intact(offered(row))]
            n_damaged = len(members) - len(intact(members))
            report |= {
                "verdict": "damaged" if n_damaged else "ok" if names else "no_data",
                "n_members": len(members),
                "n_damaged": n_damaged,
                "data_members": names,
                "first_filename": basename(names[0]) if names else None,
            }
        yield report


def archive_yield(t):
    latest = get_latest_responses(archives(t)).values()
    files = [
        entry
        for entry in iter_archive_members(latest)
        if not entry[1].name.endswith("/")
    ]
    for extension, group in group_by(
        files, lambda f: f[1].name.lower().rpartition(".")[2]
    ).items():
        yield {
            "extension": extension,
            "kept": extension in ("csv", "txt"),
            "n_members": len(group),
            "n_archives": len({key["response_id"] for key, _ in group}),
            "n_bytes": sum(member.info.file_size for _, member in group),
            "packed_bytes": sum(member.info.compress_size for _, member in group),
        }


def archive_version_diff(t):
    for url, versions in group_responses_by_url(readable(t)).items():
        for pair in pairwise(versions):
            old, new = (
                {m.name: (m.info.CRC, m.info.file_size) for m in offered(v)}
                for v in pair
            )
            for name in old.keys() | new.keys():
                if old.get(name) != new.get(name):
                    change_type = "changed" if name in new else "removed"
                    yield {
                        "response_id": pair[1]["response_id"],
                        "member": name,
                        "previous_response_id": pair[0]["response_id"],
                        "url": url,
                        "change": change_type if name in old else "added",
                    }


def nested_archive_expand(t):
    next_level = [(row["response_id"], [], row["content"]) for row in archives(t)]
    for depth in range(9):
        current_level, next_level = next_level, []
        for response_id, parents, content in current_level:
            for member in intact(unzip(content)):
                path = [*parents, str(member.pos)]
                if member.name.lower().endswith(".zip"):
                    next_level.append((response_id, path, member.data))
                elif depth and is_data_file(member.name):
                    yield {
                        "response_id": response_id,
                        "member_path": "/".join(path),
                        "depth": depth,
                        "filename": basename(member.name),
                        **compute_size_and_hash(member.data),
                    }


def stream_archive_landing(t):
    for url, row in get_latest_responses(readable(t)).items():
        for member in intact(offered(row)):
            yield {
                "url": url,
                "member_pos": member.pos,
                "response_id": row["response_id"],
                "filename": basename(member.name),
                **compute_size_and_hash(member.data),
            }
