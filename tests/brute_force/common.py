import hashlib
import io
import zipfile
import zlib
from collections import defaultdict
from datetime import date, datetime
from typing import NamedTuple

RUN_TIME = datetime(2024, 5, 1)


class Member(NamedTuple):
    pos: int
    name: str
    data: bytes | None
    info: zipfile.ZipInfo | None


def unzip(content):
    """Return the archive's members, or None if it is unreadable. Damaged members have data=None."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return None
    members = []
    for pos, info in enumerate(archive.infolist()):
        try:
            data = archive.read(info)
        except (zipfile.BadZipFile, zlib.error):
            data = None
        members.append(Member(pos, info.filename, data, info))
    return members


def is_data_file(name):
    return name.lower().rpartition(".")[2] in ("csv", "txt")


def basename(path):
    return path.rpartition("/")[2]


def build_object_key(datasource, name):
    return f"bronze/portal/{datasource}/{basename(name)}"


def infer_file_kind(url):
    return next((kind for kind in ("csv", "zip") if f".{kind}" in url), "unsupported")


def good(response):
    return (
        response is not None
        and response["status"] == 200
        and response["content"] is not None
    )


def offered(response):
    """Return the data files in a response, including damaged ones."""
    if not good(response) or infer_file_kind(response["url"]) == "unsupported":
        return []
    if infer_file_kind(response["url"]) == "csv":
        return [Member(0, response["url"], response["content"], None)]
    return [
        member
        for member in unzip(response["content"]) or []
        if is_data_file(member.name)
    ]


def intact(members):
    return [member for member in members or [] if member.data is not None]


def compute_size_and_hash(data):
    if data is None:
        return {"n_bytes": None, "sha256": None}
    return {"n_bytes": len(data), "sha256": hashlib.sha256(data).hexdigest()}


def month(timestamp):
    return date(timestamp.year, timestamp.month, 1)


def select_columns(row, *columns):
    return {column: row[column] for column in columns}


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def group_responses_by_url(responses):
    sorted_responses = sorted(
        responses, key=lambda row: (row["fetched_at"], row["response_id"])
    )
    return group_by(sorted_responses, lambda row: row["url"])


def get_latest_responses(responses):
    return {url: rows[-1] for url, rows in group_responses_by_url(responses).items()}
