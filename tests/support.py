"""Test helpers for building small input tables and comparing results."""

import io
import warnings
import zipfile
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import cache
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from landfall.operators.joins import BROADCAST_LIMIT_KEY
from landfall.runtime.folders import HadoopFolder
from landfall.schemas import INPUT_TABLE_SCHEMAS

START_TIME = datetime(2024, 1, 1)

# Force large-input code paths on small test data: no broadcasts, many partitions and batches.
LARGE_INPUT_CONF = {
    BROADCAST_LIMIT_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
}


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def build_zip(*members, damage=(), method=zipfile.ZIP_DEFLATED):
    """Build a ZIP from (name, bytes) pairs, corrupting a byte in members indexed by ``damage``."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, data in members:
            archive.writestr(zipfile.ZipInfo(name), data, method)
    content = bytearray(buffer.getvalue())
    for info in (archive.infolist()[index] for index in damage):
        if info.file_size:
            data_start = info.header_offset + 30 + len(info.filename.encode())
            content[data_start + info.compress_size // 2] ^= 0xFF
    return bytes(content)


def anchor(url, name="name"):
    return f'<a href="{url}">{name}</a>'


def page(
    fetch_id, html, datasource="census", status=200, page_url=None, fetched_at=None
):
    return {
        "fetch_id": fetch_id,
        "page_url": page_url or f"https://portal.example/{fetch_id}",
        "datasource": datasource,
        "fetched_at": fetched_at or at(fetch_id),
        "status": status,
        "html": html,
    }


def link(link_id, url, display_name="name", datasource="census", queued_at=None):
    return {
        "link_id": link_id,
        "url": url,
        "display_name": display_name,
        "datasource": datasource,
        "queued_at": queued_at or at(link_id),
    }


def response(response_id, url, content, status=200, fetched_at=None):
    return {
        "response_id": response_id,
        "url": url,
        "fetched_at": fetched_at or at(response_id),
        "status": status,
        "content": content,
    }


def make_object_row(key, content):
    return {"object_key": key, "modified_at": START_TIME, "content": content}


def write_rows(path, table, rows):
    """Write rows to one Parquet file with the input table's schema. Missing columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLE_SCHEMAS[table])), path
    )


def write_tables(folder, **rows):
    """Write all input tables, empty unless rows are given, and return the directory path."""
    for table in INPUT_TABLE_SCHEMAS:
        write_rows(Path(folder, f"{table}.parquet"), table, rows.get(table, []))
    return str(folder)


@cache
def load_tables(folder):
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in INPUT_TABLE_SCHEMAS
    }


def run_sql(statement, folder):
    """Run DuckDB SQL over the input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLE_SCHEMAS:
            connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        return pa.table(connection.sql(statement))


def values(rows, *columns):
    """Collect the given columns (all by default) as a list of tuples sorted by ``repr``."""
    return sorted(
        (tuple(row) for row in rows.select(*columns or ["*"]).collect()), key=repr
    )


def reassemble_chunks(chunks_df, key="object_key"):
    """Concatenate each file's chunks in order and return a mapping of key to bytes."""
    files = {}
    for row in chunks_df.orderBy("chunk_no").collect():
        files[row[key]] = files.get(row[key], b"") + row["content"]
    return files


class SimulatedCrash(Exception):
    pass


@contextmanager
def crash_at_commit(number):
    """Fail the nth commit (1-based, across all tables) after its data has been written."""
    original_publish = HadoopFolder.publish_text
    call_counter = count(1)

    def publish_or_crash(folder, name, text):
        if next(call_counter) == number:
            raise SimulatedCrash("made-up crash")
        original_publish(folder, name, text)

    with patch.object(HadoopFolder, "publish_text", publish_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="made-up crash"
        ):
            yield


def get_physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def find_shuffles_with_column(rows, column):
    """Return the plan string of each shuffle exchange whose schema includes ``column``."""

    def find_exchanges(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            yield node.toString()
        for index in range(node.children().size()):
            yield from find_exchanges(node.children().apply(index))

    return list(find_exchanges(rows._jdf.queryExecution().executedPlan()))


def assert_same_rows(actual_df, expected):
    """Assert a DataFrame matches the given dicts: same columns in order, same rows in any order."""
    expected = list(expected)
    if expected:
        assert actual_df.columns == list(expected[0])
    actual_counts = Counter(_normalize_value(list(row)) for row in actual_df.collect())
    expected_counts = Counter(_normalize_value(list(row.values())) for row in expected)
    assert not (
        actual_counts - expected_counts or expected_counts - actual_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}, missing: {list(expected_counts - actual_counts)[:3]}"


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return f"{value:.15g}" if isinstance(value, float) else value
