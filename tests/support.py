"""Write small inputs and compare results."""

import struct
import zlib
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from acerto.sources.archive import FILES_SCHEMA
from acerto.sources.layouts import LAYOUTS
from acerto.sql_definitions import build_sql_definition

SCHEMAS = {
    **{layout.table: to_arrow_schema(layout.schema) for layout in LAYOUTS},
    "report_files": to_arrow_schema(FILES_SCHEMA),
    "watch_list": pa.schema({"order_key": pa.string(), "added_at": pa.timestamp("us")}),
    "run_requests": pa.schema(
        {
            "request_id": pa.int64(),
            "marketplace": pa.string(),
            "report_date": pa.string(),
            "bad_lines": pa.string(),
        }
    ),
}


def write_table(path, name, rows):
    """Write dictionaries as a Parquet file of the named table; absent columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[name]), path)


def write_tables(folder, **tables):
    """Make a data folder with the given tables; all others are empty."""
    for name in SCHEMAS:
        write_table(f"{folder}/{name}.parquet", name, tables.get(name, []))
    return str(folder)


def build_report_file_rows(contents):
    """Rows of the `report_files` table for a mapping from path to bytes."""
    rows = []
    for file_id, (path, content) in enumerate(contents.items()):
        marketplace, report_date, *folders, file_name = path.split("/")
        place = [marketplace, report_date, "/".join(folders), file_name]
        modified_at = datetime(2020, 1 + file_id % 7, 1)
        rows.append(
            dict(zip(FILES_SCHEMA.names, [file_id, *place, modified_at, content]))
        )
    return rows


def write_archive_dir(root, contents):
    """Make a folder archive from a mapping from path to bytes."""
    for path, content in contents.items():
        Path(root, path).parent.mkdir(parents=True, exist_ok=True)
        Path(root, path).write_bytes(content)
    return str(root)


def corrupt_checksums(path, sound_bytes=0):
    """Give a local file checksums that stop fitting, so that reading on from there is an error."""
    path, chunk = Path(path), 512
    content = path.read_bytes()
    sums = [
        zlib.crc32(content[at : at + chunk]) ^ (at >= sound_bytes)
        for at in range(0, len(content), chunk)
    ]
    checksums = b"crc\0" + struct.pack(f">{1 + len(sums)}I", chunk, *sums)
    path.with_name(f".{path.name}.crc").write_bytes(checksums)


def connect_duckdb(data_dir):
    """DuckDB with a view of each table in the data folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def run_reference_query(data_dir, name):
    """The result of the named SQL definition on the data folder."""
    return connect_duckdb(data_dir).sql(build_sql_definition(name))


def fetch_records(relation):
    """The rows of a DuckDB result as dictionaries."""
    return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def to_multiset(rows):
    """Rows as a multiset, with floats cut to the precision at which two engines agree."""
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_same_rows(frame, relation):
    """A DataFrame has the columns and, in any order, the rows of a DuckDB result."""
    assert sorted(frame.columns) == sorted(relation.columns)
    expected = [
        [row[name] for name in frame.columns] for row in fetch_records(relation)
    ]
    found = to_multiset(frame.collect())
    expected = to_multiset(expected)
    assert (
        found == expected
    ), f"lacks {[*expected - found][:3]}, has {[*found - expected][:3]}"


def read_all_files(folder):
    """Every file below the folder, with its bytes."""
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }
