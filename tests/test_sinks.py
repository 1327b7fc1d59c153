"""Tests for dataset publishing, keyed tables and the shared workspace folder."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acerto.errors import NoSharedFolderError, NoPublishedOutputError
from acerto.filesystem import as_folder_name, from_folder_name
from acerto.operators.frames import create_literal_df
from acerto.sinks.datasets import (
    FILE_FORMATS,
    publish,
    publish_to_folders,
    read_published,
)
from acerto.sinks.keyed_table import KeyedTable
from acerto.sinks.versions import VersionedFolder
from acerto.workspace import new_folder_path, scratch_space, get_shared_folder, staged
from tests.support import to_multiset, read_all_files

EDGE_CASE_STRINGS = (
    None,
    "",
    " a ",
    "a\tb",
    "a,b",
    '"',
    '""',
    'a\\"b',
    "a\r\nb",
    "\r",
    "#",
    "null",
)


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_publish_round_trips_rows_and_schema(spark, tmp_path, file_format):
    rows = [
        (text, "007", date(1900, 1, 1), Decimal("-0.10"), None)
        for text in EDGE_CASE_STRINGS
    ]
    schema = "text string, part string, day date, amount decimal(18,2), flag boolean"
    input_df = create_literal_df(spark, rows, schema)
    published_df = publish(input_df, str(tmp_path / "a [b]"), ["part"], file_format)
    assert published_df.dtypes == input_df.dtypes
    assert to_multiset(published_df.collect()) == to_multiset(rows)
    assert (
        publish(input_df.limit(0), str(tmp_path), ["part"], file_format).collect() == []
    )


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    folder = str(tmp_path)
    with pytest.raises(NoPublishedOutputError):
        read_published(spark, folder)
    publish(spark.range(3), folder)
    original_files = read_all_files(folder)
    with pytest.raises(Exception, match="disk full"):
        publish(
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "disk full").isNull()),
            folder,
        )
    assert read_published(spark, folder).count() == 3
    first_version = VersionedFolder(spark, folder).current()
    publish(spark.range(5), folder)
    assert read_published(spark, folder).count() == 5
    assert VersionedFolder(spark, folder).superseded() == [first_version]
    assert all(path.read_bytes() == content for path, content in original_files.items())


def test_publish_to_folders_replaces_all_outputs_and_leaves_no_temp_files(
    spark, tmp_path
):
    folders = {name: str(tmp_path / as_folder_name(name)) for name in ("a/b", "", "c")}
    for names in (["a/b", "", "c"], ["", "", "a/b"]):
        rows = [(name, number, number % 2) for number, name in enumerate(names)]
        input_df = create_literal_df(spark, rows, "name string, number int, odd int")
        publish_to_folders(input_df, "name", folders, str(tmp_path), ["odd"])
        for name, folder in folders.items():
            expected = [row for row in rows if row[0] == name]
            assert to_multiset(read_published(spark, folder).collect()) == to_multiset(
                expected
            )
    assert set(map(str, tmp_path.iterdir())) == set(folders.values())


def test_scratch_space_removes_only_its_own_tables_on_failure(spark):
    retained_df = staged(spark.range(2), "kept")
    with pytest.raises(InterruptedError), scratch_space(spark, "work") as scratch:
        assert scratch.staged(spark.range(3), "numbers").count() == 3
        assert Path(scratch.folder).is_dir()
        raise InterruptedError
    assert not Path(scratch.folder).exists()
    assert retained_df.count() == 2


def test_keyed_table_tracks_first_and_last_batch_across_snapshots(spark, tmp_path):
    schema = StructType.fromDDL("key string")
    table = KeyedTable.create(spark, str(tmp_path), schema, ["key"], full_copy_every=2)
    for batch, keys in enumerate(("ab", "bc", "ad", "c")):
        table.merge(batch, create_literal_df(spark, list(keys), schema))
        assert to_multiset(table.upserted_by(batch).collect()) == to_multiset(keys)
    expected = [("a", 0, 2), ("b", 0, 1), ("c", 1, 3), ("d", 2, 2)]
    assert to_multiset(table.read(dated=True).collect()) == to_multiset(expected)


def test_keyed_table_upserts_and_deletes_match_dict_semantics(spark, tmp_path):
    schema = StructType.fromDDL("key string, value int")
    table = KeyedTable.create(spark, str(tmp_path), schema, ["key"], full_copy_every=3)
    assert table.read().collect() == []
    batches = [
        ({"a": 1, None: 2, "": 3}, []),
        ({"a": None, "b": 5}, [""]),
        ({}, ["never there"]),
        ({"": 6}, [None]),
        ({None: 7}, ["a"]),
    ]
    expected = {}
    for batch, (upserts, deletes) in enumerate(batches):
        previous = dict(expected)
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deletes
        }
        table.merge(
            batch,
            create_literal_df(spark, list(upserts.items()), schema),
            create_literal_df(spark, list(zip(deletes)), "key string"),
        )
        assert to_multiset(
            KeyedTable(spark, str(tmp_path)).read().collect()
        ) == to_multiset(expected.items())
        assert to_multiset(table.read(before=batch).collect()) == to_multiset(
            previous.items()
        )
    table.merge(1, create_literal_df(spark, [("replayed", 0)], schema))
    assert dict(table.read().collect()) == expected
    assert table.read(
        having=create_literal_df(spark, [("b",)], "key string")
    ).collect() == [("b", 5)]
    assert len(table.superseded()) == 3
    with pytest.raises(ValueError, match="after batch 4"):
        table.merge(-1, table.read())


def test_lookup_skips_files_that_cannot_contain_the_key(
    spark, many_partitions, tmp_path
):
    df = spark.range(8000).select(F.col("id").cast("string").alias("key"))
    table = KeyedTable.create(spark, str(tmp_path), df.schema, ["key"], found_by="key")
    table.merge(0, df)
    files = sorted(tmp_path.rglob("*.parquet"))
    other_files = [
        path for path in files if "7" not in pq.read_table(path)["key"].to_pylist()
    ]
    assert len(other_files) == len(files) - 1 >= 7
    # Corrupt the key column in all other files so the lookup fails unless it skips them.
    for path in other_files:
        key_chunk = pq.read_metadata(path).row_group(0).column(0)
        with path.open("r+b") as parquet_file:
            parquet_file.seek(key_chunk.data_page_offset)
            parquet_file.write(bytes(key_chunk.total_compressed_size))
        path.with_name(f".{path.name}.crc").unlink()
    assert table.read(
        having=create_literal_df(spark, [("7",)], "key string")
    ).collect() == [("7",)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read().collect()


def test_folder_name_escaping_prevents_path_traversal():
    names = ["", ".", "..", "../x", "a/b", "a%2Fb", "c:", "31-05-2020"]
    escaped = [as_folder_name(name) for name in names]
    assert len(set(escaped)) == len(names)
    assert all(
        name.strip(".") and "/" not in name and ":" not in name for name in escaped
    )
    assert list(map(from_folder_name, escaped)) == names
    assert escaped[-1] == "31-05-2020"


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    assert new_folder_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(NoSharedFolderError):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
