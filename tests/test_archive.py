"""Tests that folder and table archives return the same data, regardless of file size."""

import codecs

import pytest
from pyspark.sql import functions as F

from acerto.errors import InvalidInputError, NoSnapshotError, NoPublishedOutputError
from acerto.plans.intake.inspection import open_quote_report
from acerto.plans.intake.loading import read_erp_files, read_feed_files
from acerto.sinks.datasets import read_published
from acerto.sources.archive import (
    FolderArchive,
    Snapshot,
    get_latest_snapshots,
    open_archive,
)
from acerto.sources.csv_files import (
    LARGE_FILE_SETTING,
    select_accepted_rows,
    describe_files,
    long_lines,
    read_records,
)
from acerto.sources.gathering import materialize_snapshots
from acerto.sources.layouts import CARREFOUR_LEDGER, ERP_LINES
from acerto.sources.lines import LINES_PER_BLOCK
from acerto.sources.unopenable import exclude_unopenable_files
from acerto.workspace import scratch_space
from tests.messy_data import generate_messy_files
from tests.support import (
    to_multiset,
    build_report_file_rows,
    corrupt_checksums,
    write_tables,
    write_archive_dir,
)


def to_comparable_rows(df):
    comparable_df = df.drop("file_id", "modified_at")
    return to_multiset(comparable_df.select(F.to_json(F.struct("*"))).collect())


@pytest.mark.parametrize("in_splits", [False, True], ids=["in memory", "in splits"])
def test_folder_archive_matches_table_archive(
    spark, settings, messy_dir, tmp_path, in_splits
):
    table_archive = open_archive(spark, messy_dir)
    contents = {
        **generate_messy_files(seed=1),
        "zoom/2020-01/resultado/old/a.csv": b"x",
    }
    folder_archive = open_archive(
        spark, write_archive_dir(tmp_path / "my reports", contents)
    )
    if in_splits:
        settings(LARGE_FILE_SETTING, "2")
        settings("spark.sql.files.maxPartitionBytes", "100000")
        settings("spark.sql.files.openCostInBytes", "1")
    assert folder_archive.snapshots() == table_archive.snapshots()
    for read in (describe_files, read_records):
        assert to_comparable_rows(read(folder_archive.files())) == to_comparable_rows(
            read(table_archive.files())
        )


def test_hidden_file_is_read_in_place(spark, tmp_path):
    files_df = open_archive(
        spark, write_archive_dir(tmp_path, {"zoom/1/fup/_a 5%+.csv": b"old"})
    ).files()
    write_archive_dir(tmp_path, {"zoom/1/fup/_a 5%+.csv": b"new"})
    assert files_df.select("file_name", "content").collect() == [("_a 5%+.csv", b"new")]


def test_probe_jobs_capture_error_for_each_unopenable_file(spark, tmp_path):
    # Synthetic files with invalid checksums.
    corrupt_files = ["_a.csv", "shown_a.csv"]
    root = write_archive_dir(
        tmp_path,
        {f"zoom/1/fup/{name}": b"a;b\n" for name in [*corrupt_files, "_b.csv"]},
    )
    for name in corrupt_files:
        corrupt_checksums(tmp_path / "zoom/1/fup" / name)
    archive = open_archive(spark, root)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "probes")
    try:
        filtered_archive = exclude_unopenable_files(archive, archive.snapshots())
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    actual = [
        (row.file_name, "Checksum" in str(row.error))
        for row in filtered_archive.files().collect()
    ]
    assert sorted(actual) == [
        ("_a.csv", True),
        ("_b.csv", False),
        ("shown_a.csv", True),
    ]
    job_statuses = [
        tracker.getJobInfo(job_id).status
        for job_id in tracker.getJobIdsForGroup("probes")
    ]
    assert job_statuses.count("FAILED") >= len(corrupt_files)


@pytest.mark.parametrize("way", ["table", "in memory", "in splits"])
def test_read_modes_agree_on_boms_line_endings_and_hidden_files(
    spark, settings, tmp_path, way
):
    # Synthetic files covering BOMs, truncated line endings and unusual names.
    bom = codecs.BOM_UTF8
    erp = b"Cod Pedido Comprador;Frete\r\nZOOM-1;5,00"
    contents = {
        "zoom/1/fup/marked.csv": bom + erp + b"\r\n",
        "zoom/1/fup/marked and cut.csv": bom + erp + b"\r",
        "zoom/1/fup/cut.csv": erp + b"\r",
        "zoom/1/fup/_extra [1].csv": erp,
        "zoom/1/fup/_a=b.csv": erp,
        "zoom/1/fup/.csv": erp + b"\n\r",
        "zoom/1/fup/_empty.csv": b"",
        "zoom/1/marketplace/marked.csv": bom + "Número do Pedido\n7\r".encode(),
        "zoom/1/marketplace/mark.csv": bom,
    }
    if way == "table":
        root = write_tables(tmp_path, report_files=build_report_file_rows(contents))
    else:
        root = write_archive_dir(tmp_path, contents)
        settings(LARGE_FILE_SETTING, "2" if way == "in splits" else "1000")
    records = read_records(open_archive(spark, root).files()).collect()
    actual = [
        (row.file_name, row.order_code, row.freight, row.feed_key) for row in records
    ]
    assert to_multiset(actual) == to_multiset(
        [
            ("marked.csv", None, "5,00", None),
            ("marked and cut.csv", None, "5,00\r", None),
            ("cut.csv", "ZOOM-1", "5,00\r", None),
            ("_extra [1].csv", "ZOOM-1", "5,00", None),
            ("_a=b.csv", "ZOOM-1", "5,00", None),
            (".csv", "ZOOM-1", "5,00", None),
            (".csv", "\r", None, None),
            ("marked.csv", None, None, "7\r"),
            *[(path.rpartition("/")[2], None, None, None) for path in contents],
        ]
    )


def test_lines_with_unclosed_quotes_are_reported_and_saved(spark, tmp_path):
    # Synthetic lines with unbalanced quotes.
    lines = [
        b'"Frete";x',
        b"",
        b'1;"first half',
        b'second half";2',
        b'"a"";',
        b'"a"b"c;5"',
        b'"',
    ]
    root = write_archive_dir(tmp_path / "in", {"b2w/1/fup/a.csv": b"\r\n".join(lines)})
    (report,) = open_quote_report(spark, root, str(tmp_path / "out")).collect()
    assert (report.quoted_lines, report.open_lines, report.first_open_line) == (5, 3, 3)
    warnings_df = read_published(spark, str(tmp_path / "out")).select(
        "line_no", "line_text"
    )
    assert dict(warnings_df.collect()) == {3: '1;"first half', 5: '"a"";', 7: '"'}


def test_long_file_is_repartitioned_and_preserves_line_numbers(
    spark, many_partitions, tmp_path
):
    long_line_nos = {LINES_PER_BLOCK, LINES_PER_BLOCK + 1, 12 * LINES_PER_BLOCK}
    lines = [
        b"1;2" if line_no in long_line_nos else b"1"
        for line_no in range(1, max(long_line_nos) + 1)
    ]
    root = write_tables(
        tmp_path,
        report_files=build_report_file_rows({"b2w/1/fup/a.csv": b"\n".join(lines)}),
    )
    records_df = read_records(open_archive(spark, root).files(), (ERP_LINES,))
    assert {row.line_no for row in long_lines(records_df).collect()} == long_line_nos
    assert records_df.select(F.spark_partition_id()).distinct().count() > 3


def test_large_file_is_numbered_across_splits_and_stays_partitioned(
    spark, settings, tmp_path
):
    settings(LARGE_FILE_SETTING, "100")
    settings("spark.sql.files.maxPartitionBytes", "500")
    long_line_nos = {1202, 1777, 3000}
    body = [
        b"1;2" if line_no in long_line_nos else b"\xe7" for line_no in range(1202, 3001)
    ]
    content = b"\r\n".join([b""] * 1200 + [b"Frete", *body])
    files_df = open_archive(
        spark, write_archive_dir(tmp_path, {"b2w/1/fup/a.csv": content})
    ).files()
    records_df = read_records(files_df, (ERP_LINES,))
    assert {row.line_no for row in long_lines(records_df).collect()} == long_line_nos
    accepted = (
        select_accepted_rows(records_df, ERP_LINES)
        .select("freight", F.spark_partition_id())
        .collect()
    )
    assert [freight for freight, _ in accepted] == ["ç"] * (
        len(body) - len(long_line_nos)
    )
    assert len({partition for _, partition in accepted}) > 10


def test_snapshot_names_compare_lexicographically():
    snapshots = [
        Snapshot("colombo", name) for name in ("01-07-2020", "31-05-2020", "30-06-2019")
    ]
    assert get_latest_snapshots(snapshots) == {"colombo": ("colombo", "31-05-2020")}


def test_missing_archive_error_includes_path(spark, tmp_path):
    with pytest.raises(NoSnapshotError, match="nowhere"):
        open_archive(spark, str(tmp_path / "nowhere"))


def test_archive_without_snapshots_has_no_records(spark, tmp_path):
    archive = open_archive(spark, write_archive_dir(tmp_path, {"zoom/notes.txt": b"x"}))
    assert archive.snapshots() == []
    assert read_records(archive.files()).collect() == []


def test_strict_loading_reports_faulty_files_and_raises(spark, messy_dir, tmp_path):
    with pytest.raises(InvalidInputError, match="15 files"):
        read_erp_files(spark, messy_dir, str(tmp_path), strict=True)
    faulty_df = read_published(spark, f"{tmp_path}/faulty_files").select(
        "file_name", "rejected"
    )
    assert set(faulty_df.collect()) == {
        ("empty.csv", True),
        ("blank.csv", True),
        ("long.csv", False),
    }
    assert read_published(spark, f"{tmp_path}/long_lines").count() == 10
    with pytest.raises(NoPublishedOutputError):
        read_published(spark, f"{tmp_path}/records")


def test_ledger_loading_publishes_all_columns_and_reports_rejections(
    spark, messy_dir, tmp_path
):
    read_feed_files(spark, messy_dir, str(tmp_path))
    accepted_df = select_accepted_rows(
        read_published(spark, f"{tmp_path}/records"), CARREFOUR_LEDGER
    )
    assert accepted_df.dropna(subset=CARREFOUR_LEDGER.columns).count() > 0
    rejected_df = read_published(spark, f"{tmp_path}/faulty_files").select(
        "marketplace", "status"
    )
    assert dict(rejected_df.collect()) == {
        "b2w": "long_lines",
        "viavarejo": "bad_encoding",
        "zoom": "no_header",
    }


def test_small_files_are_packed_into_shared_partitions(spark, settings, tmp_path):
    settings("spark.sql.files.maxPartitionBytes", "4m")
    parallelism = spark.sparkContext.defaultParallelism
    contents = {f"zoom/1/fup/{i}.csv": b"a;b\n" for i in range(20 * parallelism)}
    files_df = open_archive(spark, write_archive_dir(tmp_path, contents)).files()
    partition_ids = [
        partition
        for _, partition in files_df.select("content", F.spark_partition_id()).collect()
    ]
    assert len(partition_ids) == len(contents)
    assert len(set(partition_ids)) <= parallelism


def test_materialized_snapshots_match_source_records(spark, tmp_path):
    archive = open_archive(
        spark, write_archive_dir(tmp_path / "my reports", generate_messy_files(seed=1))
    )
    with scratch_space(spark, "gathering") as scratch:
        files_df = materialize_snapshots(archive, archive.snapshots(), scratch).files()
        assert to_comparable_rows(read_records(files_df)) == to_comparable_rows(
            read_records(archive.files())
        )


def test_files_are_recovered_after_transient_read_failure(spark, tmp_path, monkeypatch):
    contents = {
        "zoom/1/fup/a.csv": b"a",
        "zoom/1/fup/b 5%.csv": b"b",
        "zoom/1/fup/_c.csv": b"c",
    }
    archive = open_archive(spark, write_archive_dir(tmp_path, contents))
    first_attempt_df = archive.readable_files(archive.snapshots()).filter(
        "file_name = 'a.csv'"
    )
    monkeypatch.setattr(FolderArchive, "readable_files", lambda *_: first_attempt_df)
    with scratch_space(spark, "gathering") as scratch:
        files_df = materialize_snapshots(archive, archive.snapshots(), scratch).files()
        actual = [(bytes(row.content), row.error) for row in files_df.collect()]
    assert to_multiset(actual) == to_multiset(
        (content, None) for content in contents.values()
    )
