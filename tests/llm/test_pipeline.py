"""End-to-end pipeline and report tests on data directories. The injected documents are synthetic."""

import hashlib

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from acerto.llm import queries
from acerto.sql_definitions import build_sql_definition
from tests.llm.support import DOCS_SCHEMA, make_edge_case_rows, generate_text, table
from tests.llm.test_simhash import compute_reference_simhash
from tests.support import assert_same_rows, to_multiset

CLEAN_DOCS = [(n, generate_text(n, 200, vocabulary=300)) for n in range(60)]
BENCHMARK_ITEM = generate_text(100, 15, vocabulary=300)
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 200, vocabulary=300).upper().replace(" ", "!! "))
    for n in range(60, 70)
]
DUPLICATE_DOCS = [(70, CLEAN_DOCS[3][1]), (71, CLEAN_DOCS[4][1].replace(" ", "  "))]
CONTAMINATED_DOC = (72, f"{generate_text(72, 100, vocabulary=300)} {BENCHMARK_ITEM}")
PII_DOC = (73, f"{generate_text(73, 200, vocabulary=300)} jane [at] example [dot] com")


def documents(spark, rows):
    schema = f"{DOCS_SCHEMA}, lang string, source string, n_chars long"
    return table(spark, [(*row, None, "web", 0) for row in rows], schema)


def write_data_dir(spark, data_dir, rows):
    labels = [(doc_id, 1, 0) for doc_id in range(30)]
    tables = {
        "documents": documents(spark, rows),
        "benchmark": table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"),
        "labels": table(spark, labels, "doc_id long, quality int, toxic int"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_its_injected_defects(spark, tmp_path):
    data_dir = write_data_dir(
        spark,
        tmp_path,
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            CONTAMINATED_DOC,
            PII_DOC,
            (74, None),
        ],
    )
    plan = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    redacted_doc = (73, PII_DOC[1].replace("jane [at] example [dot] com", "[EMAIL]"))
    expected = {
        "quality_rules": [*CLEAN_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC, PII_DOC],
        "simhash_near_dedup": [*CLEAN_DOCS, CONTAMINATED_DOC, PII_DOC],
        "decontamination": [*CLEAN_DOCS, PII_DOC],
        "pii": [*CLEAN_DOCS, redacted_doc],
    }
    for stage, rows in expected.items():
        stage_df = spark.read.parquet(f"{tmp_path}/out/{stage}")
        assert stage_df.dtypes == documents(spark, []).dtypes
        assert to_multiset(stage_df.select("doc_id", "text").collect()) == to_multiset(
            rows
        )
    assert stage_df.filter("n_chars > 0").select("n_chars").collect() == [
        (len(redacted_doc[1]),)
    ]
    assert {row.doc_id for row in plan.collect()} == {*range(60), 73}
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")


def test_empty_corpus_produces_no_batches(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).isEmpty()


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("quality_rules", [900, 901, 902, 903, None, 908, 910]),
        ("simhash_near_dedup", [901, 902, None, 905]),
        ("decontamination", []),
        ("pii", []),
        ("packing", []),
    ],
)
def test_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, tmp_path, stage, dropped
):
    docs = documents(spark, make_edge_case_rows()).withColumns(
        {"kept": F.lit(0), "doc_key": F.lit(0)}
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, docs, write_data_dir(spark, tmp_path, [])
    )
    retained_df = (
        result_df.filter("token_start = 0") if stage == "packing" else result_df
    )
    expected_ids = to_multiset(row[:1] for row in make_edge_case_rows()) - to_multiset(
        [doc_id] for doc_id in dropped
    )
    assert to_multiset(retained_df.select("doc_id").collect()) == expected_ids


def test_contamination_report_matches_sql_definition(spark, sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    expected = connection.sql(build_sql_definition("benchmark_contamination"))
    assert expected.filter("contaminated").fetchall()
    assert_same_rows(queries.benchmark_contamination(spark, sample_dir), expected)


def test_dedup_license_and_pii_reports_on_duplicate_document(spark, tmp_path):
    text = "é 192.0.2.1 a@b.co c [at] d.org " + "".join(f"{n:x}_" for n in range(80))
    notice = "\nReleased under the MIT License."
    data_dir = write_data_dir(spark, tmp_path, [(1, text + notice), (2, text + notice)])

    def get_duplicate_row(report):
        return tuple(report(spark, data_dir).filter("doc_id = 2").first())[1:]

    def compute_sha256(value):
        return hashlib.sha256(value.encode()).hexdigest()

    size = len(text + notice)
    spans = "email:12:18,email:19:31,ip:2:11"
    assert get_duplicate_row(queries.repeated_substrings) == (
        size + 1,
        size + 1,
        1,
        compute_sha256(""),
    )
    assert get_duplicate_row(queries.repeated_lines)[:3] == (size, size, 2)
    assert get_duplicate_row(queries.simhash_groups) == (
        f"{compute_reference_simhash(text + notice):016x}",
        1,
    )
    assert get_duplicate_row(queries.license_findings) == (
        1,
        "MIT",
        "permissive",
        "MIT",
    )
    pii_findings = get_duplicate_row(queries.personal_data_findings)
    assert pii_findings == (1, 1, 0, 0, compute_sha256("email:12:18,ip:2:11"), spans)
