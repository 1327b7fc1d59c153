"""Report queries that run each operator on a data directory and return easily compared results.

The directory holds the Parquet tables `documents` (`doc_id`, `text`, `lang`, `source`, `n_chars`),
`benchmark` (`item_id`, `text`) and `labels` (`doc_id`, `quality`, `toxic`). Where an operator
returns full texts, the report contains their digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.llm.decontamination import mark_contamination
from acerto.llm.documents import text_or_empty
from acerto.llm.importance import draw_documents, compute_good_label_fraction
from acerto.llm.licenses import scan_licenses
from acerto.llm.line_dedup import remove_repeated_units
from acerto.llm.ngram_ratio import fit_ratio_model, get_trusted_ids
from acerto.llm.packing import plan_batches
from acerto.llm.personal_data import PII_TYPES, find_personal_data
from acerto.llm.quality_rules import judge_quality
from acerto.llm.simhash import near_duplicate_groups
from acerto.llm.spans import total_length
from acerto.llm.suffix_dedup import remove_repeats
from acerto.llm.vocabulary import Vocabulary
from acerto.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items match."""
    marked = mark_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics, similarity to trusted documents and verdict."""
    docs = _read_texts(spark, data_dir)
    model = fit_ratio_model(
        docs, get_trusted_ids(read_table(spark, data_dir, "labels"))
    )
    return judge_quality(docs, model).drop("text")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicated 200-byte substrings."""
    return remove_repeats(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's weight and draw, using the good-label fraction as the sample rate."""
    docs = _read_texts(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    model = fit_ratio_model(docs, get_trusted_ids(labels))
    return draw_documents(docs, model, compute_good_label_fraction(labels)).drop(
        "doc_key"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint and the minimum id in its near-duplicate group."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    groups = near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the sentences that matched."""
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        _array_size("licenses").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        "license_category",
        F.array_join("license_sentences", ",").alias("license_sentences"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's unobfuscated PII counts by type and the spans of all PII matches."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return _array_size(
            F.filter(unobfuscated, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    unobfuscated = F.filter("personal_data", lambda span: ~span["disguised"])
    return find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *map(count_matches, PII_TYPES),
        F.sha2(format_spans(unobfuscated), 256).alias("base_sha256"),
        format_spans(F.col("personal_data")).alias("spans"),
    )


def batch_plan(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Report the padded length, batch and slot of every sequence in every document."""
    return plan_batches(
        _read_texts(spark, data_dir), Vocabulary.load(vocabulary_path)
    ).drop("doc_key")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text with previously seen lines and sentences removed, plus the removed spans."""
    formatted_spans = F.transform(
        "removed_units", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return remove_repeated_units(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.length(text_or_empty()).cast("long").alias("n_chars"),
        total_length(F.col("removed_units")).alias("n_removed"),
        _array_size("removed_units").alias("n_spans"),
        F.array_join(formatted_spans, ",").alias("removed_spans"),
        "kept_text",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("long")
