"""Build training batches from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage writes its output as Parquet, and the next stage reads that output in full. Every stage
except the last returns only `DOCUMENT_COLUMNS` and drops any other columns. Empty input produces
empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.filesystem import exists, without_wildcards
from acerto.llm.decontamination import drop_contaminated
from acerto.llm.ngram_ratio import fit_ratio_model, get_trusted_ids
from acerto.llm.packing import plan_batches
from acerto.llm.personal_data import redact_personal_data
from acerto.llm.quality_rules import keep_quality
from acerto.llm.queries import read_table
from acerto.llm.simhash import drop_near_duplicates
from acerto.llm.vocabulary import Vocabulary
from acerto.session import build_session
from acerto.workspace import resolve_output_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null or empty text. Duplicates are kept."""
    model = fit_ratio_model(docs, get_trusted_ids(read_table(spark, sf_dir, "labels")))
    return keep_quality(docs.select(DOCUMENT_COLUMNS), model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash group, with the lowest ID. Texts with no words form one group."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Rows with null or empty text are kept."""
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and recompute `n_chars`. Rows with no PII or with null text are unchanged."""
    redacted_df = redact_personal_data(docs.select(DOCUMENT_COLUMNS))
    n_chars = F.when(F.col("redacted"), F.length("text")).otherwise(F.col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).drop("redacted")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's sequences to batch slots. Null or empty text counts as one token."""
    return plan_batches(docs, Vocabulary.load())


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the batch plan.

    Each stage writes to `<output_dir>/<stage name>`. By default, `output_dir` is a new path under
    the shared folder.

    Raises:
        FileExistsError: If any stage's output already exists. Outputs are never overwritten.
    """
    folder = resolve_output_folder(spark, output_dir, "corpus")
    if existing_outputs := [
        name for name, _ in STAGES if exists(spark, f"{folder}/{name}")
    ]:
        raise FileExistsError(f"{folder} already holds {', '.join(existing_outputs)}")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(without_wildcards(f"{folder}/{name}"))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the stages' results")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
