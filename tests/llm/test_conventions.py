"""Contract tests for all operators: empty input, column passthrough and Python UDF usage."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from acerto.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    mark_contamination,
)
from acerto.llm.importance import draw_documents, resample
from acerto.llm.licenses import keep_licensed, scan_licenses
from acerto.llm.line_dedup import remove_repeated_units
from acerto.llm.ngram_ratio import fit_ratio_model
from acerto.llm.packing import plan_batches
from acerto.llm.personal_data import find_personal_data, redact_personal_data
from acerto.llm.quality_rules import judge_quality, keep_quality
from acerto.llm.simhash import drop_near_duplicates, near_duplicate_groups
from acerto.llm.suffix_dedup import remove_repeats
from acerto.llm.vocabulary import Vocabulary
from acerto.operators.joins import lookup_join
from tests.llm.support import make_docs, generate_text, table

CONFLICTING_COLUMNS = (
    "other_2 doc_key words start end window hash spans bytes shard rank bucket trusted lower"
    " repeat N_WORDS kept score licenses personal_data kept_text n_removed fingerprint a.b"
).split()


def with_benchmark(operator):
    def apply(docs):
        schema = "item_id long, text string, words int"
        return operator(docs, table(docs.sparkSession, [(1, "zyzzyva", 0)], schema))

    return apply


def with_ratio_model(operator, *args):
    return lambda docs: operator(docs, fit_ratio_model(docs, docs, buckets=64), *args)


NATIVE_OPERATORS = {
    "mark_contamination": with_benchmark(mark_contamination),
    "drop_contaminated": with_benchmark(drop_contaminated),
    "cut_contamination": with_benchmark(cut_contamination),
    "judge_quality": with_ratio_model(judge_quality),
    "keep_quality": with_ratio_model(keep_quality),
    "resample": with_ratio_model(resample, 1.0),
    "scan_licenses": scan_licenses,
    "keep_licensed": keep_licensed,
}
COLUMN_PRESERVING_OPERATORS = {
    **NATIVE_OPERATORS,
    "remove_repeats": remove_repeats,
    "drop_near_duplicates": drop_near_duplicates,
    "find_personal_data": find_personal_data,
    "redact_personal_data": redact_personal_data,
    "remove_repeated_units": remove_repeated_units,
}
OPERATORS = {
    **COLUMN_PRESERVING_OPERATORS,
    "draw_documents": with_ratio_model(draw_documents, 0.5),
    "near_duplicate_groups": near_duplicate_groups,
    "plan_batches": lambda docs: plan_batches(docs, Vocabulary.load()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    assert OPERATORS[name](table(spark, [])).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_unless_overwritten_by_output(spark, name):
    docs = make_docs(spark, [generate_text(1, 60)])
    (baseline,) = OPERATORS[name](docs).collect()
    (actual,) = OPERATORS[name](
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x")))
    ).collect()
    passthrough = {
        column: "x" for column in CONFLICTING_COLUMNS if column.lower() not in baseline
    }
    assert actual.asDict() == {
        **(passthrough if name in COLUMN_PRESERVING_OPERATORS else {}),
        **baseline.asDict(),
    }
    assert len(actual) == len(actual.asDict())


@pytest.mark.parametrize("name", NATIVE_OPERATORS)
def test_plan_has_no_python_udfs_or_cross_joins(spark, name, capsys):
    NATIVE_OPERATORS[name](
        make_docs(spark, [generate_text(1, 60)]).repartition(2)
    ).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "operator", [near_duplicate_groups, remove_repeated_units, remove_repeats]
)
def test_salting_large_duplicate_group_does_not_change_results(
    spark, monkeypatch, operator
):
    shared_text = generate_text(1, 400)
    texts = (
        [shared_text] * 20
        + [f"{shared_text}\n{n}" for n in range(20)]
        + [generate_text(2, 60), None]
    )
    docs = make_docs(spark, texts)
    expected = sorted(operator(docs).collect())
    monkeypatch.setattr(
        f"{operator.__module__}.lookup_join", partial(lookup_join, rows_per_cell=1)
    )
    assert sorted(operator(docs).collect()) == expected
