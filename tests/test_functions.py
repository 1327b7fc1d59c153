"""Tests for column expressions on hand-picked values. The malformed values are synthetic."""

import csv
import itertools
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from acerto.functions import forms
from acerto.functions.delimited import count_fields, split_fields, without_null_word
from acerto.functions.labels import month_name
from acerto.functions.money import MONEY, commission_rate
from acerto.functions.order_codes import channel_of, order_key_of
from acerto.operators.frames import create_literal_df

ARABIC_FIVE = "\N{ARABIC-INDIC DIGIT FIVE}"
NON_NUMERIC_CASES = dict.fromkeys(
    (None, "", " ", "x", "5\n", "\t5", "1e3", "1 2", ARABIC_FIVE)
)

PARSING_CASES = {
    forms.dot_money: {
        **NON_NUMERIC_CASES,
        " +12.5 ": Decimal("12.50"),
        "-1.005": Decimal("-1.01"),
        "1.004" + "9" * 60: Decimal("1.00"),
        "9" * 12 + ".995": Decimal(10**12),
        **dict.fromkeys(("9" * 13, "5.", ".5", "1,5", "--1", "- 1")),
    },
    forms.comma_money: {
        **NON_NUMERIC_CASES,
        "12,50": Decimal("12.50"),
        "12.50": Decimal("12.50"),
        "1.234,56": None,
    },
    forms.br_money: {
        **NON_NUMERIC_CASES,
        "1.234,56": Decimal("1234.56"),
        "12.50": Decimal("1250.00"),
        "-0,005": Decimal("-0.01"),
        **dict.fromkeys(("R$ 5,00", "1,2,3", ".")),
    },
    forms.day_first_date: {
        **NON_NUMERIC_CASES,
        " 1/5/2020 ": date(2020, 5, 1),
        "29/02/2000": date(2000, 2, 29),
        "01/01/1900": date(1900, 1, 1),
        "31/12/2199": date(2199, 12, 31),
        **dict.fromkeys(
            ("29/02/1900", "31/12/1899", "1/1/2200", "0/1/2020", "1/13/2020")
        ),
        **dict.fromkeys(
            ("2020-05-01", "1/5/20", "001/5/2020", "1/5/2020 10:00", "1/5/2020\n")
        ),
    },
    forms.integer_id: {
        **NON_NUMERIC_CASES,
        " 007.0 ": "7",
        "00": "0",
        "10.9": "10",
        "1" * 50: "1" * 50,
        **dict.fromkeys(("-1", "7.", "7,0")),
    },
    forms.small_count: {**NON_NUMERIC_CASES, "0000999.9": 999, "0": 0, "1000": None},
    forms.text_id: {
        None: None,
        "": "",
        "007": "7",
        "00": "0",
        "007 ": "007 ",
        "07\n": "07\n",
    },
    channel_of: {
        "\N{NO-BREAK SPACE}\tLojas Americanas\N{EM SPACE}-1": "LOJAS AMERICANAS",
        "balcão 7": "BALCÃO 7",
        " -1": "",
    },
    order_key_of: {
        "ZOOM-1-007 ": "007 ",
        "ZOOM 7": "ZOOM 7",
        "CARREFOUR-202-A": "202-A",
        "Carrefour-202-A": "A",
        "ZOOM-CARREFOUR-7": "CARREFOUR-7",
        "CARREFOUR 7": "",
    },
    without_null_word: {
        "": None,
        "#N/A N/A": None,
        "nan": None,
        " NA": " NA",
        "None": "None",
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", PARSING_CASES, ids=lambda reader: reader.__name__)
def test_parsers_return_expected_values(spark, settings, reader, ansi):
    settings("spark.sql.ansi.enabled", ansi)
    input_df = create_literal_df(
        spark, list(zip(PARSING_CASES[reader])), "text string"
    ).repartition(1)
    assert (
        dict(input_df.select("text", reader(F.col("text"))).collect())
        == PARSING_CASES[reader]
    )


def test_commission_rate_rounds_half_to_even(spark):
    expected = {
        ("-0.01", "200.00"): "0.0000",
        ("0.03", "200.00"): "0.0002",
        ("0.05", "-200.00"): "0.0002",
        ("5000000.01", "20000000000.00"): "0.0003",
        ("1.00", "0.00"): "None",
    }
    amounts_df = create_literal_df(spark, list(expected), "fee string, sale string")
    rate = commission_rate(F.col("fee").cast(MONEY), F.col("sale").cast(MONEY))
    rows = amounts_df.select("*", rate).collect()
    assert {(fee, sale): str(actual) for fee, sale, actual in rows} == expected


def test_month_name_ignores_year(spark):
    expected = {date(2019, 3, 31): "MARÇO", date(2020, 12, 1): "DEZEMBRO", None: "ERRO"}
    dates_df = create_literal_df(spark, list(zip(expected)), "day date")
    assert dict(dates_df.select("day", month_name("day")).collect()) == expected


def test_field_splitting_matches_csv_module(spark):
    texts = [
        "".join(chars)
        for n in range(1, 7)
        for chars in itertools.product('é;,"', repeat=n)
    ]
    texts.append('a;"' + 'x"";' * 20_000 + '";b')
    lines_df = create_literal_df(
        spark, list(itertools.product(texts, ";,")), "line string, by string"
    )
    line_col = F.col("line")
    delimiter_col = F.col("by")
    rows = lines_df.select(
        "*",
        split_fields(line_col, delimiter_col),
        count_fields(line_col, delimiter_col),
    ).collect()
    for text, delimiter, fields, field_count in rows:
        (expected,) = csv.reader([text], delimiter=delimiter)
        assert (fields, field_count) == (expected, len(expected)), text
