"""Tests that compare the generic operators with brute-force reference implementations."""

import itertools
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from acerto.operators.components import find_connected_components
from acerto.operators.frames import create_literal_df
from acerto.operators.histograms import build_histogram, with_quantile, with_tiers
from acerto.operators.intervals import join_overlapping_intervals
from acerto.operators.ordered import with_row_number, with_running_aggregates
from acerto.operators.typos import find_single_edit_pairs
from acerto.operators.wide import column_names, get_most_frequent_labels
from tests.support import to_multiset

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def series(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice("aaaaabc"), position, rng.choice((None, rng.randrange(-50, 50))))
        for position in rng.sample(range(1000), 500)
    ]
    return create_literal_df(spark, rows, "team string, place int, value int")


@pytest.mark.parametrize("group", [[], ["team"]])
def test_row_number_matches_window_function(series, group):
    window = Window.partitionBy(*group).orderBy(F.desc("place"))
    expected_df = series.withColumn("n", F.row_number().over(window))
    assert to_multiset(
        with_row_number(series, [F.desc("place")], "n", group).collect()
    ) == to_multiset(expected_df.collect())


@pytest.mark.parametrize("group", [[], ["team"]])
def test_running_aggregates_match_window_functions(series, group):
    window = Window.partitionBy(*group).orderBy("place")
    expected_df = series.select(
        "*",
        F.coalesce(F.sum("value").over(window), F.lit(0)),
        F.max("value").over(window),
    )
    actual_df = with_running_aggregates(
        series, ["place"], {"total": "value"}, {"peak": "value"}, group
    )
    assert to_multiset(actual_df.collect()) == to_multiset(expected_df.collect())


def test_interval_join_matches_brute_force(spark):
    rng = random.Random(4)

    def make_intervals(count):
        boundaries = sorted(rng.choices(range(200), k=count))
        return [
            (*bounds, n)
            for n, bounds in enumerate(itertools.pairwise(boundaries))
            if n % 7
        ]

    left = make_intervals(150)
    right = make_intervals(25)
    expected = [
        (a, b, min(a_stop, b_stop) - max(a_start, b_start))
        for a_start, a_stop, a in left
        for b_start, b_stop, b in right
    ]
    actual_df = join_overlapping_intervals(
        create_literal_df(spark, left, "start int, stop int, a int"),
        create_literal_df(spark, right, "start int, stop int, b int"),
    )
    assert to_multiset(actual_df.collect()) == to_multiset(
        pair for pair in expected if pair[2] > 0
    )


def test_connected_components_handle_long_chains_and_high_degree_tokens(spark):
    rng = random.Random(5)
    nodes = [str(number) for number in rng.sample(range(10_000), 900)]
    chain = nodes[:300]
    star = nodes[300:600]
    others = nodes[600:]
    edges = [
        (node, f"c{n}")
        for n, pair in enumerate(itertools.pairwise(chain))
        for node in pair
    ]
    edges += [(node, "crowd") for node in star * 2]
    edges += [(rng.choice(others), str(rng.randrange(200))) for _ in range(250)]
    roots = {node: node for node, _ in edges}
    while True:
        min_root = {}
        for node, token in edges:
            min_root[token] = min(min_root.get(token, roots[node]), roots[node])
        updates = [
            (node, min_root[token])
            for node, token in edges
            if min_root[token] < roots[node]
        ]
        if not updates:
            break
        roots.update(updates)
    actual_df = find_connected_components(
        create_literal_df(spark, edges, "node string, token string")
    )
    assert to_multiset(actual_df.collect()) == to_multiset(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def classify_edit(left, right):
    if len(left) != len(right):
        short, long = sorted((left, right), key=len)
        return (
            "length"
            if short in {long[:n] + long[n + 1 :] for n in range(len(long))}
            else None
        )
    positions = [n for n in range(len(left)) if left[n] != right[n]]
    if (
        len(positions) == 2
        and positions[1] == positions[0] + 1
        and Counter(left) == Counter(right)
    ):
        return "swap"
    return "replace" if len(positions) == 1 else None


def test_single_edit_pairs_match_brute_force(spark):
    letters = "ab\N{PACKAGE}"
    texts = [
        "".join(chars)
        for size in range(5)
        for chars in itertools.product(letters, repeat=size)
    ]
    left = [(0, text) for text in texts] + [
        (1, "ab"),
        (0, "c" * 300 + "de"),
        (0, "f" * 20_000),
    ]
    right = [(0, text) for text in texts] + [(1, "ba"), (0, "c" * 300 + "ed")]
    actual_df = find_single_edit_pairs(
        create_literal_df(spark, left, "block int, ours string"),
        create_literal_df(spark, right, "block int, theirs string"),
        "ours",
        "theirs",
        ["block"],
    )
    pairs = [
        (i, a, b, classify_edit(a, b)) for i, a in left[:-1] for j, b in right if i == j
    ]
    expected = [
        (*pair, len(os.path.commonprefix(pair[1:3])) + 1) for pair in pairs if pair[3]
    ]
    assert to_multiset(
        actual_df.select("block", "ours", "theirs", "edit", "place").collect()
    ) == to_multiset(expected)


def test_long_strings_match_without_shuffling_a_copy_per_character(spark, capsys):
    text = "".join(random.Random(3).choices("0123456789é\n", k=20_000))
    right = [(0, f"{text}yx"), (0, f"{text}y"), (0, f"?{text[1:]}xy"), (0, f"xy{text}")]
    actual_df = find_single_edit_pairs(
        create_literal_df(spark, [(0, f"{text}xy")], "block int, ours string"),
        create_literal_df(spark, right, "block int, theirs string"),
        "ours",
        "theirs",
        ["block"],
    )
    expected = [("swap", 20_001), ("length", 20_001), ("replace", 1)]
    assert to_multiset(actual_df.select("edit", "place").collect()) == to_multiset(
        expected
    )
    actual_df.explain("formatted")
    plan = capsys.readouterr().out
    char_shuffles = re.findall(r"\) Exchange\nInput .*_(?:digest|character)#.*", plan)
    assert char_shuffles and not re.search(
        r"[ \[](_text|ours|theirs)#", " ".join(char_shuffles)
    )


@pytest.mark.parametrize(
    ("percent", "expected"), [(1, 1), (50, 2), (51, 7), (90, 7), (100, 30)]
)
def test_quantiles_are_not_interpolated(spark, percent, expected):
    rows = [("a", value) for value in (1, 2, 2, 2, 2, 7, 7, 7, 7, 30)]
    counts = build_histogram(
        create_literal_df(spark, rows, "team string, value int"), ["team"], "value"
    )
    actual_df = with_quantile(counts, ["team"], F.col("value"), percent, "quantile")
    assert {row.quantile for row in actual_df.collect()} == {expected}


def squared_error(tiers):
    return sum((value - sum(tier) / len(tier)) ** 2 for tier in tiers for value in tier)


def test_tiers_minimize_squared_error(spark):
    rng = random.Random(6)
    teams = {
        size: rng.choices(rng.sample(range(100), size), k=80) for size in (1, 3, 4, 14)
    }
    rows = [(team, value) for team, values in teams.items() for value in values]
    counts = build_histogram(
        create_literal_df(spark, rows, "team int, value int"), ["team"], "value"
    )
    tier_map = {
        row[:2]: row.tier for row in with_tiers(counts, ["team"], "value", 4).collect()
    }
    for team, values in teams.items():
        distinct = sorted(set(values))
        num_tiers = min(4, len(distinct))
        splits = [
            [
                [v for v in values if a <= v < b]
                for a, b in itertools.pairwise((0, *cuts, 100))
            ]
            for cuts in itertools.combinations(distinct[1:], num_tiers - 1)
        ]
        actual = [
            [v for v in values if tier_map[team, v] == n + 1] for n in range(num_tiers)
        ]
        assert actual in splits
        assert squared_error(actual) == pytest.approx(min(map(squared_error, splits)))


def test_colliding_labels_get_distinct_column_names():
    labels = ["COMISSÃO", "Comissão ", "Comissão", "comissao 2", "", "`.", "税"]
    names = column_names(labels, "type")
    assert names["Comissão"] == "type_comissao"
    assert len(set(names.values())) == len(labels)
    assert all(name.isidentifier() and name.islower() for name in names.values())
    assert names == column_names(reversed(labels), "type")


def test_most_frequent_labels_respect_pivot_limit_and_flag_truncation(spark, settings):
    settings("spark.sql.pivotMaxValues", "3")
    assert get_most_frequent_labels(spark.range(3)) == ([0, 1, 2], False)
    assert get_most_frequent_labels(spark.range(4).union(spark.range(3, 4))) == (
        [3, 0, 1],
        True,
    )
