"""Tests for the mismatch risk and record linkage models on held-out orders."""

import random
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from acerto.operators.frames import create_literal_df
from acerto.plans.learning import linkage
from acerto.plans.learning.risk import mismatch_risk
from acerto.sinks.datasets import read_dataset
from acerto.sinks.versions import VersionedFolder
from tests.support import (
    to_multiset,
    connect_duckdb,
    run_reference_query,
    fetch_records,
    write_tables,
)
from tests.test_matching import BALANCE_SCHEMA


def get_paired_orders(data_dir):
    balances = run_reference_query(data_dir, "order_balances").filter(
        "invoices > 0 AND entries > 0"
    )
    return fetch_records(balances.order("marketplace, order_key"))


def test_risk_model_beats_historical_marketplace_mismatch_rate(
    spark, larger_sample_dir, tmp_path
):
    history, holdout = defaultdict(list), []
    for order in get_paired_orders(larger_sample_dir):
        is_different = order["status"] == "different"
        if order["opened_date"] < date(2020, 4, 1):
            history[order["marketplace"]].append(is_different)
        else:
            holdout.append((order["marketplace"], order["order_key"], is_different))
    rows = mismatch_risk(spark, larger_sample_dir, str(tmp_path)).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(holdout)
    base_rate = {
        name: sum(outcomes) / len(outcomes) for name, outcomes in history.items()
    }
    brier_score = sum((row.risk - row.is_different) ** 2 for row in rows) / len(rows)
    baseline = sum(
        (base_rate[row.marketplace] - row.is_different) ** 2 for row in rows
    ) / len(rows)
    assert brier_score < 0.9 * baseline
    report_df = read_dataset(
        spark, f"{VersionedFolder(spark, str(tmp_path)).current()}/evaluation"
    )
    assert tuple(report_df.first()) == pytest.approx((len(rows), brier_score, baseline))


def test_risk_scores_are_independent_of_partitioning_and_holdout_ledger_amounts(
    spark, settings, sample_dir, tmp_path
):
    connection = connect_duckdb(sample_dir)
    tables = {
        name: fetch_records(connection.table(name))
        for name in ("erp_lines", "zoom_ledger")
    }
    before = mismatch_risk(spark, write_tables(tmp_path / "before", **tables)).collect()
    holdout_keys = {row.order_key for row in before}
    for row in tables["zoom_ledger"]:
        if row["feed_key"] in holdout_keys:
            row["cycle_amount"] = "0,01"
    tables["erp_lines"].reverse()
    settings("spark.sql.shuffle.partitions", "3")
    after = mismatch_risk(spark, write_tables(tmp_path / "after", **tables)).collect()
    assert to_multiset(before) != to_multiset(after)
    assert {row.order_key: row.risk for row in before} == {
        row.order_key: row.risk for row in after
    }


def test_risk_defaults_to_one_half_without_training_data(spark, messy_dir):
    rows = mismatch_risk(spark, messy_dir, first_scored_day=date(1900, 1, 1)).collect()
    assert {row.risk for row in rows} == {0.5}


def inject_typo(rng, key):
    """Return the key with a random synthetic typo or extra surrounding text."""
    position = rng.randrange(1, len(key) - 1)
    prefix = key[:position]
    suffix = key[position + 1 :]
    return rng.choice(
        (
            prefix + suffix,
            prefix + rng.choice("0123456789") + suffix,
            prefix + suffix[0] + key[position] + suffix[1:],
            f"PED 0{key} urgente",
            f"2a via {key}",
            f"{prefix}.{key[position:]}",
        )
    )


def test_linkage_recovers_pairs_with_corrupted_keys(spark, larger_sample_dir):
    rng = random.Random(8)
    rows = []
    true_links = set()
    orders = get_paired_orders(larger_sample_dir)
    used_keys = {order["order_key"] for order in orders}
    for order in orders:
        name = order["marketplace"]
        key = order["order_key"]
        total = order["erp_total"]
        opened = order["opened_date"]
        reported = order["first_entry_date"]
        typo_key = inject_typo(rng, key)
        draw = rng.random()
        feed_only_row = (
            name,
            key,
            "feed_only",
            None,
            reported,
            Decimal(0),
            order["feed_total"],
        )
        if order["status"] == "different" and draw < 0.2 and typo_key not in used_keys:
            rows += [
                (name, typo_key, "erp_only", opened, None, total, Decimal(0)),
                feed_only_row,
            ]
            true_links.add((name, typo_key, key))
            used_keys.add(typo_key)
        elif draw > 0.95:
            rows.append((name, key, "erp_only", opened, None, total, Decimal(0)))
        elif draw > 0.9:
            rows.append(feed_only_row)
        else:
            rows.append(
                (
                    name,
                    key,
                    order["status"],
                    opened,
                    reported,
                    total,
                    order["feed_total"],
                )
            )
    balances = create_literal_df(spark, rows, BALANCE_SCHEMA).checkpoint()
    candidates = linkage.find_candidates(balances).checkpoint()
    links = linkage.select_best_links(
        candidates, linkage.fit_model(balances, candidates)
    ).collect()
    predicted_links = {row[:3] for row in links}
    assert len(predicted_links & true_links) >= 0.95 * len(predicted_links)
    assert len(predicted_links & true_links) >= 0.85 * len(true_links)


def test_candidates_compare_full_key_and_allow_at_most_one_edit(spark):
    day, long_key = date(2020, 1, 1), "9" * 30 + "12"
    # Keys with synthetic typos; the last one is two edits away from its feed key.
    erp_keys = ["2a via 500012345601", "pedido-avulsa", "9" * 30 + "13", "500012340000"]
    rows = [
        ("b2w", key, "erp_only", day, None, Decimal(1), Decimal(0)) for key in erp_keys
    ]
    feed_keys = ["500012345601", "pedido-avulso", long_key, "500012340099"]
    rows += [
        ("b2w", key, "feed_only", None, day, Decimal(0), Decimal(1))
        for key in feed_keys
    ]
    candidates = linkage.find_candidates(create_literal_df(spark, rows, BALANCE_SCHEMA))
    pairs = candidates.select("erp_key", "feed_key", "place").collect()
    assert to_multiset(pairs) == to_multiset(zip(erp_keys, feed_keys, [0, 13, 32]))


def test_linkage_pairs_unmatched_orders_one_to_one(spark, data_dir):
    links = linkage.learned_order_linkage(spark, data_dir).collect()
    balances = fetch_records(run_reference_query(data_dir, "order_balances"))
    status = {
        (order["marketplace"], order["order_key"]): order["status"]
        for order in balances
    }
    for column, expected in (("erp_key", "erp_only"), ("feed_key", "feed_only")):
        orders = [(row.marketplace, row[column]) for row in links]
        assert len(set(orders)) == len(orders)
        assert all(status[order] == expected for order in orders)
    assert all(0.5 <= row.probability <= 1 for row in links)
