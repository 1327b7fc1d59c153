"""Tests that approximate results are within tolerance of the exact values."""

from collections import Counter, defaultdict

import pytest

from acerto.plans.commissions.tariffs import commission_tiers
from acerto.plans.orders.differences import PERCENTS, approx_difference_quantiles
from acerto.plans.orders.volumes import approx_order_counts, estimate_orders
from acerto.plans.quality.values import frequent_keys
from acerto.sinks.datasets import read_published
from acerto.sources.layouts import LAYOUTS
from tests.support import connect_duckdb, run_reference_query, fetch_records


@pytest.fixture(params=["larger_sample", "messy", "empty"])
def data_dir(request):
    """Provide each data directory, including one with too many keys for the sketches to be exact."""
    return request.getfixturevalue(f"{request.param}_dir")


def test_approx_order_counts_by_month_and_range(spark, data_dir, tmp_path):
    keys_by_group = defaultdict(list)
    keys_since_june = defaultdict(set)
    for entry in fetch_records(run_reference_query(data_dir, "ledger_entries")):
        if entry["feed_key"] not in ("", "-1"):
            month = f"{entry['received_date']:%Y-%m}"
            for period in (month, "all"):
                keys_by_group[entry["marketplace"], period].append(entry["feed_key"])
            if month >= "2020-06":
                keys_since_june[entry["marketplace"]].add(entry["feed_key"])
    rows = approx_order_counts(spark, data_dir, str(tmp_path)).collect()
    assert {row[:2]: row[2:] for row in rows} == {
        group: (len(keys), pytest.approx(len(set(keys)), rel=0.03))
        for group, keys in keys_by_group.items()
    }
    sketches_df = read_published(spark, str(tmp_path)).filter("period >= '2020-06'")
    estimates = estimate_orders(sketches_df, "marketplace").drop("entries").collect()
    exact_counts = {
        marketplace: len(keys) for marketplace, keys in keys_since_june.items()
    }
    assert dict(estimates) == pytest.approx(exact_counts, rel=0.03)


def test_difference_quantiles_are_within_rank_tolerance(spark, data_dir):
    differences = defaultdict(list)
    for order in fetch_records(
        run_reference_query(data_dir, "order_balances").filter("status = 'different'")
    ):
        differences[order["marketplace"]].append(abs(order["difference"]))
    rows = approx_difference_quantiles(spark, data_dir).collect()
    assert len(rows) == len(differences) * len(PERCENTS)
    for marketplace, percent, order_count, amount in rows:
        values = differences[marketplace]
        target_rank = len(values) * percent / 100
        tolerance = len(values) * 0.001 + 1
        assert order_count == len(values)
        assert amount in values
        assert sum(value < amount for value in values) <= target_rank + tolerance
        assert sum(value <= amount for value in values) >= target_rank - tolerance


def test_includes_all_frequent_keys_and_excludes_rare_keys(spark, data_dir):
    rows = frequent_keys(spark, data_dir).collect()
    for layout in LAYOUTS:
        keys = (
            connect_duckdb(data_dir)
            .sql(f"SELECT {layout.key} FROM {layout.table}")
            .fetchall()
        )
        counts = Counter(key or "" for (key,) in keys)
        rows_by_key = {
            row.key_text: row for row in rows if row.table_name == layout.table
        }
        assert {
            key for key, count in counts.items() if count >= 0.01 * len(keys)
        } <= set(rows_by_key)
        for key, row in rows_by_key.items():
            assert row.table_rows == len(keys)
            assert counts[key] >= 0.005 * len(keys)
            assert abs(row.row_estimate - counts[key]) <= 0.001 * len(keys)


def test_commission_tier_statistics_are_exact(spark, data_dir):
    rates = defaultdict(list)
    for order in fetch_records(run_reference_query(data_dir, "order_commissions")):
        if 0 < order["rate"] <= 0.5:
            rates[order["marketplace"]].append(order["rate"])
    rows = sorted(commission_tiers(spark, data_dir).collect())
    assert {row.marketplace for row in rows} == set(rates)
    for marketplace, remaining in rates.items():
        tiers = [row for row in rows if row.marketplace == marketplace]
        assert [row.tier for row in tiers] == [1, 2, 3, 4][: len(set(remaining))]
        for tier in tiers:
            tier_rates = [rate for rate in remaining if rate <= tier.max_rate]
            remaining = [rate for rate in remaining if rate > tier.max_rate]
            assert tier[2:] == (
                min(tier_rates),
                max(tier_rates),
                pytest.approx(sum(tier_rates) / len(tier_rates)),
                len(tier_rates),
            )
        assert remaining == []
