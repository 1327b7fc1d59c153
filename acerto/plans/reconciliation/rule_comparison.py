"""What-if analysis of the match rules."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.functions.labels import choose
from acerto.functions.money import or_zero
from acerto.marketplaces import B2W, VIAVAREJO, Marketplace, MatchRule
from acerto.operators.frames import union_by_name
from acerto.operators.ledgers import ledger_orders
from acerto.operators.reconcile import (
    erp_amounts,
    prepare_erp_side,
    feed_amounts,
    aggregate_pairs,
)
from acerto.operators.workload import Workload
from acerto.plans.inputs import read_invoices, read_workload
from acerto.sources.tables import Ledgers, read_ledgers


@dataclass(frozen=True)
class Trial:
    """A match rule to evaluate on a marketplace's ledger orders, with SQL filter `looks_at`."""

    market: Marketplace
    rule: MatchRule
    looks_at: str = "true"

    def in_use(self) -> "Trial":
        """Return the baseline trial, which uses the marketplace's current rule."""
        return Trial(self.market, self.market.match_rule)

    def together_with_rule_in_use(self) -> "Trial":
        """Return a trial that requires both this rule and the baseline rule to match."""
        combined_rule = tuple(dict.fromkeys(self.rule + self.market.match_rule))
        return Trial(self.market, combined_rule, self.looks_at)


NAMED_TRIALS = (
    ("sale", Trial(B2W, B2W.match_rule)),
    ("sale_plus_shipping", Trial(B2W, (("erp_total", "sale + shipping"),))),
    ("positive_sale", Trial(B2W, B2W.match_rule, looks_at="sale > 0")),
    ("transaction", Trial(VIAVAREJO, VIAVAREJO.match_rule)),
    ("goods_payout", Trial(VIAVAREJO, (("abs(goods)", "abs(payout)"),))),
)


def compare_rules(
    invoices_df: DataFrame,
    ledgers: Ledgers,
    named_trials: Sequence[tuple[str, Trial]],
    workload: Workload | None = None,
) -> DataFrame:
    """Count the pairs each rule evaluates and matches, and those `gained` or `lost` vs. baseline.

    Gains and losses are derived from the number of pairs matching the rule, the baseline rule, and
    both. Only these three counts are needed, so the pairs are never materialized.
    """
    trials = list(
        dict.fromkeys(
            variant
            for _, trial in named_trials
            for variant in (trial, trial.in_use(), trial.together_with_rule_in_use())
        )
    )

    def count_pairs(count_col: str, trial: Trial) -> Column:
        return or_zero(
            F.sum(F.when(F.col("trial") == trials.index(trial), F.col(count_col)))
        )

    def build_metrics(name: str, trial: Trial) -> Column:
        matched_by_both = count_pairs("equal_rows", trial.together_with_rule_in_use())
        return F.struct(
            F.lit(trial.market.name).alias("marketplace"),
            F.lit(name).alias("rule_name"),
            count_pairs("paired_rows", trial).alias("paired_rows"),
            count_pairs("equal_rows", trial).alias("equal_rows"),
            (count_pairs("equal_rows", trial) - matched_by_both).alias("gained"),
            (count_pairs("equal_rows", trial.in_use()) - matched_by_both).alias("lost"),
        )

    metrics = F.array(*[build_metrics(name, trial) for name, trial in named_trials])
    erp_df = _build_erp_side_by_trial(invoices_df, trials)
    feed_df = _build_feed_side_by_trial(ledgers, trials)
    return (
        aggregate_pairs(erp_df, feed_df, ["trial"], workload=workload)
        .agg(metrics.alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def match_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matches gained or lost under the alternative B2W and Via Varejo rules."""
    ledgers = read_ledgers(spark, data_dir, [B2W, VIAVAREJO])
    workload = read_workload(spark, data_dir, ledgers)
    invoices_df = read_invoices(spark, data_dir, workload.tasks)
    return compare_rules(invoices_df, ledgers, NAMED_TRIALS, workload)


def _index_trials_by_market(
    trials: Sequence[Trial],
) -> dict[Marketplace, dict[int, Trial]]:
    trials_by_market: dict[Marketplace, dict[int, Trial]] = {}
    for trial_id, trial in enumerate(trials):
        trials_by_market.setdefault(trial.market, {})[trial_id] = trial
    return trials_by_market


def _build_erp_side_by_trial(
    invoices_df: DataFrame, trials: Sequence[Trial]
) -> DataFrame:
    trials_by_market = _index_trials_by_market(trials)
    trial_ids = {
        market.name: F.lit(list(market_trials))
        for market, market_trials in trials_by_market.items()
    }
    amounts = {
        trial_id: erp_amounts(trial.rule) for trial_id, trial in enumerate(trials)
    }
    return (
        prepare_erp_side(invoices_df, trials_by_market)
        .withColumn("trial", F.explode(choose("marketplace", trial_ids)))
        .withColumn("erp_amounts", choose("trial", amounts))
    )


def _build_feed_side_by_trial(ledgers: Ledgers, trials: Sequence[Trial]) -> DataFrame:
    def build_market_orders(
        market: Marketplace, market_trials: dict[int, Trial]
    ) -> DataFrame:
        filters = {
            trial_id: F.expr(trial.looks_at)
            for trial_id, trial in market_trials.items()
        }
        amounts = {
            trial_id: feed_amounts(trial.rule)
            for trial_id, trial in market_trials.items()
        }
        return (
            ledger_orders(ledgers[market], market)
            .withColumn("trial", F.explode(F.lit(list(market_trials))))
            .filter(choose("trial", filters))
            .select(
                "trial",
                F.lit(market.name).alias("marketplace"),
                F.col("feed_key").alias("order_key"),
                choose("trial", amounts).alias("feed_amounts"),
                F.expr(market.feed_total).alias("feed_total"),
            )
        )

    return union_by_name(
        build_market_orders(market, market_trials)
        for market, market_trials in _index_trials_by_market(trials).items()
    )
