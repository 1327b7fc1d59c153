"""Link unmatched orders whose numbers and amounts both differ, by probabilistic record linkage.

Candidates are pairs with similar order numbers. Order numbers are dense, so most candidates are
false matches. A Fellegi-Sunter model separates true matches from false ones, with both
distributions estimated from matched orders. These show how amounts and dates compare in a true
match. Run through the same candidate search as decoys (negative examples whose true match is known
to be elsewhere), they also give the distribution and rate of false matches. That rate depends
heavily on the edit position: consecutive orders differ in their last digits, whereas only a typo
changes a digit that all orders share.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acerto.functions.labels import first_matching_label
from acerto.operators.balances import ERP_ONLY, FEED_ONLY, is_on_both_sides
from acerto.operators.frames import union_by_name
from acerto.operators.joins import salted_join
from acerto.operators.typos import find_single_edit_pairs
from acerto.plans.inputs import read_balances
from acerto.sinks.datasets import publish
from acerto.workspace import resolve_output_folder, scratch_space

MIN_MATCH_PROBABILITY = 0.5

# Edit type for a number that differs only by surrounding text, padding or zeros.
DECORATED = "decorated"

_TYPO_COLUMNS = ("edit", "place")
_PATTERN_COLUMNS = ("marketplace", *_TYPO_COLUMNS, "amount_band", "lag_band")

# Additive smoothing: the assumed number of bands and the pseudocount added to each.
_NUM_BANDS = 12
_SMOOTHING = 0.5


def find_candidates(balances: DataFrame) -> DataFrame:
    """Pair each invoiced order with every ledger-only order that has a similar number.

    The ERP key is entered manually and may have arbitrary text around the number. The full key,
    each run of digits and all digits concatenated are therefore tried, each allowing one further
    edit. `is_decoy` marks orders that are already matched.
    """
    digits = F.regexp_replace("order_key", "[^0-9]+", "")
    digit_runs = F.regexp_extract_all(
        F.concat_ws(" ", "order_key", digits), F.lit("[1-9][0-9]*"), 0
    )
    erp_orders = balances.filter(F.col("status") != FEED_ONLY).select(
        "marketplace",
        F.col("order_key").alias("erp_key"),
        F.explode(F.array_union(F.array("order_key"), digit_runs)).alias("number"),
        "erp_total",
        "opened_date",
        is_on_both_sides().alias("is_decoy"),
    )
    feed_orders = balances.filter(F.col("status") == FEED_ONLY).select(
        "marketplace",
        F.col("order_key").alias("feed_key"),
        "feed_total",
        "first_entry_date",
    )
    same_number_pairs = salted_join(
        erp_orders,
        feed_orders.withColumn("number", F.col("feed_key")),
        ["marketplace", "number"],
    )
    typo_pairs = find_single_edit_pairs(
        erp_orders, feed_orders, "number", "feed_key", ["marketplace"]
    )
    decorated_pairs = same_number_pairs.withColumns(
        {"edit": F.lit(DECORATED), "place": F.lit(0)}
    )
    # Deduplicate pairs found through several variants of a key, keeping the smallest edit.
    pairs = union_by_name([decorated_pairs, typo_pairs]).drop("number")
    unique_pairs = pairs.groupBy(*pairs.drop(*_TYPO_COLUMNS).columns).agg(
        F.min(F.struct(*_TYPO_COLUMNS)).alias("slip")
    )
    return _add_comparison_bands(unique_pairs.select("*", "slip.*").drop("slip"))


def fit_model(balances: DataFrame, candidates: DataFrame) -> DataFrame:
    """Estimate the `probability` that a candidate is a true match, per comparison pattern."""
    observations = union_by_name(
        [
            _add_comparison_bands(balances.filter(is_on_both_sides())).withColumn(
                "kind", F.lit("paired")
            ),
            candidates.withColumn(
                "kind", F.when(F.col("is_decoy"), "decoy").otherwise("leftover")
            ),
        ]
    )
    kinds = ("paired", "decoy", "leftover")
    counts = observations.groupBy(*_PATTERN_COLUMNS).agg(
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds]
    )
    unmatched_per_decoy = F.count_if(F.col("status") == ERP_ONLY) / (
        F.count_if(is_on_both_sides()) + 1
    )
    scale_factors = balances.groupBy("marketplace").agg(
        unmatched_per_decoy.alias("scale")
    )
    patterns = counts.join(F.broadcast(scale_factors), "marketplace").repartition(
        "marketplace"
    )
    return (
        _add_match_probability(patterns)
        .filter(F.col("leftover") > 0)
        .select(*_PATTERN_COLUMNS, "probability")
    )


def select_best_links(
    candidates: DataFrame,
    model: DataFrame,
    min_probability: float = MIN_MATCH_PROBABILITY,
) -> DataFrame:
    """Select one-to-one links: keep the most probable link per ERP key, then per ledger key."""
    scored_links = (
        candidates.filter(~F.col("is_decoy"))
        .join(model, list(_PATTERN_COLUMNS))
        .filter(F.col("probability") >= min_probability)
        .select(
            "marketplace",
            "erp_key",
            "feed_key",
            "edit",
            "erp_total",
            "feed_total",
            "lag_days",
            "probability",
        )
    )
    return _get_best_link_per_key(
        _get_best_link_per_key(scored_links, "erp_key"), "feed_key"
    )


def learned_order_linkage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link unmatched invoices and ledger orders; publish the `links` and the fitted `model`."""
    folder = resolve_output_folder(spark, output_dir, "linkage")
    with scratch_space(spark, "linkage") as scratch:
        balances = scratch.staged(read_balances(spark, data_dir), "balances")
        candidates = scratch.staged(find_candidates(balances), "candidates")
        model = publish(fit_model(balances, candidates), f"{folder}/model")
        return publish(select_best_links(candidates, model), f"{folder}/links")


def _add_match_probability(patterns: DataFrame) -> DataFrame:
    """Add each pattern's match `probability`, from its expected true and false match counts.

    Amount bands may be distributed differently for unmatched and matched orders, so after a first
    pass their distribution is re-estimated from the candidates, weighted by match probability.
    """

    def window_sum(kind: str, *partition_cols: str) -> Column:
        return F.sum(kind).over(Window.partitionBy("marketplace", *partition_cols))

    def smoothed_share(kind: str, band: str, *partition_cols: str) -> Column:
        smoothed_total = window_sum(kind, *partition_cols) + _SMOOTHING * _NUM_BANDS
        return (window_sum(kind, *partition_cols, band) + _SMOOTHING) / smoothed_total

    def match_probability(amount_share: Column) -> Column:
        match_weight = F.col("support") * amount_share
        return match_weight / (match_weight + F.col("doubt"))

    false_matches = (window_sum("decoy", *_TYPO_COLUMNS) + _SMOOTHING) * F.col("scale")
    true_matches = F.greatest(
        window_sum("leftover", *_TYPO_COLUMNS) - false_matches, F.lit(_SMOOTHING)
    )
    evidence = {
        "doubt": false_matches
        * smoothed_share("decoy", "amount_band")
        * smoothed_share("decoy", "lag_band", *_TYPO_COLUMNS),
        "support": true_matches * smoothed_share("paired", "lag_band"),
        "paired_share": smoothed_share("paired", "amount_band"),
    }
    paired_share = F.col("paired_share")
    updated_share = (
        window_sum("likely", "amount_band") + paired_share * _NUM_BANDS
    ) / (window_sum("likely") + _NUM_BANDS)
    return (
        patterns.withColumns(evidence)
        .withColumn("likely", F.col("leftover") * match_probability(paired_share))
        .withColumn("probability", match_probability(updated_share))
    )


def _add_comparison_bands(pairs: DataFrame) -> DataFrame:
    """Add the amount comparison band, the lag in days and its log2 band."""
    erp_total = F.col("erp_total")
    feed_total = F.col("feed_total")
    ratio = F.try_divide(feed_total.cast("double"), erp_total.cast("double"))
    amount_bands = {
        "equal": feed_total == erp_total,
        "within_cents": F.abs(feed_total - erp_total) <= 0.1,
        "no_sale": feed_total <= 0,
        "nothing_invoiced": erp_total <= 0,
        "half": F.abs(ratio - 0.5) < 0.002,
        "multiple": (ratio > 1.5) & (F.abs(ratio - F.round(ratio)) < 0.002),
        "slightly_lower": ratio.between(0.85, 1),
        "slightly_higher": ratio.between(1, 1.2),
        "lower": ratio.between(0.5, 0.85),
        "higher": ratio.between(1.2, 2),
        "far_lower": ratio < 0.5,
    }
    lag = F.datediff("first_entry_date", "opened_date")
    return pairs.withColumns(
        {
            "amount_band": first_matching_label(amount_bands, "far_higher"),
            "lag_days": lag,
            "lag_band": F.when(lag >= 0, F.floor(F.log2(lag + 1))).otherwise(-1),
        }
    )


def _get_best_link_per_key(links: DataFrame, key: str) -> DataFrame:
    link = F.struct(*links.columns)
    best_link = F.max(F.struct("probability", link.alias("link"))).alias("best")
    return links.groupBy("marketplace", key).agg(best_link).select("best.link.*")
