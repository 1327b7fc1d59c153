"""Predict from an order's ERP lines alone whether its marketplace will report a different amount."""

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.functions.labels import first_matching_label
from acerto.functions.money import money_sum
from acerto.operators.balances import key_entries_by_order, key_erp_by_order
from acerto.operators.conversion import row_amount
from acerto.operators.erp import get_invoiced_lines
from acerto.operators.frames import create_literal_df, union_by_name
from acerto.operators.reconcile import ORDER_KEY_COLUMNS
from acerto.plans.inputs import read_entries
from acerto.sinks.datasets import read_dataset, write_dataset
from acerto.sinks.versions import VersionedFolder
from acerto.sources.layouts import ERP_LINES
from acerto.sources.tables import read_erp
from acerto.workspace import checkpoint_eagerly, resolve_output_folder, scratch_space

FIRST_SCORED_DAY = date(2020, 4, 1)

FEATURE_COLUMNS = (
    "marketplace",
    "branch",
    "branch_and_free_shipping",
    "repeats",
    "marketplace_and_repeats",
    "lacks_goods",
    "lacks_freight",
    "several_invoices",
    "several_arrivals",
    "magnitude",
)

_BRANCH_BUCKETS = 1024
_NUM_HASHED_FEATURES = 2**13
_RISK_DECIMAL_PLACES = 6

# Regularization strength, divided by the order count so that it weakens as the training set grows.
_PRIOR_STRENGTH = 2.0

_log = logging.getLogger(__name__)


def build_order_features(erp_lines: DataFrame) -> DataFrame:
    """Return each order's `opened_date`, `erp_total` and low-cardinality `FEATURE_COLUMNS`."""
    copies = F.col("copies")
    items = (
        key_erp_by_order(get_invoiced_lines(erp_lines))
        .withColumn("invoice", F.xxhash64("invoice_no"))
        .groupBy(
            *ORDER_KEY_COLUMNS,
            "invoice",
            "opened_date",
            "item_code",
            "goods",
            "freight",
        )
        .agg(
            F.count("*").alias("copies"),
            F.min(F.pmod(F.xxhash64("branch"), _BRANCH_BUCKETS)).alias("branch"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    duplication_label = first_matching_label(
        {"all": F.min(copies) > 1, "some": F.max(copies) > 1}, "none"
    )
    orders = items.groupBy(*ORDER_KEY_COLUMNS).agg(
        F.min("opened_date").alias("opened_date"),
        money_sum(row_amount(ERP_LINES) * copies).alias("erp_total"),
        F.min("branch").cast("string").alias("branch"),
        (money_sum("freight") == 0).alias("free_shipping"),
        duplication_label.alias("repeats"),
        F.bool_or(F.col("goods").isNull()).alias("lacks_goods"),
        F.bool_or(F.col("freight").isNull()).alias("lacks_freight"),
        (F.min("invoice") != F.max("invoice")).alias("several_invoices"),
        (F.min("first_received") != F.max("last_received")).alias("several_arrivals"),
    )
    return orders.withColumns(
        {
            "branch_and_free_shipping": F.concat_ws("/", "branch", "free_shipping"),
            "marketplace_and_repeats": F.concat_ws("/", "marketplace", "repeats"),
            "magnitude": F.floor(F.log10(F.greatest("erp_total", F.lit(1)))).cast(
                "string"
            ),
        }
    )


def label_orders(features: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the features of the orders present in a ledger, labelled with `is_different`."""
    entries_by_order = key_entries_by_order(entries).groupBy(*ORDER_KEY_COLUMNS)
    feed_totals = entries_by_order.agg(money_sum("order_value").alias("feed_total"))
    return features.join(feed_totals, list(ORDER_KEY_COLUMNS)).select(
        *features.columns,
        (F.col("feed_total") != F.col("erp_total")).alias("is_different"),
    )


def fit_model(training_orders: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the order features.

    Orders with identical features and labels are aggregated into weighted rows, so the data is
    scanned once rather than once per iteration. The few resulting rows are fitted in a fixed
    order, which makes training deterministic.
    """
    counts = training_orders.groupBy(
        *FEATURE_COLUMNS, F.col("is_different").cast("double").alias("label")
    ).count()
    # One featureless row per class keeps the fit defined for any training set, even an empty one.
    pseudocounts = create_literal_df(
        counts.sparkSession, [(0, 1), (1, 1)], "label double, count bigint"
    )
    weighted_rows = (
        union_by_name([counts, pseudocounts])
        .repartition(1)
        .sortWithinPartitions(*FEATURE_COLUMNS, "label")
    )
    weighted_rows = checkpoint_eagerly(weighted_rows)
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_STRENGTH / weighted_rows.agg(F.sum("count")).first()[0],
        standardization=False,
        tol=1e-4,
    )
    hasher = FeatureHasher(
        inputCols=FEATURE_COLUMNS,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted_rows)


def score_orders(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add each order's `risk`, the predicted probability that the ledger amount will differ."""
    risk = F.round(vector_to_array(F.col("probability"))[1], _RISK_DECIMAL_PLACES)
    return model.transform(features).select(*features.columns, risk.alias("risk"))


def evaluate(predictions: DataFrame, training_orders: DataFrame) -> DataFrame:
    """Compute the mean squared error of the model and of a per-marketplace base rate baseline."""
    label = F.col("is_different").cast("double")
    base_rates = training_orders.groupBy("marketplace").agg(F.avg(label).alias("share"))

    def mean_squared_error(prediction: Column) -> Column:
        return F.avg((prediction - label) ** 2)

    return predictions.join(F.broadcast(base_rates), "marketplace", "left").agg(
        F.count("*").alias("orders"),
        mean_squared_error(F.col("risk")).alias("model_error"),
        mean_squared_error(F.coalesce("share", F.lit(0.5))).alias("baseline_error"),
    )


def mismatch_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_scored_day: date = FIRST_SCORED_DAY,
) -> DataFrame:
    """Train on the orders opened before `first_scored_day`, and score the rest as a holdout set.

    The `model`, the holdout `scores` and their `evaluation` are published in `output_dir`.
    """
    features = build_order_features(read_erp(spark, data_dir))
    is_training = F.col("opened_date") < F.lit(first_scored_day)
    model_folder = VersionedFolder(
        spark, resolve_output_folder(spark, output_dir, "risk-model")
    )
    with scratch_space(spark, "risk") as scratch, model_folder.publishing() as path:
        orders = scratch.staged(
            label_orders(features, read_entries(spark, data_dir)), "orders"
        )
        training_orders = orders.filter(is_training)
        holdout_orders = orders.filter(~is_training)
        fit_model(training_orders).save(f"{path}/model")
        predictions = score_orders(PipelineModel.load(f"{path}/model"), holdout_orders)
        write_dataset(
            predictions.select(*ORDER_KEY_COLUMNS, "is_different", "risk"),
            f"{path}/scores",
        )
        scores = read_dataset(spark, f"{path}/scores")
        write_dataset(evaluate(scores, training_orders), f"{path}/evaluation")
    _log.info(
        "mismatch risk: %s", read_dataset(spark, f"{path}/evaluation").first().asDict()
    )
    return scores
