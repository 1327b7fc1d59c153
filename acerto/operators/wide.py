"""Build wide tables of ledger orders, with extra columns derived from the data at runtime."""

import re
import unicodedata
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acerto.functions.money import money_sum
from acerto.marketplaces import Marketplace
from acerto.operators.conversion import parse_complete_rows
from acerto.operators.ledgers import get_valid_entries, ledger_orders, sum_entry_type

# Column metadata keys that record an extra column's source entry type or header.
ENTRY_TYPE = "entry_type"
HEADER = "header"

MORE_TYPES = "more_types"
MORE_COLUMNS = "more_columns"

_COLUMN_LIMIT_SETTING = "spark.sql.pivotMaxValues"


def get_most_frequent_labels(labels: DataFrame) -> tuple[list[str], bool]:
    """Return a one-column DataFrame's top values up to the pivot limit, and whether more exist."""
    limit = int(labels.sparkSession.conf.get(_COLUMN_LIMIT_SETTING))
    counts = labels.toDF("label").groupBy("label").count()
    top_rows = counts.orderBy(F.desc("count"), "label").take(limit + 1)
    return [row.label for row in top_rows[:limit]], len(top_rows) > limit


def column_names(labels: Iterable[str], prefix: str) -> dict[str, str]:
    """Map each label to a lower-case ASCII column name, adding a numeric suffix on collision."""
    names: dict[str, str] = {}
    used_names: set[str] = set()
    # Among colliding labels, the one without padding or capitals is usually canonical, so it sorts
    # first and keeps the unsuffixed name.
    for label in sorted(
        set(labels), key=lambda text: (len(text), text.swapcase(), text)
    ):
        normalized = (
            unicodedata.normalize("NFKD", label)
            .encode("ascii", "ignore")
            .decode()
            .lower()
        )
        base_name = "_".join([prefix, *re.findall("[a-z0-9]+", normalized)])
        name, suffix = base_name, 1
        while name in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        names[label] = name
        used_names.add(name)
    return names


def build_wide_orders(raw_ledger: DataFrame, market: Marketplace) -> DataFrame:
    """Return ledger orders with a column per entry type, or per source column not in the layout.

    The number of extra columns is capped by `spark.sql.pivotMaxValues`. Beyond that, the least
    frequent labels go into `MORE_TYPES` or `MORE_COLUMNS` as JSON, which every format can store.
    """
    if market.named_types:
        return _with_type_columns(raw_ledger, market)
    if "other_columns" not in raw_ledger.columns:
        return ledger_orders(raw_ledger, market)
    other_columns = F.col("other_columns")
    headers, has_more = get_most_frequent_labels(
        raw_ledger.select(F.explode(F.map_keys(other_columns)))
    )
    passthrough_cols = [
        other_columns[header].alias(name, metadata={HEADER: header})
        for header, name in column_names(headers, "ledger").items()
    ]
    if has_more:
        overflow = F.map_filter(other_columns, lambda header, _: ~header.isin(headers))
        passthrough_cols.append(F.to_json(overflow).alias(MORE_COLUMNS))
    return ledger_orders(raw_ledger, market, also=passthrough_cols)


def get_entry_type_columns(wide_ledger: DataFrame) -> dict[str, str]:
    """Map each pivoted column of a wide ledger to its entry type."""
    fields = [field for field in wide_ledger.schema if ENTRY_TYPE in field.metadata]
    return {field.name: field.metadata[ENTRY_TYPE] for field in fields}


def _with_type_columns(raw_ledger: DataFrame, market: Marketplace) -> DataFrame:
    types, has_more = get_most_frequent_labels(
        parse_complete_rows(raw_ledger, market.layout).select("entry_type")
    )
    type_sums = [
        sum_entry_type(entry_type).alias(name, metadata={ENTRY_TYPE: entry_type})
        for entry_type, name in column_names(types, "type").items()
    ]
    orders = ledger_orders(raw_ledger, market, also=type_sums)
    if not has_more:
        return orders
    overflow = (
        get_valid_entries(raw_ledger, market)
        .filter(~F.col("entry_type").isin(types))
        .groupBy(*market.grain, "entry_type")
        .agg(money_sum("amount").alias("amount"))
        .groupBy(*market.grain)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("entry_type", "amount"))).alias(
                MORE_TYPES
            )
        )
    )
    return orders.join(
        overflow.withColumn(MORE_TYPES, F.to_json(MORE_TYPES)), [*market.grain], "left"
    )
