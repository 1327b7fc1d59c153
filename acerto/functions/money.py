"""Exact money arithmetic. Amounts are decimals, so 0.10 + 0.20 equals 0.30."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
GRAND_TOTAL = "decimal(38,2)"
RATE_PLACES = 4


def or_zero(amount: Column | str) -> Column:
    """Replace null amounts with 0."""
    return F.coalesce(amount, F.lit(0))


def money_sum(amount: Column | str) -> Column:
    """Sum amounts at order-level precision, returning 0 for empty or all-null input."""
    return or_zero(F.sum(amount)).cast(MONEY)


def grand_total(amount: Column | str) -> Column:
    """Sum amounts at ledger-level precision, returning 0 for empty or all-null input."""
    return or_zero(F.sum(amount)).cast(GRAND_TOTAL)


def commission_rate(commission: Column, base: Column) -> Column:
    """Return `abs(commission / base)` rounded half to even, or null when `base` is 0.

    Both operands are cast to `MONEY` first because Spark keeps only six decimal places when
    dividing wider decimals, which would round near-ties incorrectly.
    """
    return F.bround(
        F.abs(F.try_divide(commission.cast(MONEY), base.cast(MONEY))), RATE_PLACES
    )
