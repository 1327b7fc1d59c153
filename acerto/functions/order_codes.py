"""Parse ERP order codes in the format `<channel>-<order number>`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from acerto.functions.forms import strip_white_space

# Sentinels for a missing order number. They keep a row in the results but do not identify an order.
BLANK_KEY = ""
NO_DELIVERY_KEY = "-1"

# Codes containing this text have a sub-order suffix after the number, as in `CARREFOUR-202-A`.
_SUFFIXED_CODE_MARK = "CARREFOUR"


def before_first_hyphen(text: Column | str) -> Column:
    """Return the substring before the first hyphen: `202-A` becomes `202`."""
    return F.substring_index(text, "-", 1)


def channel_of(order_code: Column) -> Column:
    """Extract the sales channel, trimmed and uppercased."""
    return F.upper(strip_white_space(before_first_hyphen(order_code)))


def order_key_of(order_code: Column) -> Column:
    """Extract the order number verbatim, including any sub-order suffix."""
    after_channel = F.substr(order_code, F.length(before_first_hyphen(order_code)) + 2)
    after_last_hyphen = F.substring_index(order_code, "-", -1)
    has_suffix = order_code.contains(_SUFFIXED_CODE_MARK)
    return F.when(has_suffix, after_channel).otherwise(after_last_hyphen)


def is_valid_order_key(key_col: str) -> Column:
    """Return whether the column contains an order number rather than a sentinel value."""
    return ~F.col(key_col).isin(BLANK_KEY, NO_DELIVERY_KEY)
