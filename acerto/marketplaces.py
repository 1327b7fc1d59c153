"""Per-marketplace business rules, declared as configuration for the shared operators."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from acerto.errors import UnknownMarketplaceError
from acerto.sources import layouts

# Pairs of (invoice, ledger order) SQL expressions. A match requires every pair to be equal.
MatchRule = tuple[tuple[str, str], ...]


@dataclass(frozen=True, eq=False)
class Marketplace:
    """Rules for aggregating a marketplace's ledger and reconciling it with the ERP.

    Attributes:
        name: Identifier used in folders, requests and results.
        layout: Layout of the ledger export.
        channels: ERP sales channels that map to this marketplace.
        match_rule: Equality conditions for an invoice to match a ledger order.
        feed_total: SQL expression for the amount the customer paid, according to a ledger order.
        grain: Grouping columns that identify a ledger order; empty for row-level comparison.
        named_types: Mapping of order column to the entry type it sums; empty if the ledger is in
            wide format (a column per measure) rather than long format (a row per measure).
        sale_types: Entry types that make up the amount the customer paid.
        commission_type: Entry type of the marketplace's commission.
        rate_bases: Mapping of commission rate column to the SQL expression for its denominator.
        type_column: Ledger column that holds the entry type.
        repeat_key: Deduplication key, needed because exports overlap.
        has_sub_orders: Whether order numbers have a sub-order suffix such as `-A`.
        pays_in_instalments: Whether amounts are for one instalment rather than the whole order.
        pairs_any_channel: Whether ledger orders are matched against invoices from all sales
            channels. If so, unmatched invoices are not discrepancies and are excluded.
    """

    name: str
    layout: layouts.Layout
    channels: tuple[str, ...]
    match_rule: MatchRule
    feed_total: str
    grain: tuple[str, ...] = ()
    named_types: Mapping[str, str] = field(default_factory=dict)
    sale_types: tuple[str, ...] = ()
    commission_type: str | None = None
    rate_bases: Mapping[str, str] = field(default_factory=dict)
    type_column: str | None = "entry_type"
    repeat_key: tuple[str, ...] = ()
    has_sub_orders: bool = False
    pays_in_instalments: bool = False
    pairs_any_channel: bool = False


# Channel names must match the ERP's spelling, and entry types must match each marketplace's ledger.

B2W = Marketplace(
    name="b2w",
    layout=layouts.B2W_LEDGER,
    channels=("B2W_NEW_API", "LOJAS AMERICANAS", "SHOPTIME", "SUBMARINO"),
    match_rule=(("erp_total", "sale"),),
    feed_total="sale",
    grain=("feed_key", "store", "order_date", "order_ref"),
    named_types={"sale": "Venda Marketplace", "shipping": "Frete B2W Entrega"},
    sale_types=("Venda Marketplace",),
    commission_type="Comissão",
)

CARREFOUR = Marketplace(
    name="carrefour",
    layout=layouts.CARREFOUR_LEDGER,
    channels=("CARREFOUR",),
    match_rule=(("goods", "sale"), ("freight", "shipping")),
    feed_total="sale + shipping",
    grain=("feed_key",),
    named_types={
        "sale": "Valor do pedido",
        "shipping": "Valor do envio do pedido",
        "commission": "Taxas de comissão",
    },
    sale_types=("Valor do pedido", "Valor do envio do pedido"),
    commission_type="Taxas de comissão",
    rate_bases={
        "commission_rate": "sale",
        "commission_rate_with_freight": "sale + shipping",
    },
    repeat_key=("raw_key", "entry_type", "amount"),
    has_sub_orders=True,
)

COLOMBO = Marketplace(
    name="colombo",
    layout=layouts.COLOMBO_LEDGER,
    channels=("COLOMBO",),
    match_rule=(("erp_total", "feed_total"),),
    feed_total="feed_total",
    grain=("feed_key", "order_ref", "order_date_text", "instalments"),
    named_types={"sale": "Venda Marketplace", "commission": "Comissão"},
    sale_types=("Venda Marketplace",),
    commission_type="Comissão",
    rate_bases={"commission_rate": "sale"},
    pays_in_instalments=True,
)

VIAVAREJO = Marketplace(
    name="viavarejo",
    layout=layouts.VIAVAREJO_LEDGER,
    channels=("VIAVAREJO",),
    match_rule=(("abs(erp_total)", "abs(txn_amount)"),),
    feed_total="txn_amount",
    grain=("feed_key",),
    type_column="txn_type",
    pairs_any_channel=True,
)

ZOOM = Marketplace(
    name="zoom",
    layout=layouts.ZOOM_LEDGER,
    channels=("ZOOM",),
    match_rule=(("erp_total", "cycle_amount"),),
    feed_total="cycle_amount",
    type_column=None,
)

MARKETPLACES = (B2W, CARREFOUR, COLOMBO, VIAVAREJO, ZOOM)
MARKETPLACE_NAMES = tuple(marketplace.name for marketplace in MARKETPLACES)
ENTRY_MARKETPLACES = tuple(
    marketplace for marketplace in MARKETPLACES if marketplace.named_types
)


def get_marketplace(name: str) -> Marketplace:
    """Look up a marketplace by name, ignoring case and surrounding whitespace."""
    for marketplace in MARKETPLACES:
        if marketplace.name == name.strip().lower():
            return marketplace
    raise UnknownMarketplaceError(
        f"unknown marketplace {name!r}; choose one of {', '.join(MARKETPLACE_NAMES)}"
    )
