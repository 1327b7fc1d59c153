"""Layout definitions for each export: CSV dialect, headers and field parsers."""

from dataclasses import dataclass, replace

from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from acerto.functions import forms
from acerto.functions.order_codes import BLANK_KEY, NO_DELIVERY_KEY

LATIN_1 = "ISO-8859-1"
UTF_8 = "UTF-8"


@dataclass(frozen=True)
class Field:
    """One column of an export.

    Attributes:
        name: The column name in this library.
        header: The column name in the exported files.
        form: The parser for the raw text.
        default: The fallback for a null or unparseable value.
        required: Whether a snapshot is unusable when none of its files has this header.
        occurrence: The 1-based occurrence to use when the header is duplicated in a file.
    """

    name: str
    header: str
    form: forms.FieldParser = forms.plain_text
    default: str | None = None
    required: bool = True
    occurrence: int = 1


@dataclass(frozen=True)
class Layout:
    """The schema and CSV dialect of one export type.

    Attributes:
        table: The name of the table that holds its rows.
        fields: The column definitions.
        key: The column that identifies the order.
        essential: The columns needed to reconcile a row, in priority order.
        amounts: The columns that sum to a row's total amount.
        encoding: The character encoding of its files.
        separator: The field delimiter.
        keeps_other_columns: Whether undeclared columns are passed through to the results.
    """

    table: str
    fields: tuple[Field, ...]
    key: str = "feed_key"
    essential: tuple[str, ...] = ()
    amounts: tuple[str, ...] = ("amount",)
    encoding: str = UTF_8
    separator: str = ";"
    keeps_other_columns: bool = False

    @property
    def columns(self) -> list[str]:
        """The names of the exported columns."""
        return [field.name for field in self.fields]

    @property
    def checked_fields(self) -> list[Field]:
        """The fields that can fail to parse."""
        return [field for field in self.fields if field.form not in forms.TEXT_PARSERS]

    @property
    def money_columns(self) -> list[str]:
        """The names of the monetary columns."""
        return [
            field.name for field in self.fields if field.form in forms.MONEY_PARSERS
        ]

    @property
    def schema(self) -> StructType:
        """The raw row schema: every field as a string, then the source file and arrival time."""
        string_fields = [
            StructField(name, StringType()) for name in (*self.columns, "source_file")
        ]
        return StructType(
            [*string_fields, StructField("received_at", TimestampNTZType())]
        )

    def without_optional_fields(self) -> "Layout":
        """Prune optional fields for jobs that copy rows, since free text can dominate row size."""
        return replace(
            self, fields=tuple(field for field in self.fields if field.required)
        )


# The headers below are spelt exactly as the ERP and the marketplaces export them.

ERP_LINES = Layout(
    table="erp_lines",
    fields=(
        Field("order_code", "Cod Pedido Comprador", default=BLANK_KEY),
        Field("invoice_no", "Nota Fiscal"),
        Field("opened_date", "Dt Abertura", forms.day_first_date),
        Field("goods", "Total com IPI", forms.br_money),
        Field("freight", "Frete", forms.br_money),
        Field("branch", "Filial", required=False),
        Field("item_code", "Cod Item", required=False),
        Field("remark", "Observação", required=False),
    ),
    key="order_code",
    essential=("invoice_no", "opened_date"),
    amounts=("goods", "freight"),
    encoding=LATIN_1,
)

B2W_LEDGER = Layout(
    table="b2w_ledger",
    fields=(
        Field("feed_key", "Entrega", forms.integer_id, default=NO_DELIVERY_KEY),
        Field("store", "Nome Fantasia"),
        Field("order_date", "Data pedido", forms.day_first_date),
        Field("order_ref", "Ref. Pedido", forms.text_id, default=BLANK_KEY),
        Field("entry_type", "Lançamento"),
        Field("amount", "Valor", forms.br_money),
    ),
    essential=("store", "order_date", "entry_type"),
    encoding=LATIN_1,
)

CARREFOUR_LEDGER = Layout(
    table="carrefour_ledger",
    fields=(
        Field("raw_key", "N° do pedido"),
        Field("quantity", "Quantidade", required=False),
        Field("entry_type", "Tipo"),
        Field("amount", "Quantidade", forms.dot_money, occurrence=2),
        Field("debit", "Débito", forms.dot_money),
        Field("credit", "Crédito", forms.dot_money),
    ),
    key="raw_key",
    essential=("raw_key", "entry_type"),
)

COLOMBO_LEDGER = Layout(
    table="colombo_ledger",
    fields=(
        Field("feed_key", "Número da Entrega", forms.text_id),
        Field("order_ref", "Número do pedido", forms.text_id, default=BLANK_KEY),
        Field("order_date_text", "Data do Pedido"),
        Field("instalments", "Parcelas total", forms.small_count),
        Field("entry_type", "Tipo Lançamento"),
        Field("amount", "Valor", forms.dot_money),
    ),
    essential=("feed_key", "order_date_text", "instalments", "entry_type"),
)

VIAVAREJO_LEDGER = Layout(
    table="viavarejo_ledger",
    fields=(
        Field("feed_key", "Número do Pedido", forms.text_id, default=BLANK_KEY),
        Field("txn_type", "Tipo da Transação", required=False),
        Field("txn_amount", "Valor da Transação", forms.comma_money),
        Field("commission", "Valor da Comissão Aplicado Via Varejo", forms.comma_money),
        Field("commission_original", "Valor da Comissão original", forms.comma_money),
        Field("payout", "Valor do Repasse", forms.comma_money),
    ),
    amounts=("txn_amount",),
)

ZOOM_LEDGER = Layout(
    table="zoom_ledger",
    fields=(
        Field("feed_key", "Número do Pedido", forms.integer_id),
        Field("cycle_amount", "Valor do Ciclo", forms.br_money),
        Field("commission", "Valor Comissão", forms.br_money),
        Field("payout", "Valor de Repasse", forms.br_money),
        Field("remark", "Observação", required=False),
    ),
    essential=("feed_key",),
    amounts=("cycle_amount",),
    separator=",",
    keeps_other_columns=True,
)

LAYOUTS = (
    ERP_LINES,
    B2W_LEDGER,
    CARREFOUR_LEDGER,
    COLOMBO_LEDGER,
    VIAVAREJO_LEDGER,
    ZOOM_LEDGER,
)
