"""Generate small, dirty exports. All values, including the malformed ones, are synthetic.

Keys, amounts and dates have low cardinality to produce many duplicates, ties and collisions,
and one hot order key accounts for about a third of the rows in every source.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from acerto.functions import forms
from acerto.marketplaces import MARKETPLACES
from acerto.sources.layouts import ERP_LINES, LAYOUTS, UTF_8
from tests.support import build_report_file_rows

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
HOT_ORDER_KEY = "777"

CHANNELS = (
    *("B2W_NEW_API", "Lojas Americanas", " shoptime\t", f"SUBMARINO{NO_BREAK_SPACE}"),
    *(
        "CARREFOUR",
        "CARREFOUR",
        "Carrefour",
        "COLOMBO",
        "colombo",
        "VIAVAREJO",
        "ViaVarejo ",
    ),
    *("ZOOM", "zoom", "Via Varejo", "Balcão"),
)
EDGE_CASE_KEYS = (
    "",
    "0",
    "00",
    "-1",
    "007",
    "7",
    "7.0",
    " 7",
    "7 ",
    "s/n",
    "1,5E+11",
    "ç7",
    "7-7",
    "A",
)
EDGE_CASE_CODES = (
    "",
    "-",
    "--",
    "CARREFOUR",
    "ZOOM",
    "COLOMBO-",
    "ZOOM-CARREFOUR-7",
    "ZOOM 7",
    "-7",
)
ENTRY_TYPES = {
    "b2w_ledger": ("Venda Marketplace",) * 3 + ("Frete B2W Entrega", "Comissão"),
    "carrefour_ledger": (
        "Valor do pedido",
        "Valor do envio do pedido",
        "Taxas de comissão",
    ),
    "colombo_ledger": ("Venda Marketplace",) * 2 + ("Comissão",),
}
EDGE_CASE_ENTRY_TYPES = (
    "",
    "sale",
    "a.b",
    "a`b",
    "A B",
    "Venda Marketplace ",
    "COMISSÃO",
    "VALOR DO PEDIDO",
)
AMOUNTS = (
    "0",
    "10.00",
    "10",
    "20.0",
    "20.01",
    "-10.00",
    "1.005",
    "-1.005",
    "1250.50",
    "16000.00",
)
FEES = ("0.50", "1.25", "1.60", "2.01", "0.00", "200.00")
DATE_STRINGS = (
    "1/5/2020",
    "01/05/2020",
    " 15/05/2020 ",
    "16/5/2020",
    "29/02/2020",
    "31/03/2019",
)
MALFORMED_VALUES = (
    "",
    " ",
    "R$ 5,00",
    "1e3",
    "5,",
    ",5",
    "1" * 13 + "x",
    "\t5",
    "5\n",
    "31/02/2020",
)
TEXT_VALUES_BY_FIELD = {
    "store": ("Loja", "Loja", "Loja", "", 'Ó "B"\tC', " a;b,c "),
    "order_date_text": ("01/06/2020", "01/06/2020", "1/6/2020", ""),
    "txn_type": ("VENDA", "VENDA", "CANCELAMENTO", "AJUSTE", "venda"),
    "instalments": ("1", "1", "2", "03", "10.0", "0", "999"),
    "remark": ("", "NA", 'tela 32", nova; ok', "x" * 5000),
}


def generate_messy_tables(seed, row_count=600):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        layout.table: _rows(
            rng, layout, row_count if layout is ERP_LINES else row_count // 3, 0.04
        )
        for layout in LAYOUTS
    }
    payouts = _rows(rng, MARKETPLACES[1].layout, 12, 0.04)
    tables["carrefour_ledger"] += [
        {
            **row,
            "raw_key": None,
            "entry_type": "Pagamento",
            "amount": f"-{rng.choice(AMOUNTS)}",
        }
        for row in payouts
    ]
    watch_list_keys = (
        HOT_ORDER_KEY,
        HOT_ORDER_KEY,
        None,
        "",
        " 7",
        "-1",
        "nowhere",
        "120",
    )
    requests = [
        (marketplace, report_date, bad_lines)
        for marketplace in (
            f"{NO_BREAK_SPACE}B2W",
            "carrefour",
            "Colombo",
            "zoom\t",
            "other",
            None,
        )
        for report_date in (None, " ", " 2020-01 ", "2020-02", "2020-03", "1999")
        for bad_lines in (None, " IGNORAR")
    ]
    request_columns = ("request_id", "marketplace", "report_date", "bad_lines")
    return {
        **tables,
        "report_files": build_report_file_rows(generate_messy_files(seed)),
        "watch_list": [
            {"order_key": key, "added_at": datetime(2020, 1, 1)}
            for key in watch_list_keys
        ],
        "run_requests": [
            dict(zip(request_columns, (n, *row))) for n, row in enumerate(requests)
        ],
    }


def generate_messy_files(seed):
    """Return a path-to-bytes mapping for an archive of valid, recoverable and invalid snapshots."""
    rng = random.Random(seed)
    files = {"other/2020-01/fup/a.csv": b"x", "zoom/2019-12/notes/a.csv": b"x"}
    for marketplace in MARKETPLACES:
        for report_date in ("2020-01", "2020-02", "31-05 [b]%"):
            for folder, layout in (
                ("fup", ERP_LINES),
                ("marketplace", marketplace.layout),
            ):
                for name in ("a.csv", "b +c.csv"):
                    rows = _rows(rng, layout, 90 if layout is ERP_LINES else 25, 0)
                    content = _render_messy_csv(rng, layout, rows)
                    files[f"{marketplace.name}/{report_date}/{folder}/{name}"] = content
        valid_dir = f"{marketplace.name}/2020-01"
        recoverable_dir = f"{marketplace.name}/2020-02"
        erp_file = files[f"{valid_dir}/fup/a.csv"]
        ledger_file = files[f"{valid_dir}/marketplace/a.csv"]
        long_line = b"\n\n" + b";," * 12 + b'"open;\r\n'
        files |= {
            f"{valid_dir}/marketplace/copy.csv": ledger_file,
            f"{valid_dir}/marketplace/shouted.CSV": b"\xff",
            f"{valid_dir}/fup/old/a.csv": erp_file,
            f"{valid_dir}/fup/header_only.csv": b"Frete;;Frete",
            f"{recoverable_dir}/fup/empty.csv": b"",
            f"{recoverable_dir}/fup/blank.csv": b"\r\n\n",
            f"{recoverable_dir}/fup/long.csv": erp_file + long_line * 2,
        }
        invalid_snapshot = {
            "b2w": {
                "fup/a.csv": erp_file,
                "marketplace/a.csv": ledger_file + long_line,
            },
            "carrefour": {
                "fup/a.csv": erp_file,
                "marketplace/a.csv": b"Quantidade;Tipo\n1;x",
            },
            "colombo": {
                "fup/a.csv": _render_messy_csv(
                    rng, ERP_LINES, _rows(rng, ERP_LINES, 30, 0.3)
                ),
                "marketplace/a.csv": ledger_file,
            },
            "viavarejo": {
                "fup/a.csv": erp_file,
                "marketplace/a.csv": ledger_file + b"\n\xe7",
            },
            "zoom": {
                "fup/a.csv": erp_file,
                "marketplace/mark_only.csv": b"\xef\xbb\xbf",
            },
        }[marketplace.name]
        files |= {
            f"{marketplace.name}/2020-03/{path}": content
            for path, content in invalid_snapshot.items()
        }
    return files


def _rows(rng, layout, min_rows, malformed_rate):
    rows = []
    while len(rows) < min_rows:
        row = {
            field.name: _random_field_value(rng, layout, field, malformed_rate)
            for field in layout.fields
        }
        if "comiss" in (row.get("entry_type") or "").lower():
            amount_field = next(
                field for field in layout.fields if field.name == "amount"
            )
            row["amount"] = _format_amount(f"-{rng.choice(FEES)}", amount_field.form)
        for _ in range(rng.choice((1, 1, 1, 1, 2))):
            received_at = datetime(2020, 4, 20) + timedelta(
                hours=12 * rng.randrange(180)
            )
            rows.append(
                {
                    **row,
                    "source_file": f"{received_at:%m-%U}.csv",
                    "received_at": received_at,
                }
            )
    return rows


def _random_field_value(rng, layout, field, malformed_rate):
    if rng.random() < 0.04:
        return None
    if field in layout.checked_fields and rng.random() < malformed_rate:
        return rng.choice(MALFORMED_VALUES)
    if field.name in TEXT_VALUES_BY_FIELD:
        return rng.choice(TEXT_VALUES_BY_FIELD[field.name])
    if field.name == "order_code":
        code = f"{rng.choice(CHANNELS)}-{_random_order_key(rng)}" + rng.choice(
            ("",) * 9 + ("-A",)
        )
        return rng.choice(EDGE_CASE_CODES) if rng.random() < 0.05 else code
    if field.name == "raw_key":
        return _random_order_key(rng) + rng.choice(("", "-A", "-A", "-B"))
    if field.form is forms.integer_id:
        return (
            rng.choice(("", "", "", "00", " "))
            + _random_order_number(rng)
            + rng.choice(("", ".0"))
        )
    if field.name == "feed_key":
        return _random_order_key(rng)
    if field.name == "entry_type":
        return rng.choice(
            EDGE_CASE_ENTRY_TYPES if rng.random() < 0.1 else ENTRY_TYPES[layout.table]
        )
    if field.form is forms.day_first_date:
        return rng.choice(DATE_STRINGS)
    if field.name == "freight" and rng.random() < 0.7:
        return "0,00"
    if field.form in forms.MONEY_PARSERS:
        return _format_amount(
            rng.choice(FEES if "commission" in field.name else AMOUNTS), field.form
        )
    return rng.choice(("", "0", "00", str(rng.randrange(60)), str(rng.randrange(60))))


def _random_order_number(rng):
    return HOT_ORDER_KEY if rng.random() < 0.33 else str(rng.randrange(90, 135))


def _random_order_key(rng):
    return (
        rng.choice(EDGE_CASE_KEYS) if rng.random() < 0.12 else _random_order_number(rng)
    )


def _format_amount(amount, parser):
    if parser is forms.dot_money:
        return amount
    with_comma = amount.replace(".", ",")
    return (
        with_comma.replace("1250", "1.250") if parser is forms.br_money else with_comma
    )


def _render_messy_csv(rng, layout, rows):
    """Render CSV bytes with rotated columns, padded headers, an extra column and some truncated rows."""
    rotation = rng.choice((0, 1, -1))
    fields = layout.fields[rotation:] + layout.fields[:rotation]
    padding = rng.choice(("", " ", f"\t{NO_BREAK_SPACE}"))
    buffer = io.StringIO(newline="")
    writer = csv.writer(
        buffer,
        delimiter=layout.separator,
        lineterminator=rng.choice(("\n", "\r\n", "\n\n")),
        quoting=rng.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL)),
    )
    if layout.encoding == UTF_8:
        buffer.write(rng.choice(("", "\N{ZERO WIDTH NO-BREAK SPACE}")))
    buffer.write(rng.choice(("", "\r\n\n")))
    writer.writerow(
        [padding + field.header + padding for field in fields] + ["Conferido"]
    )
    for row in rows:
        values = [
            row[field.name] or rng.choice(("", "NULL", "#N/A")) for field in fields
        ]
        writer.writerow([*values, "S"][: rng.choice((2,) + (99,) * 12)])
    return buffer.getvalue().encode(layout.encoding)
