"""A small synthetic snapshot for each marketplace, with hand-calculated expected results."""

ERP_CSV = """\
Cod Pedido Comprador ; Nota Fiscal;Dt Abertura;Total com IPI;Frete
Submarino-101;1;05/05/2020;1.000,00;10,00
Submarino-101;1;05/05/2020;234,56;5,00
Lojas Americanas-102;2;06/05/2020;50,00;0,00
Shoptime-103;3;07/03/2020;20,00;1,00
CARREFOUR-201;4;05/05/2020;200,00;20,00
CARREFOUR-202-A;5;05/05/2020;80,00;8,00
COLOMBO-301;6;01/06/2020;270,00;30,00
COLOMBO-302;7;01/06/2020;90,00;10,00
VIAVAREJO-401;8;02/05/2019;140,00;10,00
VIAVAREJO-402;9;02/05/2020;60,00;
ZOOM-501;10;3/5/2020;1.100,00;0,50
ZOOM-502;11;03/05/2020;10,00;0,00
ZOOM-502;12;03/05/2020;15,00;0,00
ZOOM-503;;03/05/2020;9,00;1,00
ZOOM-504;13;03/05/2020;0,10;0,20
;14;04/05/2020;7,00;0,00
""".encode("latin-1")

LEDGER_CSVS = {
    "b2w": """\
Nome Fantasia;Data pedido;Ref. Pedido;Entrega;Lançamento;Valor
Loja;05/05/2020;R1;101;Venda Marketplace;1.249,56
Loja;05/05/2020;R1;101;Frete B2W Entrega;-15,00
Loja;05/05/2020;R1;101;Ajuste Prog. Pontos;-2,00
Loja;06/05/2020;R2;102;Venda Marketplace;50,01
Loja;08/05/2020;R4;;Frete B2W Entrega;-3,00
Loja;;R5;105;Venda Marketplace;9,00
""".encode(
        "latin-1"
    ),
    "carrefour": """\
N° do pedido;Quantidade;Tipo;Quantidade;Débito;Crédito
201-A;1;Valor do pedido;100.00;;100.00
201-A;1;Valor do pedido;100.0;;100.00
201-B;1;Valor do pedido;100.00;;100.00
201-A;1;Valor do envio do pedido;20.00;;20.00
201-A;1;Taxas de comissão;-32.00;32.00;
202-A;1;Valor do pedido;80.00;;80.00
202-A;1;Valor do envio do pedido;8.00;;8.00
203-A;1;Taxas de comissão;-5.00;5.00;
;;Pagamento;-371.00;371.00;
""".encode(),
    "colombo": """\
Número do pedido;Número da Entrega;Data do Pedido;Parcelas total;Tipo Lançamento;Valor
31;301;01/06/2020;3;Venda Marketplace;100.00
31;301;01/06/2020;3;Comissão;-12.50
32;302;01/06/2020;2;Venda Marketplace;50.00
32;302;01/06/2020;2;Venda Marketplace;50.00
""".encode(),
    "viavarejo": """\
Número do Pedido;Tipo da Transação;Valor da Transação;Valor da Comissão Aplicado Via Varejo;\
Valor da Comissão original;Valor do Repasse
401;CANCELAMENTO;-150,00;-15,00;-15.00;-135,00
402;VENDA;60,00;6,00;6.00;54,00
402;CANCELAMENTO;-60,00;-6,00;-6.00;-54,00
403;VENDA;5,00;0,50;0.50;4,50
103;VENDA;21,00;2,10;2.10;18,90
""".encode(),
    "zoom": """\
Número do Pedido,Valor do Ciclo,Valor Comissão,Valor de Repasse,Conferido
501,"1.100,50","110,05","990,45",S
502,"25,00","2,50","22,50"
503,"10,00","1,00","9,00"
504,"0,30","0,03","0,27"
,"1.135,80","113,58","1.022,22"
""".encode(),
}

# One tuple per reconciled row: (erp_key, feed_key, month_name, verdict).
EXPECTED_RESULTS = {
    "b2w": [
        ("101", "101", "MAIO", "IGUAL"),
        ("102", "102", "MAIO", "DIFERENTE"),
        ("103", None, "MARÇO", "DIFERENTE"),
        (None, "-1", "ERRO", "DIFERENTE"),
    ],
    "carrefour": [
        ("201", "201", "MAIO", "IGUAL"),
        ("202-A", None, "MAIO", "DIFERENTE"),
        (None, "202", "ERRO", "DIFERENTE"),
        (None, "203", "ERRO", "DIFERENTE"),
    ],
    "colombo": [("301", "301", "JUNHO", "IGUAL"), ("302", "302", "JUNHO", "DIFERENTE")],
    "viavarejo": [
        ("103", "103", "MARÇO", "IGUAL"),
        ("401", "401", "MAIO", "IGUAL"),
        ("402", "402", "MAIO", "DIFERENTE"),
        (None, "403", "ERRO", "DIFERENTE"),
    ],
    "zoom": [
        ("501", "501", "MAIO", "IGUAL"),
        ("504", "504", "MAIO", "IGUAL"),
        ("502", "502", "MAIO", "DIFERENTE"),
        ("502", "502", "MAIO", "DIFERENTE"),
        (None, "503", "ERRO", "DIFERENTE"),
    ],
}


def build_snapshot_files(marketplace, report_date="2020-06-30", erp=ERP_CSV):
    """Return a marketplace snapshot as a mapping of relative paths to file contents."""
    return {
        f"{marketplace}/{report_date}/fup/export.csv": erp,
        f"{marketplace}/{report_date}/marketplace/ledger.csv": LEDGER_CSVS[marketplace],
    }
