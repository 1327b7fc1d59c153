-- The columns of each kind of export, with the header that they have in its files.
SELECT * FROM (VALUES
    ('erp', 'order_code', 'Cod Pedido Comprador', 1, 'text', true),
    ('erp', 'invoice_no', 'Nota Fiscal', 1, 'text', true),
    ('erp', 'opened_date', 'Dt Abertura', 1, 'date', true),
    ('erp', 'goods', 'Total com IPI', 1, 'br', true),
    ('erp', 'freight', 'Frete', 1, 'br', true),
    ('erp', 'branch', 'Filial', 1, 'text', false),
    ('erp', 'item_code', 'Cod Item', 1, 'text', false),
    ('erp', 'remark', 'Observação', 1, 'text', false),
    ('b2w', 'feed_key', 'Entrega', 1, 'integer', true),
    ('b2w', 'store', 'Nome Fantasia', 1, 'text', true),
    ('b2w', 'order_date', 'Data pedido', 1, 'date', true),
    ('b2w', 'order_ref', 'Ref. Pedido', 1, 'text', true),
    ('b2w', 'entry_type', 'Lançamento', 1, 'text', true),
    ('b2w', 'amount', 'Valor', 1, 'br', true),
    ('carrefour', 'raw_key', 'N° do pedido', 1, 'text', true),
    ('carrefour', 'quantity', 'Quantidade', 1, 'text', false),
    ('carrefour', 'entry_type', 'Tipo', 1, 'text', true),
    ('carrefour', 'amount', 'Quantidade', 2, 'dot', true),
    ('carrefour', 'debit', 'Débito', 1, 'dot', true),
    ('carrefour', 'credit', 'Crédito', 1, 'dot', true),
    ('colombo', 'feed_key', 'Número da Entrega', 1, 'text', true),
    ('colombo', 'order_ref', 'Número do pedido', 1, 'text', true),
    ('colombo', 'order_date_text', 'Data do Pedido', 1, 'text', true),
    ('colombo', 'instalments', 'Parcelas total', 1, 'count', true),
    ('colombo', 'entry_type', 'Tipo Lançamento', 1, 'text', true),
    ('colombo', 'amount', 'Valor', 1, 'dot', true),
    ('viavarejo', 'feed_key', 'Número do Pedido', 1, 'text', true),
    ('viavarejo', 'txn_type', 'Tipo da Transação', 1, 'text', false),
    ('viavarejo', 'txn_amount', 'Valor da Transação', 1, 'comma', true),
    ('viavarejo', 'commission', 'Valor da Comissão Aplicado Via Varejo', 1, 'comma', true),
    ('viavarejo', 'commission_original', 'Valor da Comissão original', 1, 'comma', true),
    ('viavarejo', 'payout', 'Valor do Repasse', 1, 'comma', true),
    ('zoom', 'feed_key', 'Número do Pedido', 1, 'integer', true),
    ('zoom', 'cycle_amount', 'Valor do Ciclo', 1, 'br', true),
    ('zoom', 'commission', 'Valor Comissão', 1, 'br', true),
    ('zoom', 'payout', 'Valor de Repasse', 1, 'br', true),
    ('zoom', 'remark', 'Observação', 1, 'text', false)
) AS declared (kind, column_name, header_name, occurrence, form, is_required)
