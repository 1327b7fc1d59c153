-- Every ERP line with its values read; unreadable ones are null.
SELECT
    code AS order_code,
    upper(regexp_replace(split_part(code, '-', 1),
        '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS channel,
    CASE WHEN contains(code, 'CARREFOUR') THEN regexp_extract(code, '(?s)-(.*)', 1)
        ELSE regexp_extract(code, '[^-]*$') END AS erp_key,
    invoice_no,
    try_strptime(regexp_extract(opened_date,
        '^ *(\d\d?/\d\d?/(19|20|21)\d\d) *$', 1), '%d/%m/%Y')::DATE AS opened_date,
    TRY_CAST(regexp_extract(replace(replace(goods, '.', ''), ',', '.'),
        '^ *([+-]?\d{1,12}(\.\d+)?) *$', 1) AS DECIMAL(18, 2)) AS goods,
    TRY_CAST(regexp_extract(replace(replace(freight, '.', ''), ',', '.'),
        '^ *([+-]?\d{1,12}(\.\d+)?) *$', 1) AS DECIMAL(18, 2)) AS freight,
    branch,
    item_code,
    source_file,
    received_at
FROM (SELECT *, coalesce(order_code, '') AS code FROM erp_lines)
