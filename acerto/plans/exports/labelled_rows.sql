-- All reconciled rows with the month name and verdict that they are filed under.
-- Uses: reconcile_all
SELECT *,
    coalesce(['JANEIRO', 'FEVEREIRO', 'MARÇO', 'ABRIL', 'MAIO', 'JUNHO', 'JULHO', 'AGOSTO',
        'SETEMBRO', 'OUTUBRO', 'NOVEMBRO', 'DEZEMBRO'][month(opened_date)], 'ERRO') AS month_name,
    concat_ws('-', strftime(opened_date, '%m'), strip_accents(month_name)) AS month,
    if(is_match, 'IGUAL', 'DIFERENTE') AS verdict
FROM reconcile_all
