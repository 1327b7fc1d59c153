-- Uses: order_commissions
WITH orders AS (
    SELECT marketplace, date_trunc('quarter', first_entry_date)::DATE AS quarter_start,
        sale::DOUBLE AS sale, commission::DOUBLE AS commission
    FROM order_commissions
    WHERE rate > 0 AND rate <= 0.5
),
fits AS (
    SELECT marketplace, quarter_start,
        regr_slope(commission / sale, 1 / sale) AS fee,
        regr_intercept(commission / sale, 1 / sale) AS share
    FROM orders
    GROUP BY 1, 2
    HAVING count(*) >= 10 AND count(DISTINCT sale) > 1
)
SELECT marketplace, quarter_start, count(*) AS order_count,
    round(any_value(fee), 8) AS fixed_fee, round(any_value(share), 8) AS base_rate,
    round(sqrt(avg(pow((commission - fee - share * sale) / sale, 2))), 8) AS rmse
FROM orders LEFT JOIN fits USING (marketplace, quarter_start)
GROUP BY 1, 2
