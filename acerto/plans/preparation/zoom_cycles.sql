-- Uses: typed_zoom
SELECT feed_key, cycle_amount, commission, payout, remark FROM typed_zoom WHERE feed_key IS NOT NULL
