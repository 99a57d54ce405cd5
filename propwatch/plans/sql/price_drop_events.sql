WITH h AS (SELECT identifier, valid_from, price_huf, lag(price_huf) OVER (PARTITION BY identifier ORDER BY valid_from, scd_id) AS old_price FROM listing_history)
SELECT identifier, valid_from AS changed_on, old_price, price_huf AS new_price, 100.0 * (old_price - price_huf) / old_price AS drop_pct
FROM h WHERE old_price IS NOT NULL AND price_huf IS NOT NULL AND price_huf < old_price
