SELECT * FROM gold_listings WHERE price_huf BETWEEN 20000000 AND 200000000
