SELECT identifier AS value, count(*) AS n FROM gold_listings WHERE identifier IS NOT NULL GROUP BY 1 HAVING count(*) > 1
