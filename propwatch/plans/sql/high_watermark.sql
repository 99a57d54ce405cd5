SELECT max(date_updated) AS mark FROM gold_listings
