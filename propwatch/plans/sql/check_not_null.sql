SELECT * FROM gold_listings WHERE district IS NULL
