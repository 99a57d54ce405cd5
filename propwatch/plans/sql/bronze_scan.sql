SELECT * FROM bronze_listings WHERE source_table = 'ker_13_listings'
