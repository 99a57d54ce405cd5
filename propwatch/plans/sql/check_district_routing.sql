SELECT source_table, district, count(*) AS n FROM bronze_listings WHERE district IS NOT NULL AND district IS DISTINCT FROM TRY_CAST(regexp_extract(source_table, '^ker_([0-9]+)_listings$', 1) AS INTEGER) GROUP BY ALL
