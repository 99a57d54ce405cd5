SELECT source_table, identifier, date_updated, (CASE WHEN regexp_full_match(date_updated, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(date_updated, '%Y-%m-%d') AS DATE) END) AS date_value FROM bronze_listings
