SELECT identifier, room, area, price, TRY_CAST(regexp_extract(source_table, '^ker_([0-9]+)_listings$', 1) AS INTEGER) AS district, date_updated, is_active, source_table FROM bronze_listings
