SELECT source_table, identifier, price, (CASE WHEN price LIKE '%-%' THEN (CASE WHEN abs((CASE WHEN regexp_full_match(trim((CASE WHEN price LIKE '%-%' THEN regexp_extract(price, '(?s)^.*? - (.*)$', 1) ELSE price END), ' MFt'), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(trim((CASE WHEN price LIKE '%-%' THEN regexp_extract(price, '(?s)^.*? - (.*)$', 1) ELSE price END), ' MFt')) AS BIGINT) END)) <= 9223372036854 THEN (CASE WHEN regexp_full_match(trim((CASE WHEN price LIKE '%-%' THEN regexp_extract(price, '(?s)^.*? - (.*)$', 1) ELSE price END), ' MFt'), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(trim((CASE WHEN price LIKE '%-%' THEN regexp_extract(price, '(?s)^.*? - (.*)$', 1) ELSE price END), ' MFt')) AS BIGINT) END) * 1000000 END) ELSE (CASE WHEN regexp_full_match(replace(rtrim(price, 'Ft'), ' ', ''), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(replace(rtrim(price, 'Ft'), ' ', '')) AS BIGINT) END) END) AS price_huf FROM bronze_listings
