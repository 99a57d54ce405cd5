WITH m AS (SELECT max(date_updated) AS mark FROM gold_listings),
delta AS (SELECT identifier, room, area_m2, price_huf, district, date_updated, is_active FROM (SELECT source_table, identifier, (CASE WHEN regexp_full_match(rtrim((CASE WHEN room LIKE '%-%' THEN regexp_extract(room, '(?s)^.*? - (.*)$', 1) ELSE room END), ' szoba'), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(rtrim((CASE WHEN room LIKE '%-%' THEN regexp_extract(room, '(?s)^.*? - (.*)$', 1) ELSE room END), ' szoba')) AS INTEGER) END) AS room, (CASE WHEN regexp_full_match(rtrim((CASE WHEN area LIKE '%-%' THEN regexp_extract(area, '(?s)^.*? - (.*)$', 1) ELSE area END), ' m²'), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(rtrim((CASE WHEN area LIKE '%-%' THEN regexp_extract(area, '(?s)^.*? - (.*)$', 1) ELSE area END), ' m²')) AS INTEGER) END) AS area_m2, (CASE WHEN price LIKE '%-%' THEN (CASE WHEN abs((CASE WHEN regexp_full_match(trim((CASE WHEN price LIKE '%-%' THEN regexp_extract(price, '(?s)^.*? - (.*)$', 1) ELSE price END), ' MFt'), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(trim((CASE WHEN price LIKE '%-%' THEN regexp_extract(price, '(?s)^.*? - (.*)$', 1) ELSE price END), ' MFt')) AS BIGINT) END)) <= 9223372036854 THEN (CASE WHEN regexp_full_match(trim((CASE WHEN price LIKE '%-%' THEN regexp_extract(price, '(?s)^.*? - (.*)$', 1) ELSE price END), ' MFt'), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(trim((CASE WHEN price LIKE '%-%' THEN regexp_extract(price, '(?s)^.*? - (.*)$', 1) ELSE price END), ' MFt')) AS BIGINT) END) * 1000000 END) ELSE (CASE WHEN regexp_full_match(replace(rtrim(price, 'Ft'), ' ', ''), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(replace(rtrim(price, 'Ft'), ' ', '')) AS BIGINT) END) END) AS price_huf, district, (CASE WHEN regexp_full_match(date_updated, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(date_updated, '%Y-%m-%d') AS DATE) END) AS date_updated, is_active FROM bronze_listings) WHERE (SELECT mark FROM m) IS NULL OR date_updated >= (SELECT mark FROM m))
SELECT identifier, room, area_m2, price_huf, district, date_updated, is_active FROM gold_listings g WHERE g.identifier NOT IN (SELECT identifier FROM delta WHERE identifier IS NOT NULL)
UNION ALL SELECT * FROM delta
