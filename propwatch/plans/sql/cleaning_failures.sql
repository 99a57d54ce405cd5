SELECT field, total, null_input, unparseable, total - null_input - unparseable AS parsed FROM (
SELECT 'room' AS field, count(*) AS total, count(*) FILTER (WHERE room IS NULL) AS null_input,
  count(*) FILTER (WHERE room IS NOT NULL AND (CASE WHEN regexp_full_match(rtrim((CASE WHEN room LIKE '%-%' THEN regexp_extract(room, '(?s)^.*? - (.*)$', 1) ELSE room END), ' szoba'), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(rtrim((CASE WHEN room LIKE '%-%' THEN regexp_extract(room, '(?s)^.*? - (.*)$', 1) ELSE room END), ' szoba')) AS INTEGER) END) IS NULL) AS unparseable FROM bronze_listings
UNION ALL SELECT 'area', count(*), count(*) FILTER (WHERE area IS NULL),
  count(*) FILTER (WHERE area IS NOT NULL AND (CASE WHEN regexp_full_match(rtrim((CASE WHEN area LIKE '%-%' THEN regexp_extract(area, '(?s)^.*? - (.*)$', 1) ELSE area END), ' m²'), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(rtrim((CASE WHEN area LIKE '%-%' THEN regexp_extract(area, '(?s)^.*? - (.*)$', 1) ELSE area END), ' m²')) AS INTEGER) END) IS NULL) FROM bronze_listings
UNION ALL SELECT 'price', count(*), count(*) FILTER (WHERE price IS NULL),
  count(*) FILTER (WHERE price IS NOT NULL AND (CASE WHEN price LIKE '%-%' THEN (CASE WHEN abs((CASE WHEN regexp_full_match(trim((CASE WHEN price LIKE '%-%' THEN regexp_extract(price, '(?s)^.*? - (.*)$', 1) ELSE price END), ' MFt'), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(trim((CASE WHEN price LIKE '%-%' THEN regexp_extract(price, '(?s)^.*? - (.*)$', 1) ELSE price END), ' MFt')) AS BIGINT) END)) <= 9223372036854 THEN (CASE WHEN regexp_full_match(trim((CASE WHEN price LIKE '%-%' THEN regexp_extract(price, '(?s)^.*? - (.*)$', 1) ELSE price END), ' MFt'), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(trim((CASE WHEN price LIKE '%-%' THEN regexp_extract(price, '(?s)^.*? - (.*)$', 1) ELSE price END), ' MFt')) AS BIGINT) END) * 1000000 END) ELSE (CASE WHEN regexp_full_match(replace(rtrim(price, 'Ft'), ' ', ''), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(replace(rtrim(price, 'Ft'), ' ', '')) AS BIGINT) END) END) IS NULL) FROM bronze_listings
UNION ALL SELECT 'date_updated', count(*), count(*) FILTER (WHERE date_updated IS NULL),
  count(*) FILTER (WHERE date_updated IS NOT NULL AND (CASE WHEN regexp_full_match(date_updated, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(date_updated, '%Y-%m-%d') AS DATE) END) IS NULL) FROM bronze_listings)
