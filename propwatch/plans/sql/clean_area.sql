SELECT source_table, identifier, area, (CASE WHEN regexp_full_match(rtrim((CASE WHEN area LIKE '%-%' THEN regexp_extract(area, '(?s)^.*? - (.*)$', 1) ELSE area END), ' m²'), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(rtrim((CASE WHEN area LIKE '%-%' THEN regexp_extract(area, '(?s)^.*? - (.*)$', 1) ELSE area END), ' m²')) AS INTEGER) END) AS area_m2 FROM bronze_listings
