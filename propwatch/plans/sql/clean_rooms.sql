SELECT source_table, identifier, room, (CASE WHEN regexp_full_match(rtrim((CASE WHEN room LIKE '%-%' THEN regexp_extract(room, '(?s)^.*? - (.*)$', 1) ELSE room END), ' szoba'), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(rtrim((CASE WHEN room LIKE '%-%' THEN regexp_extract(room, '(?s)^.*? - (.*)$', 1) ELSE room END), ' szoba')) AS INTEGER) END) AS room_n FROM bronze_listings
