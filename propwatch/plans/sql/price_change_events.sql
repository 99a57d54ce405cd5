WITH vall AS (
  SELECT *, list_transform(string_split(card_text, '|'), lambda t: regexp_replace(t, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS toks, regexp_replace(price, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS price_s
  FROM scraped_cards),
valid AS (SELECT * FROM vall WHERE len(toks) = 3 AND length(toks[1]) <= 10 AND price_s IS NOT NULL),
d AS (SELECT toks[1] AS identifier, run_date, price_s AS price FROM valid
  QUALIFY row_number() OVER (PARTITION BY toks[1], run_date ORDER BY search_id DESC, page_no DESC, card_no DESC, card_id DESC) = 1),
l AS (SELECT *, lag(run_date) OVER (PARTITION BY identifier ORDER BY run_date) AS previous_seen,
  lag(price) OVER (PARTITION BY identifier ORDER BY run_date) AS old_price FROM d),
c AS (SELECT identifier, run_date AS changed_on, previous_seen, old_price, price AS new_price,
  (CASE WHEN old_price LIKE '%-%' THEN (CASE WHEN abs((CASE WHEN regexp_full_match(trim((CASE WHEN old_price LIKE '%-%' THEN regexp_extract(old_price, '(?s)^.*? - (.*)$', 1) ELSE old_price END), ' MFt'), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(trim((CASE WHEN old_price LIKE '%-%' THEN regexp_extract(old_price, '(?s)^.*? - (.*)$', 1) ELSE old_price END), ' MFt')) AS BIGINT) END)) <= 9223372036854 THEN (CASE WHEN regexp_full_match(trim((CASE WHEN old_price LIKE '%-%' THEN regexp_extract(old_price, '(?s)^.*? - (.*)$', 1) ELSE old_price END), ' MFt'), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(trim((CASE WHEN old_price LIKE '%-%' THEN regexp_extract(old_price, '(?s)^.*? - (.*)$', 1) ELSE old_price END), ' MFt')) AS BIGINT) END) * 1000000 END) ELSE (CASE WHEN regexp_full_match(replace(rtrim(old_price, 'Ft'), ' ', ''), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(replace(rtrim(old_price, 'Ft'), ' ', '')) AS BIGINT) END) END) AS old_huf, (CASE WHEN price LIKE '%-%' THEN (CASE WHEN abs((CASE WHEN regexp_full_match(trim((CASE WHEN price LIKE '%-%' THEN regexp_extract(price, '(?s)^.*? - (.*)$', 1) ELSE price END), ' MFt'), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(trim((CASE WHEN price LIKE '%-%' THEN regexp_extract(price, '(?s)^.*? - (.*)$', 1) ELSE price END), ' MFt')) AS BIGINT) END)) <= 9223372036854 THEN (CASE WHEN regexp_full_match(trim((CASE WHEN price LIKE '%-%' THEN regexp_extract(price, '(?s)^.*? - (.*)$', 1) ELSE price END), ' MFt'), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(trim((CASE WHEN price LIKE '%-%' THEN regexp_extract(price, '(?s)^.*? - (.*)$', 1) ELSE price END), ' MFt')) AS BIGINT) END) * 1000000 END) ELSE (CASE WHEN regexp_full_match(replace(rtrim(price, 'Ft'), ' ', ''), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(replace(rtrim(price, 'Ft'), ' ', '')) AS BIGINT) END) END) AS new_huf FROM l
  WHERE previous_seen IS NOT NULL AND old_price IS DISTINCT FROM price)
SELECT *, CASE WHEN old_huf <> 0 THEN 100.0 * (new_huf - old_huf) / old_huf END AS change_pct FROM c
