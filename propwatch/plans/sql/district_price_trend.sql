WITH vall AS (
  SELECT *, list_transform(string_split(card_text, '|'), lambda t: regexp_replace(t, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS toks, regexp_replace(price, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS price_s
  FROM scraped_cards),
valid AS (SELECT * FROM vall WHERE len(toks) = 3 AND length(toks[1]) <= 10 AND price_s IS NOT NULL),
l AS (SELECT run_date, district, (CASE WHEN regexp_full_match(rtrim((CASE WHEN toks[3] LIKE '%-%' THEN regexp_extract(toks[3], '(?s)^.*? - (.*)$', 1) ELSE toks[3] END), ' m²'), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(rtrim((CASE WHEN toks[3] LIKE '%-%' THEN regexp_extract(toks[3], '(?s)^.*? - (.*)$', 1) ELSE toks[3] END), ' m²')) AS INTEGER) END) AS a, (CASE WHEN price_s LIKE '%-%' THEN (CASE WHEN abs((CASE WHEN regexp_full_match(trim((CASE WHEN price_s LIKE '%-%' THEN regexp_extract(price_s, '(?s)^.*? - (.*)$', 1) ELSE price_s END), ' MFt'), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(trim((CASE WHEN price_s LIKE '%-%' THEN regexp_extract(price_s, '(?s)^.*? - (.*)$', 1) ELSE price_s END), ' MFt')) AS BIGINT) END)) <= 9223372036854 THEN (CASE WHEN regexp_full_match(trim((CASE WHEN price_s LIKE '%-%' THEN regexp_extract(price_s, '(?s)^.*? - (.*)$', 1) ELSE price_s END), ' MFt'), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(trim((CASE WHEN price_s LIKE '%-%' THEN regexp_extract(price_s, '(?s)^.*? - (.*)$', 1) ELSE price_s END), ' MFt')) AS BIGINT) END) * 1000000 END) ELSE (CASE WHEN regexp_full_match(replace(rtrim(price_s, 'Ft'), ' ', ''), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(replace(rtrim(price_s, 'Ft'), ' ', '')) AS BIGINT) END) END) AS p FROM valid
  QUALIFY row_number() OVER (PARTITION BY run_date, district, toks[1] ORDER BY search_id DESC, page_no DESC, card_no DESC, card_id DESC) = 1)
SELECT run_date, district, count(*) AS listings, median(CAST(p AS DOUBLE) / a) AS median_price_per_m2
FROM l WHERE a IS NOT NULL AND p IS NOT NULL AND a > 0 GROUP BY ALL
