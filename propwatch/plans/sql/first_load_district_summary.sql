WITH cards AS (SELECT DISTINCT ON (card_id) * FROM scraped_cards),
split AS (
  SELECT *, list_transform(string_split(card_text, '|'), lambda t: regexp_replace(t, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS toks,
         CASE WHEN card_text IS NOT NULL THEN len(string_split(card_text, '|')) END AS n_tokens,
         regexp_replace(price, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS price_s
  FROM cards), valid AS (SELECT * FROM split WHERE n_tokens = 3 AND length(toks[1]) <= 10 AND price_s IS NOT NULL),
latest AS (
  SELECT district, (CASE WHEN regexp_full_match(rtrim((CASE WHEN toks[2] LIKE '%-%' THEN regexp_extract(toks[2], '(?s)^.*? - (.*)$', 1) ELSE toks[2] END), ' szoba'), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(rtrim((CASE WHEN toks[2] LIKE '%-%' THEN regexp_extract(toks[2], '(?s)^.*? - (.*)$', 1) ELSE toks[2] END), ' szoba')) AS INTEGER) END) AS room, (CASE WHEN regexp_full_match(rtrim((CASE WHEN toks[3] LIKE '%-%' THEN regexp_extract(toks[3], '(?s)^.*? - (.*)$', 1) ELSE toks[3] END), ' m²'), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(rtrim((CASE WHEN toks[3] LIKE '%-%' THEN regexp_extract(toks[3], '(?s)^.*? - (.*)$', 1) ELSE toks[3] END), ' m²')) AS INTEGER) END) AS area_m2, (CASE WHEN price_s LIKE '%-%' THEN (CASE WHEN abs((CASE WHEN regexp_full_match(trim((CASE WHEN price_s LIKE '%-%' THEN regexp_extract(price_s, '(?s)^.*? - (.*)$', 1) ELSE price_s END), ' MFt'), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(trim((CASE WHEN price_s LIKE '%-%' THEN regexp_extract(price_s, '(?s)^.*? - (.*)$', 1) ELSE price_s END), ' MFt')) AS BIGINT) END)) <= 9223372036854 THEN (CASE WHEN regexp_full_match(trim((CASE WHEN price_s LIKE '%-%' THEN regexp_extract(price_s, '(?s)^.*? - (.*)$', 1) ELSE price_s END), ' MFt'), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(trim((CASE WHEN price_s LIKE '%-%' THEN regexp_extract(price_s, '(?s)^.*? - (.*)$', 1) ELSE price_s END), ' MFt')) AS BIGINT) END) * 1000000 END) ELSE (CASE WHEN regexp_full_match(replace(rtrim(price_s, 'Ft'), ' ', ''), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(replace(rtrim(price_s, 'Ft'), ' ', '')) AS BIGINT) END) END) AS price_huf
  FROM valid WHERE run_date = DATE '2026-03-02'
  QUALIFY row_number() OVER (PARTITION BY district, toks[1] ORDER BY search_id DESC, page_no DESC, card_no DESC, card_id DESC) = 1),
s AS (SELECT district, count(*) AS active_count, min(price_huf) AS min_price, median(price_huf) AS median_price,
  max(price_huf) AS max_price,
  sum(price_huf) FILTER (WHERE price_huf IS NOT NULL AND area_m2 IS NOT NULL) AS sp,
  sum(area_m2) FILTER (WHERE price_huf IS NOT NULL AND area_m2 IS NOT NULL) AS sa
  FROM latest GROUP BY district)
SELECT d.district, CAST(coalesce(active_count, 0) AS BIGINT) AS active_count, min_price,
  CAST(median_price AS DOUBLE) AS median_price, max_price,
  CASE WHEN sa <> 0 THEN CAST(sp AS DOUBLE) / CAST(sa AS DOUBLE) END AS price_per_m2
FROM districts d LEFT JOIN s USING (district)
