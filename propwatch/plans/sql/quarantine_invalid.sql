WITH cards AS (SELECT DISTINCT ON (card_id) * FROM scraped_cards),
split AS (
  SELECT *, list_transform(string_split(card_text, '|'), lambda t: regexp_replace(t, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS toks,
         CASE WHEN card_text IS NOT NULL THEN len(string_split(card_text, '|')) END AS n_tokens,
         regexp_replace(price, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS price_s
  FROM cards),
r AS (SELECT card_id, run_date, district, toks[1] AS identifier, list_filter([
  CASE WHEN card_text IS NULL OR n_tokens <> 3 THEN 'tokens' END,
  CASE WHEN toks[1] IS NULL OR toks[1] = '' OR length(toks[1]) > 10 THEN 'identifier' END,
  CASE WHEN (CASE WHEN regexp_full_match(rtrim((CASE WHEN toks[2] LIKE '%-%' THEN regexp_extract(toks[2], '(?s)^.*? - (.*)$', 1) ELSE toks[2] END), ' szoba'), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(rtrim((CASE WHEN toks[2] LIKE '%-%' THEN regexp_extract(toks[2], '(?s)^.*? - (.*)$', 1) ELSE toks[2] END), ' szoba')) AS INTEGER) END) IS NULL THEN 'rooms' END,
  CASE WHEN (CASE WHEN regexp_full_match(rtrim((CASE WHEN toks[3] LIKE '%-%' THEN regexp_extract(toks[3], '(?s)^.*? - (.*)$', 1) ELSE toks[3] END), ' m²'), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(rtrim((CASE WHEN toks[3] LIKE '%-%' THEN regexp_extract(toks[3], '(?s)^.*? - (.*)$', 1) ELSE toks[3] END), ' m²')) AS INTEGER) END) IS NULL THEN 'area' END,
  CASE WHEN (CASE WHEN price_s LIKE '%-%' THEN (CASE WHEN abs((CASE WHEN regexp_full_match(trim((CASE WHEN price_s LIKE '%-%' THEN regexp_extract(price_s, '(?s)^.*? - (.*)$', 1) ELSE price_s END), ' MFt'), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(trim((CASE WHEN price_s LIKE '%-%' THEN regexp_extract(price_s, '(?s)^.*? - (.*)$', 1) ELSE price_s END), ' MFt')) AS BIGINT) END)) <= 9223372036854 THEN (CASE WHEN regexp_full_match(trim((CASE WHEN price_s LIKE '%-%' THEN regexp_extract(price_s, '(?s)^.*? - (.*)$', 1) ELSE price_s END), ' MFt'), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(trim((CASE WHEN price_s LIKE '%-%' THEN regexp_extract(price_s, '(?s)^.*? - (.*)$', 1) ELSE price_s END), ' MFt')) AS BIGINT) END) * 1000000 END) ELSE (CASE WHEN regexp_full_match(replace(rtrim(price_s, 'Ft'), ' ', ''), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(replace(rtrim(price_s, 'Ft'), ' ', '')) AS BIGINT) END) END) IS NULL THEN 'price' END,
  CASE WHEN district IS NULL OR district NOT BETWEEN 1 AND 23 THEN 'district' END], lambda x: x IS NOT NULL) AS reasons
  FROM split)
SELECT card_id, run_date, district, identifier, reasons, len(reasons) = 0 AS valid FROM r
