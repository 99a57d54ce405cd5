WITH vall AS (
  SELECT *, list_transform(string_split(card_text, '|'), lambda t: regexp_replace(t, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS toks, regexp_replace(price, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS price_s
  FROM scraped_cards),
valid AS (SELECT * FROM vall WHERE len(toks) = 3 AND length(toks[1]) <= 10 AND price_s IS NOT NULL)
SELECT toks[1] AS identifier, min(run_date) AS first_seen, max(run_date) AS last_seen,
  CAST(count(DISTINCT run_date) AS INTEGER) AS days_seen, CAST(count(DISTINCT district) AS INTEGER) AS n_districts,
  first(price_s ORDER BY run_date, search_id, page_no, card_no, card_id) AS first_price,
  last(price_s ORDER BY run_date, search_id, page_no, card_no, card_id) AS last_price
FROM valid GROUP BY toks[1]
