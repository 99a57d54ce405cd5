WITH cards AS (SELECT DISTINCT ON (card_id) * FROM scraped_cards),
split AS (
  SELECT *, list_transform(string_split(card_text, '|'), lambda t: regexp_replace(t, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS toks,
         CASE WHEN card_text IS NOT NULL THEN len(string_split(card_text, '|')) END AS n_tokens,
         regexp_replace(price, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS price_s
  FROM cards)
SELECT run_date, district, count(*) AS cards,
  count(DISTINCT CASE WHEN n_tokens = 3 AND length(toks[1]) <= 10 AND price_s IS NOT NULL THEN toks[1] END) AS listings
FROM split GROUP BY run_date, district
