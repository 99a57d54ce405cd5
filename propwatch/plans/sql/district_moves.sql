WITH vall AS (
  SELECT *, list_transform(string_split(card_text, '|'), lambda t: regexp_replace(t, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS toks, regexp_replace(price, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS price_s
  FROM scraped_cards),
valid AS (SELECT * FROM vall WHERE len(toks) = 3 AND length(toks[1]) <= 10 AND price_s IS NOT NULL),
ds AS (SELECT toks[1] AS identifier, run_date, list_sort(list(DISTINCT district)) AS dset FROM valid GROUP BY ALL),
l AS (SELECT *, lag(dset) OVER (PARTITION BY identifier ORDER BY run_date) AS prev FROM ds)
SELECT identifier, run_date AS moved_on, prev[1] AS from_district, dset[1] AS to_district FROM l
WHERE len(dset) = 1 AND len(prev) = 1 AND dset[1] <> prev[1]
