WITH vall AS (
  SELECT *, list_transform(string_split(card_text, '|'), lambda t: regexp_replace(t, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS toks, regexp_replace(price, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS price_s
  FROM scraped_cards),
valid AS (SELECT * FROM vall WHERE len(toks) = 3 AND length(toks[1]) <= 10 AND price_s IS NOT NULL),
days AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS n FROM (SELECT DISTINCT run_date FROM scraped_cards)),
seen AS (SELECT DISTINCT toks[1] AS identifier, run_date FROM valid),
s AS (SELECT identifier, d.n, seen.run_date, lag(d.n) OVER (PARTITION BY identifier ORDER BY d.n) AS prev
      FROM seen JOIN days d USING (run_date))
SELECT identifier, g.run_date AS gap_start, CAST(s.n - s.prev - 1 AS INTEGER) AS gap_days, s.run_date AS returned_on
FROM s JOIN days g ON g.n = s.prev + 1 WHERE s.n - s.prev > 1
