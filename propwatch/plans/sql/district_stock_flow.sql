WITH vall AS (
  SELECT *, list_transform(string_split(card_text, '|'), lambda t: regexp_replace(t, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS toks, regexp_replace(price, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS price_s
  FROM scraped_cards),
valid AS (SELECT * FROM vall WHERE len(toks) = 3 AND length(toks[1]) <= 10 AND price_s IS NOT NULL),
days AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS n FROM (SELECT DISTINCT run_date FROM scraped_cards)),
p AS (SELECT DISTINCT toks[1] AS identifier, district, days.n FROM valid JOIN days USING (run_date)),
grid AS (SELECT DISTINCT s.run_date, s.district, days.n FROM scraped_cards s JOIN days USING (run_date))
SELECT g.run_date, g.district,
  (SELECT count(*) FROM p WHERE p.district IS NOT DISTINCT FROM g.district AND p.n = g.n) AS listings,
  CASE WHEN g.n > 1 THEN (SELECT count(*) FROM p WHERE p.district IS NOT DISTINCT FROM g.district AND p.n = g.n
     AND NOT EXISTS (SELECT 1 FROM p q WHERE q.identifier = p.identifier AND q.district IS NOT DISTINCT FROM p.district AND q.n = p.n - 1)) END AS entered,
  CASE WHEN g.n > 1 THEN (SELECT count(*) FROM p WHERE p.district IS NOT DISTINCT FROM g.district AND p.n = g.n - 1
     AND NOT EXISTS (SELECT 1 FROM p q WHERE q.identifier = p.identifier AND q.district IS NOT DISTINCT FROM p.district AND q.n = p.n + 1)) END AS "left"
FROM grid g
