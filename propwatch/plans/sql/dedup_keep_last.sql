WITH day AS (SELECT DISTINCT ON (card_id) * FROM scraped_cards WHERE run_date = DATE '2026-03-02'),
wsplit AS (
  SELECT card_id, run_date, search_id, district, page_no, card_no,
         list_transform(string_split(card_text, '|'), lambda t: regexp_replace(t, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS toks, regexp_replace(price, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS price
  FROM day),
wtok AS (SELECT card_id, run_date, search_id, district, page_no, card_no, toks[1] AS identifier, toks[2] AS room,
                toks[3] AS area, price FROM wsplit),
scrape AS (
  SELECT *, 'ker_' || district || '_listings' AS source_table FROM wtok
  WHERE (identifier IS NULL OR length(identifier) <= 10)
    AND identifier IS NOT NULL AND room IS NOT NULL AND area IS NOT NULL AND price IS NOT NULL),
missing AS (SELECT b.* FROM bronze_listings b WHERE NOT EXISTS (
  SELECT 1 FROM scrape s WHERE s.source_table = b.source_table AND s.identifier = b.identifier)),
marked AS (SELECT identifier, room, area, price, district, '2026-03-02' AS date_updated, 'Inactive' AS is_active, source_table
  FROM missing WHERE is_active IS DISTINCT FROM 'inactive'),
matched AS (SELECT s.card_id, s.search_id, s.page_no, s.card_no, s.identifier, s.room AS room_new, s.area AS area_new,
  s.price AS price_new, b.room AS room_existing, b.area AS area_existing, b.price AS price_existing, b.district,
  b.date_updated, b.is_active, b.source_table
  FROM scrape s JOIN bronze_listings b ON s.source_table = b.source_table AND s.identifier = b.identifier),
repriced AS (SELECT card_id, search_id, page_no, card_no, identifier, room_new AS room, area_new AS area,
  price_new AS price, district, '2026-03-02' AS date_updated, is_active, source_table
  FROM matched WHERE price_new IS DISTINCT FROM price_existing),
frame AS (
  SELECT 1 AS branch, CAST(NULL AS BIGINT) AS card_id, NULL AS search_id, NULL AS page_no, NULL AS card_no, identifier, room, area, price, district, date_updated, is_active, source_table FROM marked
  UNION ALL
  SELECT 2, card_id, search_id, page_no, card_no, identifier, room, area, price, district, date_updated, is_active, source_table FROM repriced),
kept AS (SELECT * FROM frame QUALIFY row_number() OVER (PARTITION BY source_table, identifier
  ORDER BY branch DESC, search_id DESC NULLS LAST, page_no DESC NULLS LAST, card_no DESC NULLS LAST, card_id DESC NULLS LAST) = 1)
SELECT identifier, room, area, price, district, date_updated, is_active, source_table FROM kept
