WITH day AS (SELECT DISTINCT ON (card_id) * FROM scraped_cards WHERE run_date = DATE '2026-03-02'),
wsplit AS (
  SELECT card_id, run_date, search_id, district, page_no, card_no,
         list_transform(string_split(card_text, '|'), lambda t: regexp_replace(t, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS toks, regexp_replace(price, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS price
  FROM day),
wtok AS (SELECT card_id, run_date, search_id, district, page_no, card_no, toks[1] AS identifier, toks[2] AS room,
                toks[3] AS area, price FROM wsplit)
SELECT card_id, run_date, district, page_no, card_no, identifier, room, area, price FROM wtok WHERE identifier IS NOT NULL AND room IS NOT NULL AND area IS NOT NULL AND price IS NOT NULL
