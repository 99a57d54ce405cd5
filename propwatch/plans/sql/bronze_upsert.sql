WITH cards AS (SELECT DISTINCT ON (card_id) * FROM scraped_cards),
split AS (
  SELECT *, list_transform(string_split(card_text, '|'), lambda t: regexp_replace(t, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS toks,
         CASE WHEN card_text IS NOT NULL THEN len(string_split(card_text, '|')) END AS n_tokens,
         regexp_replace(price, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS price_s
  FROM cards), valid AS (SELECT * FROM split WHERE n_tokens = 3 AND length(toks[1]) <= 10 AND price_s IS NOT NULL),
l AS (
  SELECT 'ker_' || district || '_listings' AS source_table, toks[1] AS identifier, toks[2] AS room, toks[3] AS area,
         price_s AS price, district
  FROM valid WHERE run_date = DATE '2026-03-02'
  QUALIFY row_number() OVER (PARTITION BY district, toks[1] ORDER BY page_no DESC, card_no DESC, card_id DESC) = 1),
comp AS (SELECT district, bool_and(coalesce(lower(trim(status)) = 'complete', false)) AS complete
         FROM search_runs WHERE run_date = DATE '2026-03-02' GROUP BY district),
b AS (SELECT DISTINCT ON (source_table, identifier) * FROM bronze_listings),
j AS (
  SELECT coalesce(b.source_table, l.source_table) AS st, coalesce(b.identifier, l.identifier) AS id,
    b.source_table IS NOT NULL AS hb, l.source_table IS NOT NULL AS hs,
    b.room AS b_room, b.area AS b_area, b.price AS b_price, b.district AS b_district, b.date_updated AS b_date,
    b.is_active AS b_active, l.room AS s_room, l.area AS s_area, l.price AS s_price, l.district AS s_district
  FROM b FULL OUTER JOIN l ON b.source_table = l.source_table AND b.identifier = l.identifier),
k AS (SELECT j.*, coalesce(comp.complete, false) AS complete,
    CASE WHEN NOT hb THEN 'new'
         WHEN hs AND b_active IS DISTINCT FROM 'Active' THEN 'relisted'
         WHEN hs AND b_price IS DISTINCT FROM s_price THEN 'repriced'
         WHEN NOT hs AND coalesce(comp.complete, false) AND b_active = 'Active' THEN 'removed' END AS change_type
  FROM j LEFT JOIN comp ON comp.district = TRY_CAST(regexp_extract(j.st, '^ker_([0-9]+)_listings$', 1) AS INTEGER)),
state AS (
  SELECT id AS identifier,
    CASE WHEN hb THEN b_room ELSE s_room END AS room,
    CASE WHEN hb THEN b_area ELSE s_area END AS area,
    CASE WHEN hs AND change_type IS NOT NULL THEN s_price ELSE b_price END AS price,
    CASE WHEN hb THEN b_district ELSE s_district END AS district,
    CASE WHEN change_type IS NOT NULL THEN '2026-03-02' ELSE b_date END AS date_updated,
    CASE WHEN change_type = 'removed' THEN 'Inactive' WHEN change_type IS NOT NULL THEN 'Active' ELSE b_active END AS is_active,
    st AS source_table, change_type
  FROM k)
SELECT identifier, room, area, price, district, date_updated, is_active, source_table FROM state
