WITH c AS (SELECT DISTINCT ON (card_id) * FROM scraped_cards),
t AS (SELECT run_date, search_id, card_text, row_number() OVER (PARTITION BY run_date, search_id ORDER BY page_no, card_no, card_id) AS pos FROM c WHERE card_text IS NOT NULL),
p AS (SELECT run_date, search_id, price, row_number() OVER (PARTITION BY run_date, search_id ORDER BY page_no, card_no, card_id) AS pos FROM c WHERE price IS NOT NULL)
SELECT coalesce(t.run_date, p.run_date) AS run_date, coalesce(t.search_id, p.search_id) AS search_id,
  CAST(coalesce(t.pos, p.pos) AS INTEGER) AS pos, t.card_text, p.price
FROM t FULL OUTER JOIN p ON t.run_date = p.run_date AND t.search_id = p.search_id AND t.pos = p.pos
