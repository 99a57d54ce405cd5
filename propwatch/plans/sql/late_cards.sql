WITH c AS (SELECT DISTINCT ON (card_id) * FROM scraped_cards),
m AS (SELECT *, CAST(run_date + INTERVAL 1 DAY AS TIMESTAMP) AS midnight FROM c)
SELECT run_date, count(*) AS cards, count(*) FILTER (WHERE scraped_at >= midnight) AS late_cards,
  CAST(epoch_us(max(scraped_at) FILTER (WHERE scraped_at >= midnight)) - epoch_us(max(midnight)) AS DOUBLE) / 3600000000.0 AS max_late_hours
FROM m GROUP BY run_date
