WITH r AS (SELECT DISTINCT ON (run_id) *, lower(trim(status)) AS st FROM search_runs),
last AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY run_date, district, search_id ORDER BY finished_at DESC, run_id DESC) = 1)
SELECT run_date, district, count(*) AS searches, count(*) FILTER (WHERE st = 'complete') AS complete_searches,
  count(*) FILTER (WHERE st = 'partial') AS partial_searches, count(*) FILTER (WHERE st = 'failed') AS failed_searches,
  count(*) FILTER (WHERE st = 'complete') = count(*) AS complete
FROM last GROUP BY run_date, district
