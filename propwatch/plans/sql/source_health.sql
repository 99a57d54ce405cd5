WITH s AS (SELECT run_date, search_id, bool_or(coalesce(page_no = 0 AND status = 200 AND contains(html, 'Homes for sale'), false)) AS ok
  FROM landed_pages GROUP BY ALL)
SELECT run_date, bool_or(ok) AS healthy, count(*) FILTER (WHERE NOT ok) AS failing_searches FROM s GROUP BY run_date
