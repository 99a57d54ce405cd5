WITH g AS (SELECT * FROM gold_listings QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY
  CASE WHEN is_active = 'Active' THEN 0 ELSE 1 END, date_updated DESC NULLS LAST, district ASC NULLS LAST,
  room ASC NULLS LAST, area_m2 ASC NULLS LAST, price_huf ASC NULLS LAST) = 1),
one AS (SELECT * FROM listing_history QUALIFY row_number() OVER (PARTITION BY identifier, valid_from ORDER BY
  valid_to NULLS LAST, scd_id NULLS LAST, room NULLS LAST, area_m2 NULLS LAST, price_huf NULLS LAST, district NULLS LAST,
  date_updated NULLS LAST, is_active NULLS LAST, updated_at NULLS LAST) = 1),
h AS (SELECT * REPLACE (coalesce(valid_to, lead(valid_from) OVER (PARTITION BY identifier ORDER BY valid_from)) AS valid_to)
  FROM one),
k AS (SELECT identifier, max(valid_from) FILTER (valid_to IS NULL) AS begun, max(valid_to) AS ended FROM h GROUP BY identifier)
SELECT h.* REPLACE (CASE
    WHEN h.valid_to IS NOT NULL THEN h.valid_to
    WHEN g.identifier IS NULL AND h.valid_from < DATE '2026-03-01' THEN DATE '2026-03-01'
    WHEN g.date_updated > h.valid_from THEN g.date_updated END AS valid_to)
FROM h LEFT JOIN g ON h.identifier = g.identifier
UNION ALL
SELECT md5(identifier || '|' || strftime(start, '%Y-%m-%d')), identifier, room, area_m2, price_huf, district, date_updated,
  is_active, start, start, NULL
FROM (SELECT g.*, CASE WHEN k.begun IS NULL THEN greatest(g.date_updated, k.ended)
                       WHEN g.date_updated > k.begun THEN g.date_updated END AS start
      FROM g LEFT JOIN k ON g.identifier = k.identifier WHERE g.date_updated IS NOT NULL)
WHERE start IS NOT NULL
