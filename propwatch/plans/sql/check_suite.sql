WITH models AS (
  SELECT 'stg_ker_' || i || '_listings' AS model, i AS n FROM range(1, 24) t(i) UNION ALL SELECT 'final_listings', NULL),
rows AS (SELECT 'stg_' || source_table AS model, identifier, district, is_active FROM bronze_listings
  UNION ALL SELECT 'final_listings', identifier, district, is_active FROM gold_listings),
ids AS (SELECT model, identifier, count(*) AS c FROM rows GROUP BY ALL),
u AS (SELECT model, count(*) FILTER (WHERE identifier IS NOT NULL AND c > 1) AS f_unique,
  coalesce(sum(c) FILTER (WHERE identifier IS NULL), 0) AS f_nn_id FROM ids GROUP BY model),
v AS (SELECT r.model, count(*) FILTER (WHERE district IS NULL) AS f_nn_d,
  count(DISTINCT district) FILTER (WHERE district IS NOT NULL AND ((m.n IS NOT NULL AND district <> m.n) OR (m.n IS NULL AND district NOT BETWEEN 1 AND 23))) AS f_av_d,
  count(DISTINCT is_active) FILTER (WHERE is_active IS NOT NULL AND is_active NOT IN ('Active', 'Inactive')) AS f_av_s
  FROM rows r JOIN models m USING (model) GROUP BY r.model),
w AS (SELECT m.model, coalesce(f_unique, 0) AS a, coalesce(f_nn_id, 0) AS b, coalesce(f_nn_d, 0) AS c,
  coalesce(f_av_d, 0) AS d, coalesce(f_av_s, 0) AS e FROM models m LEFT JOIN u USING (model) LEFT JOIN v USING (model)),
x AS (
  SELECT model, 'identifier' AS "column", 'unique' AS "check", a AS failures FROM w
  UNION ALL SELECT model, 'identifier', 'not_null', b FROM w
  UNION ALL SELECT model, 'district', 'not_null', c FROM w
  UNION ALL SELECT model, 'district', 'accepted_values', d FROM w
  UNION ALL SELECT model, 'is_active', 'accepted_values', e FROM w)
SELECT model, "column", "check", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM x
