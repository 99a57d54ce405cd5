WITH h AS (SELECT row_number() OVER () AS rid, identifier, valid_from, valid_to FROM listing_history),
mo AS (SELECT identifier, 'multiple_open' AS problem, count(*) AS n FROM h WHERE valid_to IS NULL GROUP BY identifier HAVING count(*) >= 2),
ne AS (SELECT * FROM h WHERE valid_to IS NULL OR valid_to > valid_from),
ov AS (SELECT a.identifier, 'overlap' AS problem, count(DISTINCT a.rid) AS n FROM ne a JOIN ne b
  ON a.identifier = b.identifier AND a.rid <> b.rid AND a.valid_from < coalesce(b.valid_to, DATE '9999-12-31')
  AND b.valid_from < coalesce(a.valid_to, DATE '9999-12-31') GROUP BY a.identifier),
em AS (SELECT identifier, 'empty_interval' AS problem, count(*) AS n FROM h WHERE valid_to <= valid_from GROUP BY identifier)
SELECT * FROM mo UNION ALL SELECT * FROM ov UNION ALL SELECT * FROM em
