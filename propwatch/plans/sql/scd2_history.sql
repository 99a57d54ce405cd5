WITH g1 AS (SELECT * FROM gold_listings QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY
  CASE WHEN is_active = 'Active' THEN 0 ELSE 1 END, date_updated DESC NULLS LAST, district ASC NULLS LAST,
  price_huf ASC NULLS LAST, room ASC NULLS LAST, area_m2 ASC NULLS LAST) = 1),
op AS (SELECT identifier, max(valid_from) AS open_vf FROM listing_history WHERE valid_to IS NULL GROUP BY identifier),
od AS (SELECT h.identifier, max(h.date_updated) AS open_du, any_value(op.open_vf) AS open_vf FROM listing_history h JOIN op ON h.identifier = op.identifier AND h.valid_from = op.open_vf AND h.valid_to IS NULL GROUP BY h.identifier),
lt AS (SELECT identifier, max(valid_to) AS last_to FROM listing_history GROUP BY identifier),
act AS (SELECT coalesce(g.identifier, od.identifier) AS identifier, od.open_vf,
   CASE WHEN g.identifier IS NOT NULL AND od.identifier IS NOT NULL AND g.date_updated > od.open_du THEN g.date_updated
         END AS close_at,
   CASE WHEN g.identifier IS NOT NULL AND od.identifier IS NOT NULL AND g.date_updated > od.open_du THEN g.date_updated
        WHEN g.identifier IS NOT NULL AND od.identifier IS NULL THEN g.date_updated END AS new_from,
   g.room, g.area_m2, g.price_huf, g.district, g.date_updated, g.is_active
  FROM g1 g FULL OUTER JOIN od ON g.identifier = od.identifier LEFT JOIN lt ON lt.identifier = coalesce(g.identifier, od.identifier))
SELECT h.scd_id, h.identifier, h.room, h.area_m2, h.price_huf, h.district, h.date_updated, h.is_active, h.updated_at, h.valid_from,
  CASE WHEN h.valid_to IS NOT NULL THEN h.valid_to
       WHEN h.valid_from = a.open_vf THEN a.close_at
       ELSE NULL END AS valid_to
FROM listing_history h LEFT JOIN act a ON h.identifier = a.identifier AND h.valid_to IS NULL
UNION ALL
SELECT md5(identifier || '|' || strftime(new_from, '%Y-%m-%d')), identifier, room, area_m2, price_huf, district, date_updated,
  is_active, new_from, new_from, NULL FROM act WHERE new_from IS NOT NULL
