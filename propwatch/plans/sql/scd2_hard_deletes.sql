SELECT scd_id, identifier, room, area_m2, price_huf, district, date_updated, is_active, updated_at, valid_from,
  CASE WHEN valid_to IS NULL AND identifier NOT IN (SELECT identifier FROM gold_listings WHERE identifier IS NOT NULL) THEN DATE '2026-03-01' ELSE valid_to END AS valid_to
FROM listing_history
