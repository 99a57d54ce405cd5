SELECT * FROM listing_history WHERE valid_from <= DATE '2026-02-15' AND (valid_to IS NULL OR DATE '2026-02-15' < valid_to)
