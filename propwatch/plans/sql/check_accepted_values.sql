SELECT is_active AS value, count(*) AS n FROM bronze_listings WHERE is_active IS NOT NULL AND is_active NOT IN ('Active', 'Inactive') GROUP BY 1
