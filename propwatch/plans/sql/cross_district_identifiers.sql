SELECT identifier, CAST(count(DISTINCT source_table) AS INTEGER) AS n_tables,
  list_sort(list(DISTINCT district) FILTER (WHERE district IS NOT NULL)) AS districts,
  count(*) FILTER (WHERE is_active = 'Active') AS active_rows
FROM bronze_listings GROUP BY identifier HAVING count(DISTINCT source_table) >= 2
