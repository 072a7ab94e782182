SELECT 'stg_prices' AS model, 'view' AS kind, count(*) AS n_rows FROM raw_gas_prices
UNION ALL SELECT 'stg_regions', 'view', count(*) FROM raw_regions
UNION ALL SELECT 'stg_provinces', 'view', count(*) FROM raw_provinces
UNION ALL SELECT 'stg_municipalities', 'view', count(*) FROM raw_municipalities
UNION ALL SELECT 'prices', 'table', count(*) FROM fact
UNION ALL SELECT 'stations', 'table', count(*) FROM dimension
UNION ALL SELECT 'prices_deduped', 'view', count(*) FROM price_vectors
UNION ALL SELECT 'prices_export', 'view', count(*) FROM fact
UNION ALL SELECT 'stations_export', 'view', count(*) FROM dimension
