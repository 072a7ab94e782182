SELECT
    month, fuel,
    CASE grouping(region_id, province_id, municipality_id)
        WHEN 0 THEN 'municipality' WHEN 1 THEN 'province' WHEN 3 THEN 'region' ELSE 'country'
    END AS level,
    region_id, province_id, municipality_id,
    count(*) AS n_prices,
    count(DISTINCT station_id) AS n_stations,
    avg(price::DOUBLE) AS mean_price
FROM fuel_prices
JOIN station_places USING (station_id)
GROUP BY month, fuel, ROLLUP (region_id, province_id, municipality_id)
