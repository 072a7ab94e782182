SELECT
    date, province_id, fuel, province_name,
    count(*) AS n_stations,
    min(price) AS min_price,
    max(price) AS max_price,
    avg(price::DOUBLE) AS mean_price
FROM fuel_prices
JOIN station_places USING (station_id)
LEFT JOIN province_names USING (province_id)
GROUP BY ALL
