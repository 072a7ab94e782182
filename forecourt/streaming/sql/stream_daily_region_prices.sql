SELECT
    date, region_id, region_name,
    count(*) AS n_quotes,
    min(price) AS min_price,
    max(price) AS max_price,
    avg(price::DOUBLE) AS mean_price
FROM (SELECT DISTINCT date, station_id, region_id, measures.diesel_a AS price FROM identified)
LEFT JOIN region_names USING (region_id)
WHERE price > 0
GROUP BY ALL
