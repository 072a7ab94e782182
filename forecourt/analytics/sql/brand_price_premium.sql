WITH ratios AS (
    SELECT
        station_id, date, month,
        price::DOUBLE / avg(price::DOUBLE) OVER (
            PARTITION BY province_id, date
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ) AS ratio
    FROM diesel_prices
    JOIN station_places USING (station_id)
    WHERE province_id IS NOT NULL
)
SELECT
    month, brand,
    count(*) AS n_prices,
    count(DISTINCT station_id) AS n_stations,
    avg(ratio) AS mean_ratio
FROM ratios
JOIN (
    SELECT station_id, date, min(nullif(upper(name), '')) AS brand FROM identified GROUP BY ALL
) USING (station_id, date)
WHERE ratio IS NOT NULL
GROUP BY ALL
