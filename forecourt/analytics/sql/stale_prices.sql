SELECT
    station_id, fuel,
    min(date) AS first_date,
    max(date) AS last_date,
    price,
    last_date - first_date + 1 AS n_days,
    count(*) AS n_reported,
    bool_or(is_last) AS is_current
FROM (
    SELECT
        *,
        date = max(date) OVER (PARTITION BY station_id, fuel) AS is_last,
        row_number() OVER (PARTITION BY station_id, fuel ORDER BY date)
            - row_number() OVER (PARTITION BY station_id, fuel, price ORDER BY date) AS island
    FROM fuel_prices
)
GROUP BY station_id, fuel, price, island
HAVING n_days >= 30
