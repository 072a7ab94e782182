WITH calendar AS (
    SELECT
        station_id, fuel,
        unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM fuel_prices
    GROUP BY station_id, fuel
)
SELECT
    station_id, fuel,
    date_trunc('month', calendar.date)::DATE AS month,
    count(*) AS n_days,
    count(*) FILTER (calendar.date = fuel_prices.date) AS n_reported,
    avg(price::DOUBLE) AS mean_price
FROM calendar
ASOF JOIN fuel_prices USING (station_id, fuel, date)
GROUP BY ALL
