SELECT
    station_id, date, price,
    count(*) OVER one_week AS n_7d,
    avg(price::DOUBLE) OVER one_week AS mean_7d,
    count(*) OVER four_weeks AS n_28d,
    avg(price::DOUBLE) OVER four_weeks AS mean_28d,
    min(price) OVER four_weeks AS min_28d,
    max(price) OVER four_weeks AS max_28d
FROM diesel_prices
WINDOW
    one_week AS (PARTITION BY station_id ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
    four_weeks AS (PARTITION BY station_id ORDER BY date RANGE INTERVAL 27 DAYS PRECEDING)
