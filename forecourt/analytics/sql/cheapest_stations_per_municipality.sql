SELECT
    date, municipality_id, fuel,
    row_number() OVER (market ORDER BY price, station_id) AS price_rank,
    station_id, price,
    count(*) OVER market AS n_stations
FROM fuel_prices
JOIN station_places USING (station_id)
WHERE municipality_id IS NOT NULL
WINDOW market AS (PARTITION BY date, municipality_id, fuel)
QUALIFY price_rank <= 3
