WITH means AS (
    SELECT station_id, month, avg(price::DOUBLE) AS mean_price
    FROM diesel_prices
    SEMI JOIN positions USING (station_id)
    GROUP BY ALL
)
SELECT
    own.*,
    count(other.mean_price) AS n_neighbours,
    avg(other.mean_price) AS neighbour_mean,
    min(other.mean_price) AS neighbour_min
FROM means AS own
LEFT JOIN (FROM distances WHERE distance_km <= 2) USING (station_id)
LEFT JOIN means AS other ON other.station_id = other_id AND other.month = own.month
GROUP BY ALL
