SELECT
    province_id, fuel,
    len(sorted) AS n_prices,
    sorted[(10 * n_prices + 99) // 100] AS p10,
    sorted[(50 * n_prices + 99) // 100] AS p50,
    sorted[(90 * n_prices + 99) // 100] AS p90
FROM (
    SELECT province_id, fuel, list(price ORDER BY price) AS sorted
    FROM fuel_prices
    JOIN station_places USING (station_id)
    GROUP BY ALL
)
