SELECT
    month, fuel,
    len(sorted) AS n_prices,
    sorted[(5 * n_prices + 99) // 100] AS p05,
    sorted[(25 * n_prices + 99) // 100] AS p25,
    sorted[(50 * n_prices + 99) // 100] AS p50,
    sorted[(75 * n_prices + 99) // 100] AS p75,
    sorted[(95 * n_prices + 99) // 100] AS p95
FROM (SELECT month, fuel, list(price ORDER BY price) AS sorted FROM fuel_prices GROUP BY ALL)
