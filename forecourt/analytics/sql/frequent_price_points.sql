SELECT
    fuel, price,
    count(*) AS approx_count,
    (sum(approx_count) OVER (PARTITION BY fuel))::BIGINT AS n_prices
FROM fuel_prices
GROUP BY fuel, price
QUALIFY approx_count * 100 >= n_prices
