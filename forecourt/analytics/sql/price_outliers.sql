WITH gaps AS (
    SELECT
        *,
        quantile_disc(price, 0.5) OVER (PARTITION BY date, fuel) AS median_price,
        replace(abs(price - median_price)::VARCHAR, '.', '')::HUGEINT AS billionths
    FROM fuel_prices
)
SELECT date, station_id, fuel, price, median_price, if(price > median_price, 'high', 'low') AS side
FROM gaps
WINDOW market AS (PARTITION BY date, fuel)
QUALIFY count(*) OVER market >= 10
    AND quantile_disc(billionths, 0.5) OVER market BETWEEN 1 AND (billionths - 1) // 6
