WITH days AS (
    SELECT fuel, date, lag(date) OVER (PARTITION BY fuel ORDER BY date) AS previous_date
    FROM fuel_prices
    GROUP BY fuel, date
)
SELECT
    fuel, date,
    count(old_price) AS n_matched,
    coalesce(geomean(new_price::DOUBLE / old_price::DOUBLE), 1) AS link,
    100 * product(link) OVER (PARTITION BY fuel ORDER BY date) AS price_index
FROM days
LEFT JOIN price_steps USING (fuel, date, previous_date)
GROUP BY fuel, date
