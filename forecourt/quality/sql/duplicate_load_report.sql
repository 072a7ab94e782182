SELECT
    date,
    sum(copies)::BIGINT AS n_rows,
    count(*) AS n_keys,
    count(*) FILTER (copies > 1) AS n_repeated_keys,
    count(*) FILTER (price_sets > 1) AS n_conflicting_keys,
    n_rows - min(different_rows) AS n_exact_copies
FROM (
    SELECT date, count(*) AS copies, count(DISTINCT measures) AS price_sets
    FROM loaded
    GROUP BY date, station_text
)
JOIN (
    SELECT date, count(*) AS different_rows
    FROM (SELECT DISTINCT * FROM raw_gas_prices)
    GROUP BY date
) USING (date)
GROUP BY date
