SELECT station_id, gap_start, gap_end, gap_end - gap_start + 1 AS n_days, count(*) AS n_loaded_days
FROM (
    SELECT
        station_id,
        date + 1 AS gap_start,
        lead(date) OVER (PARTITION BY station_id ORDER BY date) - 1 AS gap_end
    FROM station_days
)
JOIN (SELECT DISTINCT date FROM raw_gas_prices) ON date BETWEEN gap_start AND gap_end
GROUP BY ALL
