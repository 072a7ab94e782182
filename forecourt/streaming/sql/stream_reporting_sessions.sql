WITH reports AS (
    SELECT
        station_id, date, count(*) AS n_rows,
        coalesce(date - lag(date) OVER (PARTITION BY station_id ORDER BY date) > 4, true) AS starts
    FROM identified
    GROUP BY station_id, date
)
SELECT station_id, first_date, max(date) AS last_date, sum(n_rows)::BIGINT AS n_rows
FROM (
    SELECT *, max(date) FILTER (starts) OVER (PARTITION BY station_id ORDER BY date) AS first_date
    FROM reports
)
GROUP BY ALL
