SELECT
    station_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days,
    unnest(measures)
FROM (
    SELECT
        *,
        date - (row_number() OVER (PARTITION BY station_id, measures ORDER BY date))::INT AS island
    FROM station_days
)
GROUP BY station_id, measures, island
