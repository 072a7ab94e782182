WITH all_days AS (
    SELECT station_id, date, min(measures) AS measures
    FROM typed_rows
    WHERE station_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    station_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days,
    unnest(measures)
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY station_id ORDER BY date)
            - row_number() OVER (PARTITION BY station_id, measures ORDER BY date) AS island
    FROM all_days
)
GROUP BY station_id, measures, island
