WITH changes AS (
    SELECT station_id, date AS valid_from, measures
    FROM station_days
    QUALIFY measures IS DISTINCT FROM lag(measures) OVER (PARTITION BY station_id ORDER BY date)
),
calendar AS (
    SELECT station_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM station_days
    GROUP BY station_id
)
SELECT calendar.station_id, date, valid_from, unnest(measures)
FROM calendar
ASOF JOIN changes ON calendar.station_id = changes.station_id AND date >= valid_from
