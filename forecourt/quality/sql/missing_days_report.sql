WITH days AS (
    SELECT
        date, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations,
        if(n_stations < lag(n_stations) OVER (ORDER BY date) / 2, 'incomplete', 'ok') AS status
    FROM loaded
    GROUP BY date
)
SELECT
    date,
    coalesce(n_rows, 0) AS n_rows,
    coalesce(n_stations, 0) AS n_stations,
    coalesce(status, 'missing') AS status
FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM days)
LEFT JOIN days USING (date)
