SELECT
    date,
    (date - DATE '2024-11-01') // 100 + 1 AS batch_no,
    count(*) AS n_rows,
    count(DISTINCT station_id) AS n_stations
FROM entries
WHERE date BETWEEN '2024-11-01' AND '2025-04-05'
GROUP BY date
