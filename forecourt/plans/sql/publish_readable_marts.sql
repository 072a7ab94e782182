WITH covered AS (FROM fact WHERE date <= '2025-03-31')
SELECT
    'prices' AS mart, date_trunc('month', date)::DATE AS month,
    count(*) AS n_rows, count(DISTINCT station_id) AS n_stations
FROM covered
GROUP BY month
UNION ALL
SELECT 'stations', NULL, count(*), count(station_id) FROM (SELECT DISTINCT station_id FROM covered)
