SELECT
    station_id,
    count(*) FILTER (is_raw) AS n_raw_rows,
    count(*) FILTER (NOT is_raw) AS n_fact_rows,
    min(diesel) AS min_diesel,
    max(diesel) AS max_diesel
FROM (
    SELECT date, station_id, false AS is_raw, measures.diesel_a AS diesel FROM fact
    UNION ALL SELECT date, station_id, true, NULL FROM loaded
)
WHERE date BETWEEN '2025-01-15' AND '2025-02-14'
GROUP BY station_id
