-- Each station's raw rows, fact rows and diesel range from mid-January to mid-February 2025.
WITH both_tables AS (
    SELECT date, station_id, true AS is_raw, NULL AS diesel_a FROM stg_prices
    UNION ALL
    SELECT date, station_id, false, diesel_a FROM prices
)
SELECT
    station_id,
    count_if(is_raw) AS n_raw_rows,
    count_if(NOT is_raw) AS n_fact_rows,
    min(diesel_a) AS min_diesel,
    max(diesel_a) AS max_diesel
FROM both_tables
WHERE date BETWEEN DATE '2025-01-15' AND DATE '2025-02-14'
GROUP BY station_id
