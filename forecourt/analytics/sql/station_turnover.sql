SELECT
    month, province_id,
    count(*) AS n_active,
    CASE WHEN month > (SELECT min(month) FROM loaded) THEN count(*) FILTER (opens) END AS n_opened,
    CASE WHEN month < (SELECT max(month) FROM loaded) THEN count(*) FILTER (closes) END AS n_closed
FROM (
    SELECT DISTINCT
        station_id, month,
        month = min(month) OVER (PARTITION BY station_id) AS opens,
        month = max(month) OVER (PARTITION BY station_id) AS closes
    FROM identified
)
JOIN station_places USING (station_id)
GROUP BY month, province_id
