SELECT
    month,
    count(*) FILTER (before IS NULL) AS n_added,
    count(before) FILTER (before IS DISTINCT FROM after) AS n_changed,
    count(*) FILTER (before IS NOT DISTINCT FROM after) AS n_unchanged,
    count(station_text) - count(station_id) AS n_malformed
FROM (
    SELECT
        month, station_text, station_id,
        min(measures) FILTER (NOT is_landed) AS before,
        min(measures) AS after
    FROM typed_rows
    GROUP BY month, date, station_text, station_id
    HAVING bool_or(is_landed)
)
GROUP BY month
