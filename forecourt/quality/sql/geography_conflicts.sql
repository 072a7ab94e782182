WITH claims(station_id, date, list_name, id, stated_parent_id) AS (
    SELECT station_id, date, 'municipalities', municipality_id, province_id FROM identified
    UNION ALL SELECT station_id, date, 'provinces', province_id, region_id FROM identified
)
SELECT
    station_id, level, id AS child_id, stated_parent_id,
    min(parent_id) AS listed_parent_id,
    count(DISTINCT date) AS n_days
FROM claims
JOIN lists USING (list_name, id)
JOIN levels USING (list_name)
GROUP BY station_id, level, id, stated_parent_id
HAVING bool_and(parent_id <> stated_parent_id)
