SELECT station_id, level, place_id, old_name, new_name
FROM station_places
UNPIVOT (place_id FOR id_column IN (region_id, province_id, municipality_id))
JOIN levels USING (id_column)
JOIN (
    SELECT
        list_name, id AS place_id,
        min(name) FILTER (state = 'stored') AS old_name,
        min(name) FILTER (state = 'reloaded') AS new_name
    FROM typed_lists
    WHERE name <> ''
    GROUP BY ALL
) USING (list_name, place_id)
WHERE old_name IS DISTINCT FROM new_name
