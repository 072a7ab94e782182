SELECT
    month, region_id,
    count(DISTINCT station_id) AS n_stations,
    count(DISTINCT if(
        COLUMNS('^(?:gasoline|diesel|bio|lpg|cng|lng|hydrogen)') > 0, station_id, NULL
    ))
FROM (SELECT station_id, month, unnest(measures) FROM identified)
JOIN station_places USING (station_id)
GROUP BY month, region_id
