WITH RECURSIVE addresses AS (
    SELECT DISTINCT station_id, upper(zip_code) AS zip_code, upper(address) AS address
    FROM identified
    WHERE zip_code <> '' AND address <> ''
),
spots AS (SELECT DISTINCT station_id, latitude, longitude FROM placed_rows),
links(station_id, other_id) AS MATERIALIZED (
    SELECT a.station_id, b.station_id
    FROM addresses AS a JOIN addresses AS b USING (zip_code, address)
    UNION
    SELECT a.station_id, b.station_id FROM spots AS a JOIN spots AS b USING (latitude, longitude)
),
reached(station_id, start_id) AS (
    SELECT DISTINCT station_id, station_id FROM identified
    UNION
    SELECT other_id, start_id FROM reached JOIN links USING (station_id)
)
SELECT
    station_id,
    min(start_id) AS site_id,
    count(*) AS n_ids,
    min(first_date) AS site_first_date,
    max(last_date) AS site_last_date
FROM reached
JOIN (
    SELECT station_id AS start_id, min(date) AS first_date, max(date) AS last_date
    FROM identified
    GROUP BY ALL
) USING (start_id)
GROUP BY station_id
