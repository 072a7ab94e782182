WITH versions AS (
    FROM (SELECT station_id, date, min(attributes) AS attributes FROM identified GROUP BY ALL)
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY station_id ORDER BY date)
)
SELECT
    station_id,
    row_number() OVER history AS version,
    date AS valid_from,
    lead(date) OVER history AS valid_to,
    name, address, town, zip_code, longitude, latitude, road_side, restriction, sender, schedule,
    region_id, province_id, municipality_id
FROM (SELECT station_id, date, unnest(attributes) FROM versions)
WINDOW history AS (PARTITION BY station_id ORDER BY date)
