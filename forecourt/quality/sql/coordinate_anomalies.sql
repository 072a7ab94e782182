WITH latest AS (
    SELECT DISTINCT ON (station_id)
        station_id, municipality_id, latitude, longitude,
        abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
            AS is_valid
    FROM identified
    ORDER BY station_id, date DESC, municipality_id, latitude, longitude
),
centres AS (
    SELECT
        municipality_id,
        list(latitude ORDER BY latitude)[(count(*) + 1) // 2] AS centre_latitude,
        list(longitude ORDER BY longitude)[(count(*) + 1) // 2] AS centre_longitude
    FROM latest
    WHERE is_valid
    GROUP BY municipality_id
    HAVING count(*) >= 3
),
measured AS (
    SELECT
        *,
        CASE WHEN is_valid THEN 2 * 6371 * asin(sqrt(
            pow(sin(radians(latitude - centre_latitude) / 2), 2)
            + cos(radians(latitude)) * cos(radians(centre_latitude))
                * pow(sin(radians(longitude - centre_longitude) / 2), 2)
        )) END AS distance_km
    FROM latest
    LEFT JOIN centres USING (municipality_id)
)
SELECT
    station_id, municipality_id,
    CASE
        WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
        WHEN NOT is_valid THEN 'impossible'
        WHEN distance_km > 100 THEN 'far'
    END AS problem,
    distance_km
FROM measured
WHERE problem IS NOT NULL
