SELECT
    station_id,
    row_number() OVER (PARTITION BY station_id ORDER BY distance_km, other_id) AS distance_rank,
    other_id AS competitor_id,
    distance_km
FROM distances
WHERE distance_km <= 5
QUALIFY distance_rank <= 3
