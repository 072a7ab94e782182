-- The links are computed first: DuckDB can hang or crash on a range join inside a recursion.
WITH RECURSIVE links AS MATERIALIZED (FROM distances WHERE distance_km <= 1),
reached(station_id, start_id) AS (
    SELECT station_id, station_id FROM positions
    UNION
    SELECT other_id, start_id FROM reached JOIN links USING (station_id)
)
SELECT station_id, min(start_id) AS market_id, count(*) OVER (PARTITION BY market_id) AS n_stations
FROM reached
GROUP BY station_id
