SELECT date::TIMESTAMP AS date, station_id, unnest(measures)
FROM fact
WHERE fact.date BETWEEN '2007-01-01' AND '2025-03-31'
